"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import glob
import os
import tempfile

from tastegraph.__main__ import main
from tests.conftest import data_root


def test_job_writes_sorted_csv(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "requests")
    assert main(["scoring_requests", os.path.join(data_root(), "sf0.001"), out, "--csv"]) == 0
    lines = [line.strip() for part in sorted(glob.glob(os.path.join(out, "part-*"))) for line in open(part) if line.strip()]
    keys = [tuple(int(x) for x in line.split(",")) for line in lines]
    assert keys == sorted(keys) and len(keys) == len(set(keys)) > 0
