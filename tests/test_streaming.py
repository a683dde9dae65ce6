"""Streaming jobs: final tables equal the batch results, restarts neither lose nor repeat events."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastegraph.operators.cleaning import latest_ratings
from tastegraph.operators.minhash import minhash_signatures
from tastegraph.streaming import minhash_stream, rater_counts_stream
from tests.conftest import data_root
from tests.oracle import normalized_rows


@pytest.fixture(scope="module")
def chunked_source(spark):
    """The smallest rating table split into six files in loaded_at order, and the full table."""
    events = spark.read.parquet(os.path.join(data_root(), "sf0.001", "video_ratings.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    ordered = events.withColumn("_part", F.ntile(6).over(Window.orderBy("loaded_at")))
    for part in range(1, 7):
        ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part-{part}"))
    return folder, events


def staged(folder: str, parts: range) -> str:
    """A fresh source folder holding only some of the chunk files (links, no copies)."""
    target = tempfile.mkdtemp(prefix="stream-stage-")
    for part in parts:
        src = os.path.join(folder, f"part-{part}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.symlink(os.path.join(src, name), os.path.join(target, f"p{part}-{name}"))
    return target


def rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def test_rater_counts_are_written_and_resume(spark, chunked_source):
    folder, events = chunked_source
    base = tempfile.mkdtemp(prefix="counts-")
    table, checkpoint = os.path.join(base, "table"), os.path.join(base, "ckpt")
    source = staged(folder, range(1, 7))
    first = rows(rater_counts_stream.run_rater_counts(spark, source, table, checkpoint, max_files_per_trigger=2))
    valid = events.filter(F.col("rating").isNotNull() & ~F.isnan("rating"))
    expected = valid.groupBy("product_id").agg(
        F.count_distinct("user_id").alias("n_raters"), F.count(F.lit(1)).alias("n_rows")
    )
    assert first == rows(expected)
    assert rows(rater_counts_stream.run_rater_counts(spark, source, table, checkpoint)) == first
    with pytest.raises(ValueError, match="another checkpoint"):
        rater_counts_stream.run_rater_counts(spark, source, table, os.path.join(base, "new"))


def test_signature_stream_equals_batch(spark, chunked_source):
    folder, events = chunked_source
    base = tempfile.mkdtemp(prefix="sig-")
    source = staged(folder, range(1, 7))
    final = minhash_stream.run_signature_stream(
        spark, source, os.path.join(base, "table"), os.path.join(base, "ckpt"), max_files_per_trigger=3
    )
    assert rows(final) == rows(minhash_signatures(events))
