"""Jobs over product pairs and rating keys: pairs cross the network once, and a task's memory doesn't grow with the table."""

from __future__ import annotations

import math
import os
import re

import pytest

from tastegraph.operators import similarity
from tastegraph.plans import data


def test_counted_pairs_are_not_joined_again(spark):
    audience = spark.range(60).selectExpr("id % 7 AS product_id", "id % 11 AS user_id").distinct()
    optimized = similarity.co_occurring_pairs(audience)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in optimized.split("Aggregate")[0]


def test_audience_is_written_once(spark, sf0001):
    files = data.RatingData(spark, sf0001, stage_train=True).audience.inputFiles()
    assert files and all("/runs/audience-" in name for name in files)
