"""Neighbourhood prediction at its limits: huge and infinite ratings, a user who rated everything."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import neighborhood, pairing, predict
from tastegraph.operators.similarity import co_occurring_pairs

SCHEMA = "user_id long, product_id long, rating double"


def predictions(spark, rows, requests, parts=3):
    train = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    nb = neighborhood.NeighbourhoodInputs(train, spark.createDataFrame(requests, "user_id long, product_id long"))
    return {(r.user_id, r.product_id): r.prediction for r in predict.user_based_predictions(nb, population=None).collect()}


def test_huge_ratings_are_summed(spark):
    # User 1 and user 2 agree on products 1 and 2; user 2 rated product 3 far above everything else.
    rows = [(1, 1, 2.0), (1, 2, 4.0), (2, 1, 1.0), (2, 2, 3.0), (2, 3, 1e14)]
    assert predictions(spark, rows, [(1, 3)])[1, 3] == pytest.approx(3.0 + 1e14 - 2.0)


def test_infinite_ratings_carry_no_weight(spark):
    rows = [(1, 1, 2.0), (1, 2, 4.0), (2, 1, 1.0), (2, 2, 3.0), (2, 3, math.inf), (3, 1, 2.0), (3, 2, 3.0), (3, 3, 4.5)]
    assert predictions(spark, rows, [(1, 3)])[1, 3] == pytest.approx(3.0 + 4.5 - 2.5)
    assert predictions(spark, rows[:5], [(1, 3)])[1, 3] == 3.0


def test_large_ratings_give_the_same_sums_in_any_order(spark):
    rows = [(u, p, float((u * 37 + p * 11) % 17) * 10.0 ** (u % 9) / 2) for u in range(40) for p in range(6) if (u + p) % 7]
    requests = [(u, p) for u in range(40) for p in range(6) if not (u + p) % 7]
    assert predictions(spark, rows, requests, parts=1) == predictions(spark, rows, requests, parts=9)


def test_a_user_who_rated_everything_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairing, "CELL_ROWS", 10)
    rows = [(1, p, float(p % 5)) for p in range(200)] + [(2, p, 3.0) for p in range(5)]
    train = spark.createDataFrame(rows, SCHEMA)
    rated = neighborhood.with_deviations(train)
    right = rated.select("user_id", F.col("product_id").alias("neighbor_id"), "deg")
    met = pairing.pair_within(rated.select("user_id", "product_id", "deg"), right, "user_id", ("product_id", "neighbor_id"), "deg")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        met = met.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert Counter(r.user_id for r in met) == {1: 200 * 200, 2: 25}
    assert len({(r.user_id, r.product_id, r.neighbor_id) for r in met}) == len(met)
    assert max(Counter(r.task for r in met).values()) < len(met) / 3
    pairs = train.select("product_id").join(train.select(F.col("product_id").alias("neighbor_id"))).distinct()
    found = neighborhood.pair_co_raters(train, pairs).count()
    assert found == 200 * 199 + 5 * 4
    assert co_occurring_pairs(train.select("user_id", "product_id")).count() == 200 * 199 // 2
