"""A 22-rating fixture reaching both fallbacks, both clamp ends, ties and cold starts.

Rows are user, product, rating, is_test.  Expected values were worked out
by hand from the formulas.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import neighborhood, predict, similarity
from tastegraph.operators.profiles import audiences

ROWS = [
    (0, 0, 5.0, False), (0, 1, 3.0, False), (0, 2, 4.0, False), (0, 3, 4.0, True),
    (1, 0, 3.0, False), (1, 1, 1.0, False), (1, 2, 2.0, False), (1, 3, 3.0, False),
    (2, 0, 4.0, False), (2, 1, 3.0, False), (2, 2, 5.0, False), (2, 3, 5.0, False),
    (3, 0, 1.0, False), (3, 1, 5.0, False), (3, 3, 2.0, False),
    (4, 0, 2.0, False), (4, 4, 4.0, True),
    (5, 4, 3.0, False), (5, 5, 2.0, True),
    (6, 1, 2.0, False), (6, 3, 4.0, True),
    (7, 0, 3.0, True),
]


@pytest.fixture(scope="module")
def frames(spark):
    df = spark.createDataFrame(ROWS, "user_id long, product_id long, rating double, is_test boolean")
    train = df.filter(~F.col("is_test")).drop("is_test")
    test = df.filter(F.col("is_test")).drop("is_test")
    requests = test.select("user_id", "product_id")
    everything = df.drop("is_test")
    return train, test, requests, everything


def as_map(df, value="prediction"):
    return {(r["user_id"], r["product_id"]): r[value] for r in df.collect()}


def test_user_pearson_weights(frames):
    train, _, requests, _ = frames
    w = {(r.user_id, r.neighbor_id): r.weight for r in neighborhood.NeighbourhoodInputs(train, requests).user_weights().collect()}
    assert w[(0, 1)] == pytest.approx(1.0)
    assert w[(0, 2)] == pytest.approx(0.5)
    assert w[(0, 3)] == pytest.approx(-1.0)
    assert w[(6, 1)] == 0.0 and w[(6, 2)] == 0.0 and w[(6, 3)] == 0.0  # one shared product each
    assert (4, 5) not in w  # needed, but no shared product


def test_product_pearson_weights(frames):
    train, _, requests, _ = frames
    nb = neighborhood.NeighbourhoodInputs(train, requests)
    w = {(r.product_id, r.neighbor_id): r.weight for r in nb.product_weights().collect()}
    assert w[(3, 0)] == pytest.approx(0.928571, abs=1e-6)
    assert w[(3, 1)] == pytest.approx(-0.327327, abs=1e-6)
    assert w[(3, 2)] == pytest.approx(1.0)


def test_user_based_values_and_fallbacks(frames):
    train, _, requests, _ = frames
    nb = neighborhood.NeighbourhoodInputs(train, requests)
    raw = as_map(predict.user_based_predictions(nb))
    plain = as_map(predict.user_based_predictions(nb, population=None))
    assert raw[(0, 3)] == pytest.approx(35.126210, abs=1e-6)
    assert plain[(0, 3)] == pytest.approx(5.0)
    assert raw[(4, 4)] == pytest.approx(2.0) and raw[(6, 3)] == pytest.approx(2.0)
    assert (5, 5) not in raw and (7, 0) not in raw
    clamped = as_map(predict.clamp_predictions(predict.user_based_predictions(nb)))
    assert clamped[(0, 3)] == 5.0


def test_exact_jaccard_pairs_and_boundary(frames):
    *_, everything = frames
    pairs = {(r.product_a, r.product_b): (r.n_common, r.n_union) for r in similarity.exact_similar_pairs(audiences(everything)).collect()}
    assert pairs == {(0, 1): (4, 7), (0, 2): (3, 6), (0, 3): (4, 7), (1, 2): (3, 5), (1, 3): (5, 5), (2, 3): (3, 5), (4, 5): (1, 2)}


def test_top_neighbours_tie_keeps_larger_id(frames):
    *_, everything = frames
    edges = similarity.symmetric_edges(similarity.co_occurring_pairs(audiences(everything)))
    top1 = {r.product_id: r.neighbor_id for r in similarity.top_neighbors(edges, 1).collect()}
    assert top1[2] == 3


def test_zero_weights_outrank_negative(spark):
    gated = spark.createDataFrame(
        [(1, 9, 5, -0.5, 4.0), (1, 9, 6, 0.0, 2.0), (1, 9, 7, 0.0, 1.0), (1, 9, 8, 0.3, 3.0)],
        "user_id long, product_id long, neighbor_id long, weight double, rating double",
    )
    top = {r.neighbor_id: r.rank for r in neighborhood.top_product_weights(gated, 2).collect()}
    assert top == {8: 1, 7: 2}


def test_empty_batch_rescale_and_zero_range(spark):
    empty = spark.createDataFrame([], "user_id long, product_id long, prediction double")
    assert predict.rescale_predictions(empty).count() == 0
    flat = spark.createDataFrame([(1, 1, 2.0), (2, 1, 2.0)], "user_id long, product_id long, prediction double")
    assert all(r.prediction is None for r in predict.rescale_predictions(flat).collect())
    spread = spark.createDataFrame([(1, 1, -1.0), (2, 1, 3.0), (3, 1, 1.0)], "user_id long, product_id long, prediction double")
    got = as_map(predict.rescale_predictions(spread))
    assert got == {(1, 1): 0.0, (2, 1): 5.0, (3, 1): 2.5}
    assert not math.isnan(got[(3, 1)])
