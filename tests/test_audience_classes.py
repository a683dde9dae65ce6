"""Products with identical audiences: pairs and neighbours as without classes, at linear cost."""

from __future__ import annotations

import random

import pytest

from tastegraph.operators import minhash, similarity
from tastegraph.plans.data import RatingData


@pytest.fixture(scope="module")
def data(spark):
    draw = random.Random(8)
    audiences = [draw.sample(range(40), 9) for _ in range(4)]
    audiences += [[*audience[1:], 50] for audience in audiences[:2]] + [[3]]
    copies = [15, 3, 1, 2, 12, 1, 4]
    rows = []
    for i, users in enumerate(audiences):
        for n in range(copies[i]):
            product = draw.randrange(10**12)
            rows += [(u, product) for u in users] * (1 + n % 2)
    return RatingData(spark, events=spark.createDataFrame(rows, "user_id long, product_id long"))


def test_pairs_and_neighbours_equal_those_found_one_by_one(data):
    for bands in (35, 36):
        plain = minhash.lsh_candidates(data.signatures, bands, 5)
        assert sorted(map(tuple, data.candidates(bands).collect())) == sorted(map(tuple, plain.collect()))
    plain = similarity.pair_overlap(minhash.lsh_candidates(data.signatures, 35, 5), data.audience)
    assert sorted(map(tuple, data.verified(35).collect())) == sorted(map(tuple, plain.collect()))
    expected = similarity.top_neighbors(similarity.symmetric_edges(plain), 10)
    assert sorted(map(tuple, data.neighbours().collect())) == sorted(map(tuple, expected.collect()))


def test_one_product_of_each_class_is_looked_up(data):
    classes = data.classes.collect()
    assert len(classes) == 38 and len({row.class_id for row in classes}) == 7
    assert data.class_candidates(35, "all").count() <= 7 * 6 // 2
