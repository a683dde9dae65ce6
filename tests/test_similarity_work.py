"""Product similarity: only pairs that can be similar are compared, and signatures are made where a product's users meet."""

from __future__ import annotations

import os
import random
import re

import pytest

from tastegraph.operators import similarity


@pytest.mark.parametrize("num, den", [(1, 2), (1, 3), (4, 5)])
def test_popular_products_with_few_common_users_are_no_candidates(spark, num, den):
    choose = random.Random(5)
    users = {p: set(choose.sample(range(400), 60)) for p in range(40)}
    users |= {p + 100: set(choose.sample(sorted(users[p]), 50)) | set(choose.sample(range(400), 8)) for p in range(0, 40, 4)}
    rows = [(p, u) for p, members in users.items() for u in members]
    audience = spark.createDataFrame(rows, "product_id long, user_id long")
    similar = {(a, b) for a in users for b in users if a < b and len(users[a] & users[b]) * den >= len(users[a] | users[b]) * num}
    found = {(r.product_a, r.product_b) for r in similarity.exact_similar_pairs(audience, num, den).collect()}
    assert found == similar
    # Nearly all of the 1,225 pairs share a user.
    assert similarity.prefix_candidates(audience).count() < 50
