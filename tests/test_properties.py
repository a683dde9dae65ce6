"""Randomised checks against brute-force versions written with exact fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from tastegraph.operators import minhash, neighborhood, predict, similarity
from tastegraph.operators.profiles import audiences


def random_table(seed: int, n_users=12, n_items=8, density=0.45):
    rng = random.Random(seed)
    rows = []
    for u in range(n_users):
        for i in range(n_items):
            if rng.random() < density:
                rows.append((u * 7 + 3, i * 11 + 5, rng.choice([1.0, 1.5, 2.0, 3.0, 4.0, 4.5, 5.0])))
    test = [r[:2] for r in rows if rng.random() < 0.2]
    return rows, test


def brute_user_based(rows, requests, population=3374):
    train = {(u, i): Fraction(r).limit_denominator() for u, i, r in rows if (u, i) not in set(requests)}
    by_user = {}
    for (u, i), r in train.items():
        by_user.setdefault(u, {})[i] = r
    raters = {}
    for (u, i) in train:
        raters.setdefault(i, set()).add(u)
    out = {}
    for u, p in set(requests):
        if u not in by_user or p not in raters:
            continue
        mean_u = sum(by_user[u].values()) / len(by_user[u])
        den = Fraction(0)
        dev = 0.0
        for v in raters[p]:
            if v == u:
                continue
            shared = set(by_user[u]) & set(by_user[v])
            if not shared:
                continue
            n = len(shared)
            xs = [by_user[u][q] for q in shared]
            ys = [by_user[v][q] for q in shared]
            c = n * sum(x * y for x, y in zip(xs, ys)) - sum(xs) * sum(ys)
            vx = n * sum(x * x for x in xs) - sum(xs) ** 2
            vy = n * sum(y * y for y in ys) - sum(ys) ** 2
            w = 0.0 if c == 0 or vx <= 0 or vy <= 0 else round(float(c) / math.sqrt(float(vx * vy)), 9)
            others = [r for q, r in by_user[v].items() if q != p]
            loo = sum(others) / len(others)
            den += Fraction(abs(w))
            dev += w * float(by_user[v][p] - loo)
        if den == 0:
            out[(u, p)] = float(mean_u)
        else:
            out[(u, p)] = (float(mean_u) + dev / float(den)) * math.log(population / len(raters[p]))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_user_based_matches_brute_force(spark, seed):
    rows, test = random_table(seed)
    df = spark.createDataFrame(rows, "user_id long, product_id long, rating double")
    req = spark.createDataFrame(list(set(test)), "user_id long, product_id long")
    train = df.join(req, ["user_id", "product_id"], "left_anti")
    got = {(r.user_id, r.product_id): r.prediction for r in predict.user_based_predictions(neighborhood.NeighbourhoodInputs(train, req)).collect()}
    want = brute_user_based(rows, test)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("seed", [4, 5])
def test_results_do_not_depend_on_partitioning(spark, seed):
    rows, test = random_table(seed, n_users=20, n_items=10)
    base = spark.createDataFrame(rows, "user_id long, product_id long, rating double")
    req = spark.createDataFrame(list(set(test)), "user_id long, product_id long")
    results = []
    for parts in (1, 7):
        train = base.repartition(parts).join(req, ["user_id", "product_id"], "left_anti")
        nb = neighborhood.NeighbourhoodInputs(train, req.repartition(parts))
        results.append(sorted(tuple(r) for r in predict.user_based_predictions(nb).collect()))
    assert results[0] == results[1]


@pytest.mark.parametrize("seed", [6, 7])
def test_lsh_pairs_are_a_subset_of_exact_pairs_and_symmetric(spark, seed):
    rng = random.Random(seed)
    rows = []
    for family in range(6):
        core = rng.sample(range(1000, 1060), 8)
        for variant in range(3):
            members = [u for u in core if rng.random() < 0.85] + rng.sample(range(2000, 2100), 1)
            rows += [(u, family * 10 + variant) for u in members]
    df = spark.createDataFrame(rows, "user_id long, product_id long")
    aud = audiences(df)
    exact = {(r.product_a, r.product_b): r.jaccard for r in similarity.exact_similar_pairs(aud).collect()}
    cands = minhash.lsh_candidates(minhash.minhash_signatures(df), 36, 5)
    verified = similarity.pair_overlap(cands, aud)
    found = {(r.product_a, r.product_b): r.jaccard for r in verified.collect() if r.jaccard >= 0.5}
    assert set(found) <= set(exact)
    for k, j in found.items():
        assert j == pytest.approx(exact[k])
    brute = {}
    sets = {}
    for u, p in rows:
        sets.setdefault(p, set()).add(u)
    for a in sets:
        for b in sets:
            if a < b:
                inter = len(sets[a] & sets[b])
                union = len(sets[a] | sets[b])
                if 2 * inter >= union:
                    brute[(a, b)] = inter / union
    assert set(exact) == set(brute)
    edges = similarity.symmetric_edges(verified).collect()
    directed = {(e.product_id, e.neighbor_id) for e in edges}
    assert all((b, a) in directed for a, b in directed)


@pytest.mark.parametrize("seed", [1, 4, 10**9])
def test_exact_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = set()
    for p in range(25):
        size = rng.choice([1, 2, 3, 5, 8, 13])
        base = rng.randrange(0, 30)
        for k in range(size):
            rows.add(((base + k * rng.choice([1, 1, 2])) % 40, p))
    rows.update((999, p) for p in range(0, 25, 2))  # one user who rated half of the products
    rows.update((u, 100) for u in range(36))  # one product that most users rated
    rows.update((u, 101) for u in range(4, 40))
    rows = sorted(rows)
    df = spark.createDataFrame(rows, "user_id long, product_id long")
    got = {(r.product_a, r.product_b): (r.n_common, r.n_union) for r in similarity.exact_similar_pairs(audiences(df), 1, 2).collect()}
    sets = {}
    for u, p in rows:
        sets.setdefault(p, set()).add(u)
    want = {}
    for a in sets:
        for b in sets:
            if a < b and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b]):
                want[(a, b)] = (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
    assert got == want
    third = {(r.product_a, r.product_b) for r in similarity.exact_similar_pairs(audiences(df), 1, 3).collect()}
    assert third == {(a, b) for a in sets for b in sets if a < b and 3 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])}


def test_identical_audiences_have_identical_signatures(spark):
    rows = [(u, 1) for u in (5, 9, 2**40)] + [(u, 2) for u in (2**40, 9, 5, 5)] + [(7, 3)]
    sigs = {r.product_id: r.signature for r in minhash.minhash_signatures(spark.createDataFrame(rows, "user_id long, product_id long")).collect()}
    assert sigs[1] == sigs[2] and sigs[1] != sigs[3]
    assert len(sigs[1]) == 180
