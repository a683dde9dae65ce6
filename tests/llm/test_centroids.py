"""Clusters against Lloyd's algorithm in whole numbers of any size."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tastegraph.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, chunk int"


def lloyd(rows, k, rounds):
    """(vec_id, cluster, distance, cluster inertia, inertia, digest) of every (vec_id, whole vector)."""

    def assign():
        found = [min((sum((x - c) ** 2 for x, c in zip(v, centre)), i) for i, centre in enumerate(centres)) for _, v in rows]
        return [i for _, i in found], [d for d, _ in found]

    first = sorted((r for r in rows if r[0] is not None), key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in first[:k]]
    for _ in range(rounds):
        owners, _ = assign()
        for i in set(owners):
            members = [v for (_, v), owner in zip(rows, owners) if owner == i]
            centres[i] = [sum(column) // len(members) for column in zip(*members)]
    owners, distances = assign()
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres]
    of_cluster = [sum(d for d, owner in zip(distances, owners) if owner == i) for i in range(len(centres))]
    return [(r[0], i, d, of_cluster[i], sum(distances), digests[i]) for r, i, d in zip(rows, owners, distances)]


@pytest.mark.parametrize("dimensions, k, rounds", [(64, 8, 3), (3, 4, 10), (40, 2, 0)])
def test_clusters_equal_plain_lloyd(spark, monkeypatch, dimensions, k, rounds):
    monkeypatch.setattr(centroids, "ROWS", 7)
    draw = random.Random(dimensions)
    vectors = [(i, [draw.gauss(i % 5 / 5, 0.2) for _ in range(dimensions)]) for i in range(90)]
    vectors += [(200, [100.5] * dimensions), (201, [-9e4] * dimensions), *[(202, [0.25] * dimensions)] * 30, (None, [0.5] * dimensions)]
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors]
    unusable = [(300, None), (301, []), (302, [0.0] * (dimensions - 1)), (303, [math.nan] * dimensions), (304, [math.inf] * dimensions), (305, [None] * dimensions), (306, [1e30] * dimensions)]
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in vectors + unusable], SCHEMA).repartition(5)
    found = centroids.cluster(table, dimensions, k, rounds).collect()
    assert sorted(map(tuple, found), key=str) == sorted(lloyd(whole, k, rounds), key=str)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0], "", 1), (2, [3.0, 4.0], "", 1)], SCHEMA)
    assert sorted((r.vec_id, r.distance) for r in centroids.cluster(two, dimensions=2).collect()) == [(1, 0), (2, 0)]
    assert centroids.cluster(two).count() == 0
