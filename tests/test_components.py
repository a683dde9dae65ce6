"""Connected components and product families against brute force."""

from __future__ import annotations

import os
import random

from tastegraph.operators.components import connected_components


def roots(links):
    """Smallest reachable node of every linked node, by repeated relaxation."""
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_random_links_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(25)]
    links += [(100 + i, 101 + i) for i in range(30)] + [(200, 200 + i) for i in range(1, 20)] + [(210, 150), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    expected = roots([link for link in links if link[0] != link[1]])
    assert got == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
