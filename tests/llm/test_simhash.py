"""Near-duplicate classes against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tastegraph.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints):
    """Component of each (id, fingerprint) by comparing all pairs."""
    component = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and component[j] < component[i]:
                    component[i], changed = component[j], True
    return component


def test_classes_match_brute_force(spark):
    rng = random.Random(3)
    words = [rng.choice("abcdefgh") + str(i) for i in range(60)]
    texts = [None, "", " \n\t", "One", "one", "two words", "TWO words", "É é"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("  ".join(copy))
    rows = [(7 * i + 3, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    expected = plain_classes([(i, plain_fingerprint(text)) for i, text, _ in rows])
    got = {r.doc_id: r for r in simhash.near_duplicate_classes(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{plain_fingerprint(t):016x}" for i, t, _ in rows}
    assert len(set(expected.values())) < len(texts) - 10


def test_links_and_grid_keep_every_close_pair(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        value = rng.getrandbits(64)
        values |= {value, value ^ 1 << rng.randrange(64), value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    values = sorted(values)
    counts = simhash.segment_counts(np.array(values, np.uint64)).tolist()
    table = spark.createDataFrame([(signed(v), c) for v, c in zip(values, counts)], "fingerprint long, counts long")
    close = {signed(v) for v in values if any(v != w and (v ^ w).bit_count() <= 2 for w in values)}
    kept = {r[0] for r in simhash.with_close_counts(table).collect()}
    assert close <= kept
    linked = {x for r in simhash.exact_links(table).collect() for x in r}
    assert linked == close


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicate_classes(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x y z w")]
    got = simhash.near_duplicate_classes(spark.createDataFrame(rows, schema))
    assert got.count() == 4
    assert got.filter(F.col("component_id") == 1).count() == 3
