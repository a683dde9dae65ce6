"""Code lengths of texts under a context-tree model of a corpus.

Every byte is split into eight yes/no decisions.  For each decision and each
context of up to ``depth`` preceding bytes the corpus gives two counts, and the
Krichevsky-Trofimov estimate turns counts into a probability.  Context-tree
weighting mixes the estimates of all depths: at each context, one half of the
prior weight goes to stopping there and one half to looking further back, and
the corpus decides how that weight shifts.

The tree's weights are summed from the longest contexts up to the empty one,
and the mixed probabilities then follow on the way back down.  Subtrees below
short contexts are separate tasks, and so are the nodes above them.  Documents
are scored in blocks: a block asks for the distinct byte sequences that occur
in it, so neither the tree nor a share of it that grows with the corpus has to
fit anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegraph.llm.batches import utf8
from tastegraph.session import materialize

DEPTH = 5
NEAR = 3
GROUP_GRAMS = 1 << 20
BLOCK_BYTES = 24 << 20
SLICE_BYTES = 2 << 20
PAD = 0xFF
END_WORD = -1  # words have negative keys, grams others
LN_HALF = math.log(0.5)


def byte_grams(documents: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its context as one integer, and the document of each.

    The byte is lowest and the one just before it highest.  A context is the
    ``depth`` bytes before.  Documents start after bytes that no UTF-8 text
    has, and end with one, which is an event like any other byte.
    """
    gap = bytes([PAD]) * depth
    letters = np.frombuffer(gap + gap.join([*documents, b""]), np.uint8)
    count = len(letters) - depth
    grams = np.zeros(count, np.int64)
    for i in (*reversed(range(depth)), depth):
        grams <<= 8
        grams |= letters[i : i + count]
    sizes = np.array([len(d) + 1 for d in documents])
    owner = np.repeat(np.arange(len(documents)), sizes)
    skipped = (depth - 1) * owner
    return grams[np.arange(len(owner)) + skipped], owner


def word_keys(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the document of each; the end of a document counts as a word."""
    words = [document.split() for document in documents]
    places, distinct = pd.factorize(np.array([word for found in words for word in found], object))
    hashes = np.array([~(xxhash.xxh64_intdigest(word) >> 1) for word in distinct], np.int64)
    owner = np.repeat(np.arange(len(documents)), [len(found) for found in words])
    ends = np.arange(len(documents))
    return np.concatenate([hashes[places], np.full(len(ends), END_WORD)]), np.concatenate([owner, ends])


def slices(texts: pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased texts in runs of about SLICE_BYTES, each with the row it starts at."""
    start, size, found = 0, 0, []
    for row, text in enumerate(utf8(texts)):
        found.append(text.lower())
        size += len(text)
        if size >= SLICE_BYTES:
            yield start, found
            start, size, found = row + 1, 0, []
    if found:
        yield start, found


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series from x + 8 on."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives all decisions at a node."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The estimator's probability that the next decision at a node is a one."""
    return (ones + 0.5) / (zeros + ones + 1.0)


def gather(paths: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum values over runs of equal paths: each run's path, the run of every row, and the sums."""
    starts = np.diff(paths, prepend=-1) != 0
    first = np.flatnonzero(starts)
    return paths[first], np.cumsum(starts) - 1, *(np.add.reduceat(v, first) for v in values)


def climb(node: tuple[np.ndarray, ...], levels: int) -> tuple[tuple[np.ndarray, ...], list]:
    """Forget the last byte of all paths ``levels`` times.

    ``node`` has sorted paths, zeros, ones and weighted log probabilities.
    Returns the same of the shortest paths, and for each level on the way the
    parent of every row, and the parents' share of stopping and estimates.
    """
    paths, zeros, ones, weighted = node
    steps = []
    for _ in range(levels):
        paths, parent, zeros, ones, longer = gather(paths >> 8, zeros, ones, weighted)
        stopped = estimate(zeros, ones) + LN_HALF
        weighted = np.logaddexp(stopped, longer + LN_HALF)
        steps.append((parent, np.exp(stopped - weighted), next_one(zeros, ones)))
    return (paths, zeros, ones, weighted), steps


def descend(steps: list, p: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix the estimates on the way back: the probability of a one so far, and the weight left for longer contexts."""
    for parent, stop, one in reversed(steps):
        p, rest = p + rest * stop * one, rest * (1 - stop)
        p, rest = p[parent], rest[parent]
    return p, rest


def subtrees(keys: np.ndarray, counts: np.ndarray, far: int) -> Iterator[tuple[np.ndarray, np.ndarray, tuple, list]]:
    """For each of the eight decisions: order of the grams, their bits in it, the nodes at near contexts, and the steps below.

    A path holds the near context, the node that the byte's earlier bits lead
    to, and the ``far`` bytes further back.
    """
    for turn in range(8):
        node = (keys & 255 | 256) >> 8 - turn
        paths = (keys >> 8 * (far + 1) << 8 | node) << 8 * far | keys >> 8 & (1 << 8 * far) - 1
        order = np.argsort(paths)
        bits = keys[order] >> 7 - turn & 1
        paths, parent, ones, both = gather(paths[order], counts[order] * bits, counts[order])
        zeros = both - ones
        nodes, steps = climb((paths, zeros, ones, estimate(zeros, ones)), far)
        yield order, bits, nodes, [(parent, 1.0, next_one(zeros, ones)), *steps]


def gram_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """(key, log10p) of the last byte of every gram given the bytes before it.

    ``grams`` has key and count, one row per key; grams that only unseen
    texts hold have count 0 and get the probability that the tree gives them.

    Grams that share their last NEAR context bytes form a subtree, which has at
    most 256 ** (depth - NEAR + 1) grams; a task takes a few of these.  What is
    above them splits by node, with at most 256 ** NEAR contexts each.
    """
    near = min(depth, NEAR)
    far = depth - near
    groups = 1 + grams.count() // GROUP_GRAMS
    grouped = grams.select(F.pmod(F.xxhash64(F.shiftright("key", 8 * (far + 1))), F.lit(groups)).alias("group"), "key", "count")

    nodes = pa.schema([("path", pa.int64()), ("zeros", pa.int64()), ("ones", pa.int64()), ("weighted", pa.float64())])
    mixed = pa.schema([("path", pa.int64()), ("p", pa.float64()), ("rest", pa.float64())])
    priced = pa.schema([("key", pa.int64()), ("log10p", pa.float64())])

    def below(table: pa.Table) -> pa.Table:
        found = subtrees(table["key"].to_numpy(), table["count"].to_numpy(), far)
        return pa.concat_tables(pa.table([pa.array(c) for c in columns], schema=nodes) for _, _, columns, _ in found)

    def above(table: pa.Table) -> pa.Table:
        columns = [table[name].to_numpy() for name in nodes.names]
        order = np.argsort(columns[0])
        paths, *sums = (column[order] for column in columns)
        _, steps = climb((paths >> 8, *sums), near)
        columns = [paths, *descend(steps, np.zeros(1), np.ones(1))]
        return pa.table([pa.array(c) for c in columns], schema=mixed)

    def price(table: pa.Table, mixed: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        above = mixed["path"].to_numpy()
        places = np.argsort(above)
        above = above[places]
        p_above, rest = (mixed[name].to_numpy()[places] for name in ("p", "rest"))
        total = np.zeros(len(keys))
        for order, bits, nodes, steps in subtrees(keys, table["count"].to_numpy(), far):
            at = np.searchsorted(above, nodes[0])
            one, _ = descend(steps, p_above[at], rest[at])
            total[order] += np.log10(np.where(bits == 1, one, 1 - one))
        return pa.table([table["key"], pa.array(total)], schema=priced)

    tops = grouped.groupBy("group").applyInArrow(below, from_arrow_schema(nodes))
    tops = tops.groupBy(F.col("path").bitwiseAND(255).alias("node")).applyInArrow(above, from_arrow_schema(mixed))
    tops = tops.withColumn("group", F.pmod(F.xxhash64(F.shiftright("path", 8)), F.lit(groups)))
    return grouped.groupBy("group").cogroup(tops.groupBy("group")).applyInArrow(price, from_arrow_schema(priced))


def score_texts(docs: DataFrame, learn: str = "learn", depth: int = DEPTH) -> DataFrame:
    """Log10 probability of every text under a model of the texts marked for learning.

    ``docs`` has doc_id, text and a boolean column that marks the rows to
    learn from (null: no).  A-Z are lowered first; null texts count as empty.
    Returns one row per input row: doc_id, learn, n_tokens (words and one end),
    n_known (of them seen while learning), train_tokens, base_score (a smoothed
    word-frequency model) and score (the context tree's log10 probability of
    all bytes and the end).  Without rows to learn from, every bit has
    probability one half.  ``depth`` is the longest context in bytes, at most 6.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    counted = pa.schema([("block", pa.int64()), ("key", pa.int64()), ("count", pa.int64())])

    def count(table: pa.Table) -> pa.Table:
        learned = table["learn"].to_numpy()
        parts = []
        for events in (lambda documents: byte_grams(documents, depth), word_keys):
            sums = []
            for start, documents in slices(table["text"]):
                keys, owner = events(documents)
                known = learned[start + owner]
                for chosen in (True, False):
                    distinct, times = np.unique(keys[known == chosen], return_counts=True)
                    sums.append((distinct, times * chosen))
            # With counts, numpy finds distinct keys by sorting, much faster here than its hash table.
            merged, _ = np.unique(np.concatenate([distinct for distinct, _ in sums]), return_counts=True)
            counts = np.zeros(len(merged), np.int64)
            for distinct, times in sums:
                counts[np.searchsorted(merged, distinct)] += times
            columns = [np.full(len(merged), table["block"][0].as_py()), merged, counts]
            parts.append(pa.table([pa.array(c) for c in columns], schema=counted))
        return pa.concat_tables(parts)

    found = materialize(rows.groupBy("block").applyInArrow(count, from_arrow_schema(counted)), spark, "block-counts")
    sums = materialize(found.groupBy("key").agg(F.sum("count").alias("count")), spark, "counts")
    words = sums.filter("key < 0")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    frequency = F.log10((F.col("count") + 0.5) / (total + 0.5 * (distinct + 1)))
    priced = words.select("key", frequency.alias("log10p"), (F.col("count") > 0).alias("known"))
    tree = gram_probabilities(sums.filter("key >= 0"), depth)
    priced = priced.unionByName(tree.withColumn("known", F.lit(True)))
    prices = found.select("block", "key").join(priced, "key")

    scored = [("doc_id", pa.int64()), ("learn", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
    scored = pa.schema([*scored, ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def score(texts: pa.Table, prices: pa.Table) -> pa.Table:
        keys = prices["key"].to_numpy()
        order = np.argsort(keys)
        keys, known, log10p = keys[order], prices["known"].to_numpy()[order], prices["log10p"].to_numpy()[order]
        sums = []
        for _, documents in slices(texts["text"]):
            n = len(documents)
            asked, owner = word_keys(documents)
            found = np.searchsorted(keys, asked)
            parts = [np.bincount(owner, minlength=n), np.bincount(owner, known[found], n), np.bincount(owner, log10p[found], n)]
            asked, owner = byte_grams(documents, depth)
            places, distinct = pd.factorize(asked)
            found = np.searchsorted(keys, distinct)[places]
            sums.append([*parts, np.bincount(owner, log10p[found], n)])
        n_tokens, n_known, base, tree = (np.concatenate(part) for part in zip(*sums))
        columns = [n_tokens, n_known.astype(np.int64), np.full(len(base), total), base, tree]
        return pa.table([texts["doc_id"], texts["learn"], *map(pa.array, columns)], schema=scored)

    return rows.groupBy("block").cogroup(prices.groupBy("block")).applyInArrow(score, from_arrow_schema(scored))
