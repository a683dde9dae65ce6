"""How text filters interact: what each one removes in every order they could run in.

The filters that a document fails form a bit mask, so a part of the corpus
comes down to 32 counts.  A walk over all sets of filters in Gray-code order
switches one filter at a time and keeps count of what is left.  What a step
removes is the difference between two of these states.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.llm.batches import map_slices, utf8

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
TEXTS = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("digest", pa.binary()), ("failed", pa.int32())])
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *[(name, pa.int64()) for name in COUNTS]])


def failed_alone(text: bytes, length: int) -> int:
    """Mask of the filters A to D, which need no other text, that a text of so many characters fails."""
    words = text.split()
    few = len(words) < 200
    same = 100 * len(set(words)) < 50 * len(words)
    loud = 100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * length
    return few | same << 1 | loud << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3


def failing_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest, failed): each document's source, SHA-256 and mask of the filters A to D."""

    def describe(batch: pa.RecordBatch) -> dict:
        texts = utf8(batch["text"])
        lengths = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()
        digests = [hashlib.sha256(text).digest() for text in texts]
        return {"doc_id": batch["doc_id"], "part": batch["part"], "digest": digests, "failed": [*map(failed_alone, texts, lengths)]}

    part = F.coalesce("source", F.lit("")).alias("part")
    return map_slices(docs.select(F.col("doc_id").cast("long"), part, "text"), lambda: describe, TEXTS)


def failure_counts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents, and labelled ones among them, for each mask of the filters A to E.

    Equal texts are counted before they meet, so a text with many copies
    crosses the network as a few rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = texts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    alike = ["digest", "failed", "part", "good", "toxic"]
    counted = marked.groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    unnumbered = F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnumbered")
    groups = counted.groupBy(*alike).agg(F.sum("n").alias("n"), unnumbered, first)
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("unnumbered") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    groups = groups.withColumn("originals", originals)
    passing = F.struct("failed", F.col("originals").alias("n"))
    repeated = F.struct(F.col("failed").bitwiseOR(F.lit(REPEATED)).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))
    cells = groups.select("part", "good", "toxic", F.inline(F.array(passing, repeated)))
    sums = [F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(mark)).alias(mark) for mark in ("good", "toxic")]]
    return cells.groupBy("part", "failed").agg(*sums)


def survivors(cells: np.ndarray) -> np.ndarray:
    """What each set of filters leaves of cells[part, mask, measure], as states[part, set, measure]."""
    masks = np.arange(cells.shape[1])
    failing = np.zeros(len(masks), dtype=int)
    left, states, active = cells.sum(axis=1), np.empty_like(cells), 0
    states[:, 0] = left
    for step in masks[1:]:
        switched = step & -step
        active ^= switched
        touched = np.flatnonzero(masks & switched)
        if active & switched:
            left = left - cells[:, touched[failing[touched] == 0]].sum(axis=1)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            left = left + cells[:, touched[failing[touched] == 0]].sum(axis=1)
        states[:, active] = left
    return states


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of five filters on each source, at every step of all 120 orders.

    A document fails
    A: with under 200 words,
    B: if under half of its words differ,
    C: if over 2 % of its characters are capitals A-Z,
    D: if it holds one of # $ % & * |,
    E: if a document with a smaller doc_id has the same text.

    ``docs`` has doc_id, source and text, ``labels`` doc_id, quality and toxic.
    Returns part (the source), filter_order, step, and the number of documents
    kept after the step, removed by it, redundant (failing its filter, but
    removed before), unique_fails (failing only its filter), good_lost and
    toxic_lost (removed, with that label), and shapley: what the filter
    removes, summed over all orders.

    A null text counts as empty and a null source as "".  Documents without
    an id neither repeat others nor are repeated, and have no labels; rows
    that share an id don't repeat each other.  An id with several labels has
    all of them.  No documents give no rows.
    """
    orders = [*permutations(range(len(FILTERS)))]
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    used = np.array(orders)
    after = np.cumsum(1 << used, axis=1)
    before = after - (1 << used)

    def report(batch: pa.RecordBatch) -> dict:
        parts, rows = batch["part"].to_pylist(), batch["cells"]
        cells = np.zeros((len(parts), 1 << len(FILTERS), 3), dtype=np.int64)
        part = np.repeat(np.arange(len(parts)), pc.list_value_length(rows))
        mask, *measures = (column.to_numpy() for column in rows.flatten().flatten())
        cells[part, mask] = np.stack(measures, axis=1)
        states = survivors(cells)
        kept, lost = states[:, after, 0], states[:, before] - states[:, after]
        alone = cells[:, 1 << used, 0]
        fails = np.stack([cells[:, np.arange(cells.shape[1]) >> f & 1 == 1, 0].sum(axis=1) for f in range(len(FILTERS))], axis=1)
        total = np.stack([lost[:, used == f, 0].sum(axis=1) for f in range(len(FILTERS))], axis=1)
        columns = (kept, lost[..., 0], fails[:, used] - lost[..., 0], alone, lost[..., 1], lost[..., 2], total[:, used])
        return {
            "part": np.repeat(parts, used.size),
            "filter_order": np.tile(np.repeat(names, len(FILTERS)), len(parts)),
            "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders) * len(parts)),
            **{name: column.ravel() for name, column in zip(COUNTS, columns)},
        }

    counts = failure_counts(failing_texts(docs), labels)
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    return map_slices(parts, lambda: report, REPORT)
