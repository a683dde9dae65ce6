"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is mapped to 32 bit counts, one per segment of two bits.
One flipped bit moves one count by one, so the Manhattan distance between two
count vectors never exceeds the number of differing bits.  A grid join on the
count vectors therefore keeps every fingerprint that has a partner within the
bound, and drops nearly all others before the exact check.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import map_slices, utf8
from tastegraph.operators.components import connected_components
from tastegraph.session import materialize

SEED = 42
LOW_BITS = 0x5555555555555555
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles (A-Z lowered, repeats counted); 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        bits = np.unpackbits(hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def segment_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Bit counts (0 to 2) of all two-bit segments, each in the place of its segment."""
    low = np.uint64(LOW_BITS)
    return ((fingerprints & low) + (fingerprints >> np.uint64(1) & low)).view(np.int64)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, counts) of every text; a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64()), ("counts", pa.int64())])

    def make():
        def run(batch):
            found = np.array([fingerprint(text, shingle_words) for text in utf8(batch["text"])], np.uint64)
            return {"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64), "counts": segment_counts(found)}

        return run

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)


def flipped(value: str, masks: list[int]) -> Column:
    """One row for the value of a column and one for it with each mask's bits flipped."""
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in [0, *masks]]
    return F.explode(F.transform(F.array(*map(F.lit, signed)).cast("array<bigint>"), lambda mask: F.col(value).bitwiseXOR(mask)))


def with_close_counts(distinct: DataFrame) -> DataFrame:
    """Fingerprints that share a grid cell with another one.

    Each is entered into its own cell and all cells at Manhattan distance one.
    Count vectors at distance two or less have such a cell in common.  Flipping
    the low bit or both bits of a count moves it by one; a count of 3 is no cell.
    """
    moves = [step << 2 * i for i in range(32) for step in (1, 3)]
    cells = distinct.select("fingerprint", flipped("counts", moves).alias("cell"))
    cells = cells.filter(F.col("cell").bitwiseAND(F.shiftrightunsigned("cell", 1)).bitwiseAND(LOW_BITS) == 0)
    shared = (
        cells.groupBy("cell")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .filter("low < high")
        .select("cell")
    )
    return cells.join(shared, "cell", "left_semi").select("fingerprint").distinct()


def exact_links(candidates: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints differing in at most two bits.

    Two fingerprints differ in at most two bits exactly if some value is
    within one bit of both.  All fingerprints around one value are pairwise
    close, so linking each to the smallest of them loses no connection and
    makes no pairs within a group.
    """
    around = candidates.select("fingerprint", flipped("fingerprint", [1 << i for i in range(64)]).alias("middle"))
    groups = around.groupBy("middle").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).filter("low < high")
    return (
        around.join(groups, "middle")
        .filter("fingerprint > low")
        .select(F.col("fingerprint").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Class of near-duplicates of every document.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits (0 or 2).  Texts without words (null, empty,
    blank) share fingerprint zero and are linked like any others.  A null
    doc_id gets a class like any other row but never names one unless the
    whole class has null ids.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    spark = docs.sparkSession
    marked = materialize(fingerprints(docs, shingle_words), spark, "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.first("counts").alias("counts"), F.min("doc_id").alias("first_id"))
    classes = distinct.select("fingerprint", F.col("first_id").alias("component_id"))
    if max_bits:
        distinct = materialize(distinct, spark, "distinct-fingerprints")
        links = exact_links(with_close_counts(distinct))
        groups = connected_components(links, "a", "b").withColumnsRenamed({"node": "fingerprint", "component": "root"})
        rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
        first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
        classes = materialize(rooted.join(first, "root").select("fingerprint", "component_id"), spark, "classes")
    return marked.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
