"""Quality rules and a trusted-text classifier, in DataFrame functions only.

The classifier compares two multinomials over hashed word n-grams, one counted
on documents known to be good and one on the whole corpus.  A document's score
is the mean logarithm of their ratio over its n-grams.  Text that is typical of
good documents scores above zero, text that they lack scores below.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 8192
TRUSTED_DOCS = 20_000
THRESHOLD = -0.06
SPACE = " \t\n\x0b\f\r"


def bound(value: Column, expression: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times but computes it once a row."""
    return F.transform(F.array(value), expression)[0]


def word_hashes(text: Column) -> Column:
    """64-bit hash of every word of a text; words are parted by ASCII white space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return bound(trimmed, lambda t: F.when(t != "", F.transform(F.split(t, "[\\x20\\x09-\\x0D]+"), lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))


def without(text: Column, letters: str) -> Column:
    """Length of a text in code points without the given characters."""
    return F.length(F.translate(text, letters, ""))


def repeated_window_words(hashes: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Each window's hash and position share one long, the position in as many
    low bits as the text needs, so one sort brings equal windows together.
    """
    count = F.size(hashes)
    low = F.greatest(F.lit(1), F.ceil(F.log2(F.greatest(count, F.lit(2)).cast("double")))).cast("int")
    place = F.call_function("shiftleft", F.lit(1).cast("long"), low) - 1
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(count - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long")),
    )

    def covered(found: Column) -> Column:
        same = lambda a, b: F.coalesce(a.bitwiseXOR(b).between(0, place), F.lit(False))
        twice = F.filter(found, lambda w, i: same(w, F.get(found, i - 1)) | same(w, F.get(found, i + 1)))
        starts = F.array_sort(F.transform(twice, lambda w: w.bitwiseAND(place)))
        return bound(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(s, i + 1) - p, F.lit(3).cast("long")))),
                F.lit(0).cast("long"),
                lambda a, b: a + b,
            ),
        )

    return bound(F.sort_array(windows), covered)


def ngram_buckets(hashes: Column) -> Column:
    """Buckets of all words and all pairs of neighbouring words."""
    pairs = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket the log ratio of its share in trusted documents and in all of them.

    ``trusted`` has the doc_id of documents known to be good; at most
    TRUSTED_DOCS of them, chosen by hash, are used.  The corpus side counts
    every document.  Without trusted documents all ratios are zero.
    """
    chosen = trusted.select(F.col("doc_id").cast("long").alias("trusted_id")).dropna().distinct()
    chosen = chosen.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_DOCS)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
    grams = rows.select(F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode(bound(word_hashes(F.col("text")), ngram_buckets)).alias("bucket"))
    counted = grams.groupBy("bucket").agg(F.sum("good").alias("good"), F.count("*").alias("total")).collect()
    good, total = sum(r["good"] for r in counted), sum(r["total"] for r in counted)
    ratios = [0.0] * BUCKETS
    for r in counted if good else []:
        ratios[r["bucket"]] = math.log((r["good"] + 1) / (good + BUCKETS)) - math.log((r["total"] + 1) / (total + BUCKETS))
    return ratios


def with_quality(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD, name: str = "quality") -> DataFrame:
    """Add a struct column, ``quality`` unless named otherwise, to every row of docs.

    Its fields: n_words, word_chars (code points in words), n_symbols (of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in repeated three-word windows), base_failed (under
    50 words, or over half of them repeated), score (mean log ratio) and kept.
    Null and empty texts have zero counts and fail.  A column of the same name is
    replaced; all others pass through.
    """
    weights = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def measured(hashes: Column) -> Column:
        count = F.size(hashes)
        ratio = F.transform(
            hashes,
            lambda h, i: F.get(weights, F.pmod(h, F.lit(BUCKETS)).cast("int"))
            + F.get(weights, F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(BUCKETS)).cast("int")),
        )
        total = F.aggregate(ratio, F.lit(0.0), lambda a, b: a + b)
        return F.struct(
            count.cast("long").alias("n_words"),
            repeated_window_words(hashes).alias("n_repeat_words"),
            F.when(count > 0, total / (2 * count)).otherwise(0.0).alias("score"),
        )

    found = bound(word_hashes(text), measured)
    counts = F.struct(
        without(text, SPACE).cast("long").alias("word_chars"),
        (F.length(text) - without(text, "#*$%&|<>")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        return F.struct(
            m["n_words"].alias("n_words"),
            *[counts[c].alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
            m["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            m["score"].alias("score"),
            (~failed & (m["score"] >= threshold)).alias("kept"),
        )

    return docs.withColumn(name, bound(found, judged))
