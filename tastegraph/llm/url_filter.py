"""URL filter: rules by host and path, and character models for all other URLs.

Two Markov models of URL characters, one learned from accepted and one from
rejected URLs, mix the evidence of contexts of none to three characters.  A
URL is judged by the mean difference of its log-likelihoods per character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegraph.llm.batches import utf8

# Characters fall into 32 classes, so a character and its context of three take 20 bits:
# 0 outside the URL, 1 to 26 letters, 27 digits, then these three and all others.
ORDER, BITS = 4, 5
CLASSES = np.full(256, 31, dtype=np.int32)
CLASSES[0] = 0
for first in b"aA":
    CLASSES[first : first + 26] = np.arange(1, 27)
CLASSES[ord("0") : ord("9") + 1] = 27
CLASSES[list(b"/.-")] = 28, 29, 30
BINS_PER_UNIT = 100
GRAMS = pa.schema([("accepted", pa.bool_()), ("gram", pa.int32()), ("n", pa.int64())])


@dataclass(frozen=True)
class UrlModel:
    """Log-likelihood ratio of each character in its context, and the least mean ratio of an accepted URL."""

    ratios: np.ndarray
    threshold: float


def url_grams(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every character with its context, the end included, of all URLs; and where each URL starts."""
    text = b"".join(b"\0" * (ORDER - 1) + url.replace(b"\0", b"\x01") + b"\0" for url in urls)
    classes = CLASSES[np.frombuffer(text, np.uint8)]
    grams = np.zeros(len(classes) - ORDER + 1, dtype=np.int32)
    for place in range(ORDER):
        grams = grams << BITS | classes[place : place + len(grams)]
    lengths = np.array([len(url) + 1 for url in urls])
    starts = np.cumsum(lengths) - lengths
    inside = np.arange(lengths.sum()) + np.repeat((ORDER - 1) * np.arange(len(urls)), lengths)
    return grams[inside], starts


def count_grams(urls: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of characters in context in rejected and in accepted URLs, 2^20 of each."""

    def count(batches):
        counts = np.zeros((2, 1 << ORDER * BITS), dtype=np.int64)
        for batch in batches:
            accepted = batch["accepted"].to_numpy(zero_copy_only=False).astype(int)
            grams, starts = url_grams(utf8(batch["url"]))
            kinds = np.repeat(accepted, np.diff(starts, append=len(grams)))
            np.add.at(counts, (kinds, grams), 1)
        kind, gram = counts.nonzero()
        columns = kind.astype(bool), gram.astype(np.int32), counts[kind, gram]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], schema=GRAMS)

    found = urls.mapInArrow(count, from_arrow_schema(GRAMS)).groupBy("accepted", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, 1 << ORDER * BITS))
    counts[found["accepted"].to_numpy().astype(int), found["gram"].to_numpy()] = found["n"].to_numpy()
    return counts[0], counts[1]


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log probability of each character after its context.

    Longer contexts are mixed with shorter ones by the Witten-Bell rule: the
    shorter one weighs as much as the number of different characters seen.
    """
    width = 1 << BITS
    counts = counts.reshape([width] * ORDER)
    likely = np.full(width, 1 / width)
    for skipped in reversed(range(ORDER)):
        seen = counts.sum(axis=tuple(range(skipped)))
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        total = seen.sum(axis=-1, keepdims=True) + kinds
        likely = np.where(total > 0, (seen + kinds * likely) / np.maximum(total, 1), likely)
    return np.log(likely).ravel()


def mean_ratio(url: Column, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio over the characters of a URL and its end; a null URL counts as empty."""

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        grams, starts = url_grams(utf8(urls))
        return pa.array(np.add.reduceat(ratios[grams].astype(np.float64), starts) / np.diff(starts, append=len(grams)))

    return score(F.coalesce(url, F.lit("")))


def best_threshold(bins: list[tuple[bool, int, int]]) -> float:
    """The score with the smallest sum of both error rates, given (accepted, bin, n); of equals the one nearest to 0."""
    accepted, place, n = (np.array(column) for column in zip(*bins)) if bins else np.zeros((3, 0))
    if len({*accepted.tolist()}) < 2:
        return 0.0
    shares = np.where(accepted, n / n[accepted].sum(), n / n[~accepted].sum())
    tries = np.unique([0, *place, *(place + 1)])
    errors = [shares[accepted & (place < least)].sum() + shares[~accepted & (place >= least)].sum() for least in tries]
    return float(min(zip(np.round(errors, 12), np.abs(tries), tries))[2]) / BINS_PER_UNIT


def train(urls: DataFrame) -> UrlModel:
    """Learn from (url, accepted) rows.

    Four fifths of the URLs, by hash, feed the two models and the rest set the
    threshold.  If all URLs are accepted or all rejected, there is nothing to
    tell apart and every score is 0, which accepts.
    """
    known = urls.select(F.coalesce("url", F.lit("")).alias("url"), "accepted").filter("accepted IS NOT NULL")
    calibrating = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    rejected, accepted = count_grams(known.filter(~calibrating))
    if not rejected.any() or not accepted.any():
        return UrlModel(np.zeros(len(accepted), np.float32), 0.0)
    ratios = (log_likelihoods(accepted) - log_likelihoods(rejected)).astype(np.float32)
    place = F.floor(mean_ratio(F.col("url"), ratios) * BINS_PER_UNIT).alias("place")
    bins = known.filter(calibrating).select("accepted", place).groupBy("accepted", "place").count().collect()
    return UrlModel(ratios, best_threshold(bins))


def with_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The columns of urls with host, path and rule (null if none fits).

    ``rules`` maps a host and path, like ``example.net/en/``, to a verdict.  A
    rule fits its host and all subdomains where the path starts with its own;
    the longest one counts.
    """

    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = [F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group) for group in (1, 2)]
    split = urls.withColumns({"host": F.translate(part[0], capitals, capitals.lower()), "path": part[1]})
    longest = sorted(rules, key=lambda rule: (-len(rule), rule))
    return split.withColumn("rule", F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest], F.lit(None).cast("string")))


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every URL: page_id, host, path, rule, verdict and score.

    ``rules`` maps host and path to ``allow`` or ``block``.  URLs that a rule
    decides teach the models what to do with all others.  ``score`` is the
    mean log-likelihood ratio; other URLs are allowed from the calibrated
    threshold on.

    Host and path are empty for a null URL and one without ``://``.  Repeated
    rows are judged, and learned from, each on their own.  An empty table gives no rows.
    """
    ruled = with_rules(pages.select("page_id", "url"), rules)
    verdicts = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    ruled = ruled.withColumn("ruled", verdicts)
    model = train(ruled.select("url", (F.col("ruled") == "allow").alias("accepted")))
    scored = ruled.withColumn("score", mean_ratio(F.col("url"), model.ratios))
    learned = F.when(F.col("score") >= model.threshold, F.lit("allow")).otherwise(F.lit("block"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "score")
