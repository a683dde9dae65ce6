"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic texts too, so it can't serve as the clean side of a
classifier.  Positive-unlabelled learning subtracts the toxic share from the
unlabelled risk; that estimate is kept from falling below zero, since a model
that fits the samples too closely would drive it there.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import map_slices, utf8
from tastegraph.llm.vocabularies import Remembered
from tastegraph.session import materialize

BUCKETS = 1 << 18
GRAMS = (3, 4, 5, 6)
TOXIC_DOCS = 1200
UNLABELLED_DOCS = 3000
LEAST_DOCS, LEAST_DEVIATIONS = 3, 4
STEPS, RATE, SHRINK = 60, 0.05, 4e-4
EDGES = b".,;:!?#$%&*|<>\"'()[]{}"


class Features:
    """Buckets of the words and letter n-grams that occur in a text, each once."""

    def __init__(self):
        self.words = Remembered(self.word)
        self.last = np.zeros(BUCKETS, np.int64)

    def word(self, word: bytes) -> bytes:
        whole = b"^" + word.strip(EDGES) + b"$"
        grams = [whole[i : i + n] for n in GRAMS for i in range(len(whole) - n + 1)]
        return np.array([zlib.crc32(gram) % BUCKETS for gram in [*grams, whole]], "<i4").tobytes()

    def __call__(self, text: bytes) -> np.ndarray:
        buckets = np.frombuffer(b"".join(map(self.words.__getitem__, set(text.lower().split()))), "<i4")
        order = np.arange(len(buckets))
        self.last[buckets] = order
        return buckets[self.last[buckets] == order]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def bucket_counts(sampled: DataFrame) -> np.ndarray:
    """How many unlabelled (first row) and toxic texts (second row) hold each bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("unlabelled", pa.int64()), ("toxic", pa.int64())])

    def make():
        features = Features()

        def run(batch):
            counts = np.zeros((2, BUCKETS), np.int64)
            for kind, text in zip(batch["kind"].to_pylist(), utf8(batch["text"])):
                counts[kind, features(text)] += 1
            found = np.flatnonzero(counts.any(axis=0))
            return {"bucket": found.astype(np.int32), "unlabelled": counts[0, found], "toxic": counts[1, found]}

        return run

    found = map_slices(sampled, make, schema).groupBy("bucket").agg(F.sum("unlabelled").alias("unlabelled"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, BUCKETS), np.int64)
    counts[:, found["bucket"].to_numpy()] = found["unlabelled"].to_numpy(), found["toxic"].to_numpy()
    return counts


def telling(counts: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Whether each bucket occurs in clearly more toxic texts than unlabelled ones.

    Takes the result of ``bucket_counts`` and the number of texts of either
    kind.  A telling bucket needs LEAST_DOCS toxic texts, and a difference of
    shares of at least LEAST_DEVIATIONS times its standard deviation if both
    shares were equal.
    """
    pooled = (sum(counts) + 0.5) / (sum(sizes) + 1)
    deviation = np.sqrt(pooled * (1 - pooled) * sum(1 / size for size in sizes))
    difference = counts[1] / sizes[1] - counts[0] / sizes[0]
    return (counts[1] >= LEAST_DOCS) & (difference > LEAST_DEVIATIONS * deviation)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model that minimise the non-negative risk.

    With losses l+ and l- for calling a text toxic or clean, the risk is
    prior * E_toxic[l+] + max(0, E_unlabelled[l-] - prior * E_toxic[l-]).
    While the second part is below zero, steps raise it again.  Only buckets
    that occur in the given texts get a weight.
    """
    texts = [np.append(text, BUCKETS) for text in [*toxic, *unlabelled]]
    sizes = np.array([len(text) for text in texts])
    buckets, starts = np.concatenate(texts), np.cumsum(sizes) - sizes
    is_toxic = np.arange(len(texts)) < len(toxic)
    share = np.where(is_toxic, -prior / len(toxic), 1 / len(unlabelled))
    weights, mean, square = np.zeros((3, BUCKETS + 1))
    for step in range(1, STEPS + 1):
        score = np.add.reduceat(weights[buckets], starts)
        toxicity = sigmoid(score)
        clean_risk = share @ np.logaddexp(0, score)
        slope = share * toxicity
        if clean_risk >= 0:
            slope += np.where(is_toxic, prior * (toxicity - 1) / len(toxic), 0)
        else:
            slope = -slope
        gradient = np.bincount(buckets, np.repeat(slope, sizes), BUCKETS + 1) + SHRINK * weights
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        weights -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return weights[:-1].astype(np.float32), float(weights[-1])


def train(docs: DataFrame, toxic: DataFrame, prior: float) -> tuple[np.ndarray, float]:
    """Learn a model from documents, the doc_ids of confirmed toxic ones and the expected toxic share.

    At most TOXIC_DOCS confirmed and UNLABELLED_DOCS other documents are used,
    chosen by a hash of their id, each with its whole text; an id with several
    texts counts once, with the least of them.  Tasks extract the
    features; of each text only those that tell toxic texts from others reach
    the driver.  Without any of either kind the model scores every text with
    ``prior``.
    """

    def sample(ids: DataFrame, count: int, kind: int) -> DataFrame:
        chosen = ids.select(F.col("doc_id").cast("long").alias("chosen")).dropna().distinct()
        return chosen.orderBy(F.xxhash64("chosen"), "chosen").limit(count).withColumn("kind", F.lit(kind))

    chosen = sample(toxic, TOXIC_DOCS, 1).unionByName(sample(docs, UNLABELLED_DOCS, 0))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen"))
    sampled = materialize(rows.groupBy("kind", "doc_id").agg(F.min("text").alias("text")), docs.sparkSession, "toxicity-sample")
    sizes = dict(map(tuple, sampled.groupBy("kind").count().collect()))
    if len(sizes) < 2:
        return np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior)))
    used = telling(bucket_counts(sampled), [sizes[0], sizes[1]])
    schema = pa.schema([("kind", pa.int32()), ("doc_id", pa.int64()), ("buckets", pa.binary())])

    def make():
        features = Features()

        def run(batch):
            found = map(features, utf8(batch["text"]))
            return {"kind": batch["kind"], "doc_id": batch["doc_id"], "buckets": [text[used[text]].tobytes() for text in found]}

        return run

    found = sorted(map(tuple, map_slices(sampled, make, schema).collect()))
    toxic_texts, unlabelled = ([np.frombuffer(buckets, "<i4") for kind, _, buckets in found if kind == k] for k in (1, 0))
    return fit(toxic_texts, unlabelled, prior)


def scorer(model: tuple[np.ndarray, float]) -> Callable[[list[bytes]], list[float]]:
    """A function that gives texts their toxicity between 0 and 1."""
    weights, bias = model
    features = Features()
    return lambda texts: sigmoid(np.array([weights[features(text)].sum() + bias for text in texts])).tolist()


def score(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(doc_id, score) of every row, from the whole text; null and empty texts get the score of a text without words."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def make():
        rate = scorer(model)
        return lambda batch: {"doc_id": batch["doc_id"], "score": rate(utf8(batch["text"]))}

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, float], limit: float = 0.7) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""

    def run(batches):
        rate = scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(np.array(rate(utf8(batch["text"]))) < limit, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
