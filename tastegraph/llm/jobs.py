"""Ready-made jobs: each reads tables of a folder and returns a DataFrame.

Tokenizer files come from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm import bpe_prefix, centroids, context_tree, filter_audit, packing, quality, secret_scan, simhash, token_files, toxicity, url_filter, vector_search
from tastegraph.session import run_dir

BASE_SECRETS = ("assign", "access", "hex")
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a row, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def trusted_ratios(spark: SparkSession, docs: DataFrame, data_dir: str) -> list[float]:
    """Word statistics of the given documents against those labelled as good."""
    return quality.log_ratios(docs, read(spark, data_dir, "labels").filter("quality = 1"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule results and the classifier's verdict for every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.with_quality(docs, trusted_ratios(spark, docs, data_dir)).select("doc_id", "quality.*")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, counted by kind, with all spans as text."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, kind)) for kind in BASE_SECRETS]
    counts = [count.alias(f"n_{kind}") for count, kind in zip(counts, BASE_SECRETS)]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token-id files and describe what is read back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), path)
    tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return token_files.read_token_files(spark, path).select("doc_id", "start", tokens, F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    return described_pieces(packing.pack(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json")))


def described_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and checksum of their ids instead of the ids."""
    length = F.expr("octet_length(ids) div 4").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> tuple[np.ndarray, float]:
    """A model learned from the folds that are not held out; the toxic share is that among their labels."""
    labels = read(spark, data_dir, "labels").filter(fold(3) != 1)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = labels.filter("toxic = 1").select("doc_id")
    return toxicity.train(docs.filter(fold(3) != 1), toxic, min(max(prior, 0.001), 0.5))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scores = toxicity.score(docs, toxicity_model(spark, docs, data_dir))
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document by SimHash."""
    return simhash.near_duplicate_classes(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    docs = read(spark, data_dir, "documents").withColumn("learn", fold(5) != 1)
    return context_tree.score_texts(docs).withColumn("held_out", ~F.col("learn")).drop("learn")


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as checksums."""
    found = bpe_prefix.encode_and_decode(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    ids, decoded = F.sha2(F.array_join("ids", ","), 256), F.sha2("decoded", 256)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), decoded.alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, at every step of all their orders."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its cluster, one of eight."""
    return centroids.cluster(read(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return url_filter.judge(read(spark, data_dir, "pages"), URL_RULES)
