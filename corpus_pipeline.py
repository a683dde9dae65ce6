"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written before the next one reads it.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm import jobs, packing, quality, secret_scan, simhash, toxicity
from tastegraph.session import materialize


def unused(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores behind it as it takes to differ from all columns."""
    while name in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, docs, data_dir))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    name = unused(docs, "quality")
    judged = quality.with_quality(docs, jobs.trusted_ratios(spark, docs, data_dir), name=name)
    return judged.filter(F.col(name)["kept"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate class: one with the smallest doc_id, or with none if the whole class has none.

    Ids can be missing or repeated, so rows are told apart by a key of their own.
    """
    key = unused(docs, "row_key")
    keyed = materialize(docs.withColumn(key, F.monotonically_increasing_id()), spark, "keyed-documents")
    classes = simhash.near_duplicate_classes(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    members = classes.select(F.col("doc_id").alias(key), "component_id").join(keyed.select(key, "doc_id"), key)
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", key)).alias("first")
    kept = members.groupBy("component_id").agg(first).select(f"first.{key}")
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and n_chars brought up to date."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 tokens, with their ids."""
    return packing.pack(docs, jobs.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, name)
    return docs
