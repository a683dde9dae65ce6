"""Maintain each product's MinHash signature as rating events stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators.minhash import chunked_min_array, minhash_signatures
from tastegraph.session import run_dir
from tastegraph.streaming.common import FILES_PER_BATCH, read_table, run_to_end, table_source

NUM_HASHES = 180
HASH_SEED = 1


def batch_signatures(events: DataFrame) -> DataFrame:
    """Signatures of the products in one micro-batch over the users seen in it (any rating)."""
    return minhash_signatures(events, NUM_HASHES, HASH_SEED)


def merged_signatures(signatures: DataFrame) -> DataFrame:
    """Element-wise minimum of all signatures of a product.

    The minimum over the union of batches equals the signature of the union
    of their audiences, so late rows and repeats can only lower a value to
    its true minimum.
    """
    return chunked_min_array(signatures, "product_id", [f"signature[{k}]" for k in range(NUM_HASHES)])


def current_signatures(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained table: one signature per product."""
    return merged_signatures(read_table(spark, table_dir))


def run_signature_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Consume the events under ``source`` and return the current signatures."""
    run_to_end(spark, source, table_dir, checkpoint_dir, batch_signatures, merged_signatures, max_files_per_trigger, reuse_input=True)
    return current_signatures(spark, table_dir)


def streaming_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rating events of a data folder into fresh signatures; return them."""
    base = run_dir(spark, "minhash_signatures")
    return run_signature_stream(
        spark, table_source(data_dir, "video_ratings"), os.path.join(base, "table"), os.path.join(base, "checkpoint")
    )
