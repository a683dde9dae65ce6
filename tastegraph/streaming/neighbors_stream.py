"""Keep each product's ten most similar products current as rating events stream in.

Four tables hold the state, all numbered by micro-batch::

    raters       product and user of every new rater
    signatures   MinHash signatures of the new raters
    pairs        all pairs that agree in a band, with their Jaccard
    neighbors    the ten best of each product

A micro-batch looks up the bands of products whose signature it changed and
counts the overlap of pairs with a product that gained raters.  All other
pairs are carried over.  It reads the state before its own number, so
repeating it after a failure gives the same tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import minhash, similarity
from tastegraph.plans.data import BAND_ROWS, NEIGHBOUR_BANDS, NEIGHBOURS_K
from tastegraph.session import run_dir
from tastegraph.streaming.common import FILES_PER_BATCH, read_state, run_updates, table_source, write_folder
from tastegraph.streaming.minhash_stream import batch_signatures, merged_signatures

RATERS = "product_id long, user_id long"
SIGNATURES = "product_id long, signature array<long>"
PAIRS = "product_a long, product_b long, jaccard double"
NEIGHBORS = "product_id long, neighbor_id long, jaccard double, rank int"


def without(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """The pairs that hold none of the products."""
    for side in ("product_a", "product_b"):
        pairs = pairs.join(products.select(F.col("product_id").alias(side)), side, "left_anti")
    return pairs


def band_matches(changed: DataFrame, signatures: DataFrame) -> DataFrame:
    """Distinct pairs (product_a < product_b) of a changed product and any other that agree in a band."""
    left = minhash.band_keys(changed, NEIGHBOUR_BANDS, BAND_ROWS).withColumnRenamed("product_id", "changed")
    met = left.join(minhash.band_keys(signatures, NEIGHBOUR_BANDS, BAND_ROWS), ["band", "band_key"])
    return similarity.normalize_pairs(met.select("changed", "product_id"), "changed", "product_id")


def neighbor_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that brings all four tables up to date."""
    raters, signatures, pairs, neighbors = (os.path.join(table_dir, name) for name in ("raters", "signatures", "pairs", "neighbors"))

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = read_state(spark, raters, RATERS, number - 1)
        new = batch.select("product_id", "user_id").distinct().join(before, ["product_id", "user_id"], "left_anti")
        write_folder(new, raters, "batch", number)
        new = read_state(spark, raters, RATERS, number, only=True)
        write_folder(batch_signatures(new), signatures, "batch", number)

        old = merged_signatures(read_state(spark, signatures, SIGNATURES, number - 1))
        current = merged_signatures(read_state(spark, signatures, SIGNATURES, number))
        touched = new.select("product_id").distinct()
        changed = current.join(touched, "product_id", "left_semi").join(old, ["product_id", "signature"], "left_anti")

        known = read_state(spark, pairs, PAIRS, number - 1, only=True)
        again = without(known, changed).join(without(known, touched), ["product_a", "product_b"], "left_anti")
        counted = again.select("product_a", "product_b").unionByName(band_matches(changed, current))
        counted = similarity.pair_overlap(counted, read_state(spark, raters, RATERS, number)).select(*known.columns)
        write_folder(without(known, touched).unionByName(counted), pairs, "batch", number)

        edges = similarity.symmetric_edges(read_state(spark, pairs, PAIRS, number, only=True))
        write_folder(similarity.top_neighbors(edges, NEIGHBOURS_K), neighbors, "batch", number)

    return write


def run_neighbor_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Consume the events under ``source`` and return the neighbours of all events so far."""
    neighbors = os.path.join(table_dir, "neighbors")
    last = run_updates(spark, source, neighbors, checkpoint_dir, neighbor_writer(table_dir), max_files_per_trigger)
    return read_state(spark, neighbors, NEIGHBORS, last, only=True)


def streaming_product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rating events of a data folder into a fresh neighbour table; return it."""
    base = run_dir(spark, "product_neighbors")
    return run_neighbor_stream(
        spark, table_source(data_dir, "video_ratings"), os.path.join(base, "table"), os.path.join(base, "checkpoint")
    )
