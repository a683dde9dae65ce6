"""Maintain each product's distinct-rater and row counts over the stream of rating events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.functions.ratings import has_rating
from tastegraph.session import run_dir
from tastegraph.streaming.common import FILES_PER_BATCH, complete_folders, read_table, run_to_end, table_source, write_folder


def rows_per_rater(events: DataFrame) -> DataFrame:
    """Per (product_id, user_id): the number of rows with a present rating."""
    return (
        events.filter(has_rating(F.col("rating")))
        .groupBy("product_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def merged_raters(raters: DataFrame) -> DataFrame:
    """Rows of each (product_id, user_id) over several partial results."""
    return raters.groupBy("product_id", "user_id").agg(F.sum("n_rows").alias("n_rows"))


def counts_per_product(raters: DataFrame) -> DataFrame:
    """product_id, n_raters (distinct users), n_rows (counting rows, repeats included).

    Partial results are summed per (product, user) first, so a user seen in
    several batches counts once as a rater; the per-product step is a
    plain partial-aggregated count and sum, safe for the hot product.
    """
    return merged_raters(raters).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_raters"), F.sum("n_rows").cast("long").alias("n_rows")
    )


def product_rater_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The counts as the last finished run wrote them, one row per product."""
    versions = complete_folders(spark, os.path.join(table_dir, "products"), "base")
    return spark.read.parquet(versions[max(versions)])


def run_rater_counts(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Consume the events under ``source``; write and return the current per-product counts.

    ``table_dir`` gets two tables: raters (rows per product and user) and
    products (the counts, a new version whenever there were new events).
    """
    raters, products = (os.path.join(table_dir, name) for name in ("raters", "products"))
    last = run_to_end(spark, source, raters, checkpoint_dir, rows_per_rater, merged_raters, max_files_per_trigger)
    if last not in complete_folders(spark, products, "base"):
        write_folder(counts_per_product(read_table(spark, raters)), products, "base", last)
    return product_rater_counts(spark, table_dir)


def streaming_product_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rating events of a data folder into fresh counts; return them."""
    base = run_dir(spark, "product_rater_counts")
    return run_rater_counts(
        spark, table_source(data_dir, "video_ratings"), os.path.join(base, "table"), os.path.join(base, "checkpoint")
    )
