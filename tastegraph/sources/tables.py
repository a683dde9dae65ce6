"""Parquet readers for the four tables of a rating service.

Every reader selects only the columns downstream code uses, so the parquet
scan prunes the rest; filters applied later are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RATING_EVENT_COLUMNS = ["user_id", "product_id", "rating", "rated_at", "loaded_at", "channel"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_video_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events as loaded: user_id, product_id, rating, rated_at, loaded_at, channel."""
    return read_table(spark, data_dir, "video_ratings").select(*RATING_EVENT_COLUMNS)


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out requests with their true rating: user_id, product_id, rating."""
    return read_table(spark, data_dir, "holdout_ratings").select("user_id", "product_id", "rating")


def read_curated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editor-made related-product pairs: product_a, product_b, in either order."""
    return read_table(spark, data_dir, "curated_pairs").select("product_a", "product_b")


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export lines: line_id, file_name, line_no, line."""
    return read_table(spark, data_dir, "rating_lines").select(
        "line_id", "file_name", "line_no", "line"
    )
