"""Per-user and per-product statistics of a rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.stats import popularity_factor


def rating_matrix_shape(events: DataFrame) -> DataFrame:
    """Distinct users, products and (user, product) cells, whatever the rating."""
    cells = events.select("user_id", "product_id").distinct()
    return cells.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def audiences(events: DataFrame) -> DataFrame:
    """Long-form audience: distinct (product_id, user_id) over all rows."""
    return events.select("product_id", "user_id").distinct()


def product_audiences(events: DataFrame) -> DataFrame:
    """Each product's ascending array of distinct users and its size."""
    return (
        events.groupBy("product_id")
        .agg(F.sort_array(F.collect_set("user_id")).alias("users"))
        .select("product_id", "users", F.size("users").cast("long").alias("n_users"))
    )


def user_profiles(train: DataFrame) -> DataFrame:
    """Each user's (product_id, rating) pairs in ascending product order."""
    return (
        train.groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("product_id", "rating"))).alias("ratings"))
        .select("user_id", "ratings", F.size("ratings").cast("long").alias("n_ratings"))
    )


def product_profiles(train: DataFrame) -> DataFrame:
    """Each product's (user_id, rating) pairs in ascending user order."""
    return (
        train.groupBy("product_id")
        .agg(F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("ratings"))
        .select("product_id", "ratings", F.size("ratings").cast("long").alias("n_ratings"))
    )


def user_means(train: DataFrame) -> DataFrame:
    """Mean training rating and rating count of each user."""
    return train.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def product_means(train: DataFrame) -> DataFrame:
    """Mean training rating and rating count of each product."""
    return train.groupBy("product_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def product_popularity(train: DataFrame, population: float = 3374.0) -> DataFrame:
    """Training raters of each product and the factor ln(population / raters)."""
    return (
        train.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_raters"))
        .select("product_id", "n_raters", popularity_factor(F.col("n_raters"), population).alias("factor"))
    )


def user_sums(train: DataFrame) -> DataFrame:
    """Per user: rating sum and count, the pieces of every mean."""
    return train.groupBy("user_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings")
    )


def leave_one_out_means(train: DataFrame) -> DataFrame:
    """For each training rating, the user's mean over their other products.

    Per-user sums are aggregated (map-side partial sums) and joined back, so
    no user's rows need to sit in one window partition; null when the user
    has no other rating.
    """
    sums = user_sums(train)
    loo = F.try_divide(F.col("rating_sum") - F.col("rating"), (F.col("n_ratings") - 1).cast("double"))
    return train.join(sums, "user_id").select(
        "user_id", "product_id", F.when(F.col("n_ratings") > 1, loo).alias("loo_mean")
    )
