"""Jobs that clean rating events and build the train / hold-out split."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators import cleaning, profiles, split
from tastegraph.plans.data import RatingData, keyed_events
from tastegraph.session import run_dir


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and product: the latest rated, then loaded, then highest."""
    return RatingData(spark, data_dir).current


def invalid_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events whose rating is null, NaN or outside [0, 5], with the reason."""
    return cleaning.invalid_rating_rows(RatingData(spark, data_dir).events)


def rating_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of load-quality counts: nulls, NaNs, out of range, repeats, keys, superseded, late."""
    return cleaning.rating_load_audit(RatingData(spark, data_dir).events)


def conflicting_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys rated with two or more distinct present values."""
    return cleaning.conflicting_rating_keys(keyed_events(spark, data_dir))


def holdout_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows whose key never occurs among the rating events."""
    d = RatingData(spark, data_dir)
    return split.holdout_orphans(d.events, d.holdout)


def scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prediction requests from the hold-out file."""
    return RatingData(spark, data_dir).requests


def holdout_overlap_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the current ratings that also occur in the hold-out file."""
    d = RatingData(spark, data_dir)
    return split.holdout_overlap_keys(d.current, d.holdout)


def training_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the training set, write it as a parquet table and return that table."""
    path = output_dir or run_dir(spark, "training_ratings")
    RatingData(spark, data_dir).train.write.mode("errorifexists").parquet(os.path.join(path, "training_ratings"))
    return spark.read.parquet(os.path.join(path, "training_ratings"))


def holdout_conflicting_truths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out keys carrying two or more different true ratings."""
    return split.holdout_conflicting_truths(RatingData(spark, data_dir).holdout)


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose user, product or both have no training rating."""
    return RatingData(spark, data_dir, events=keyed_events(spark, data_dir)).cold


def training_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of split sizes: current, requests, overlap, training, cold, training users and products."""
    d = RatingData(spark, data_dir, stage_train=True)
    return split.labelled_counts(
        {
            "n_current": d.current,
            "n_requests": d.requests,
            "n_overlap": split.holdout_overlap_keys(d.current, d.holdout),
            "n_training": d.train,
            "n_cold": d.cold,
            "n_train_users": d.train.select("user_id").distinct(),
            "n_train_products": d.train.select("product_id").distinct(),
        }
    )


def one_rating_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's training rating of their smallest product id."""
    return split.one_rating_per_user(RatingData(spark, data_dir).train)


def rating_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, products and cells over all rating events."""
    return profiles.rating_matrix_shape(RatingData(spark, data_dir).events)


def product_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's sorted distinct users over all events."""
    return profiles.product_audiences(RatingData(spark, data_dir).events)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's training (product_id, rating) pairs."""
    return profiles.user_profiles(RatingData(spark, data_dir).train)


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's training (user_id, rating) pairs."""
    return profiles.product_profiles(RatingData(spark, data_dir).train)


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating of each user."""
    return profiles.user_means(RatingData(spark, data_dir).train)


def product_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating of each product."""
    return profiles.product_means(RatingData(spark, data_dir).train)


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training raters per product and the factor ln(3374 / raters)."""
    return profiles.product_popularity(RatingData(spark, data_dir).train)


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each training rating, the user's mean over their other products."""
    return profiles.leave_one_out_means(RatingData(spark, data_dir).train)

# Jobs of this module, by name.
JOB_NAMES = [
    "latest_ratings",
    "invalid_rating_rows",
    "rating_load_audit",
    "conflicting_rating_keys",
    "holdout_orphans",
    "scoring_requests",
    "holdout_overlap_keys",
    "training_ratings",
    "cold_start_requests",
    "holdout_conflicting_truths",
    "training_split_counts",
    "one_rating_per_user",
    "rating_matrix_shape",
    "product_audiences",
    "user_profiles",
    "product_profiles",
    "user_means",
    "product_means",
    "product_popularity",
    "leave_one_out_means",
]
