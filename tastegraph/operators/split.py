"""Train / hold-out split: requests, training set, overlaps, orphans, cold starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["user_id", "product_id"]


def scoring_requests(holdout: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) requests; the true rating is dropped."""
    return holdout.select(*KEY).distinct()


def holdout_overlap_keys(current: DataFrame, holdout: DataFrame) -> DataFrame:
    """Keys of the current ratings that also occur in the hold-out file."""
    return current.select(*KEY).join(holdout.select(*KEY), KEY, "left_semi")


def training_ratings(current: DataFrame, holdout: DataFrame) -> DataFrame:
    """Current ratings minus every hold-out key, whatever the hold-out rating."""
    return current.join(holdout.select(*KEY), KEY, "left_anti").select(*KEY, "rating")


def holdout_orphans(events: DataFrame, holdout: DataFrame) -> DataFrame:
    """Distinct hold-out rows whose key never occurs among the rating events."""
    return holdout.select(*KEY, "rating").distinct().join(events.select(*KEY), KEY, "left_anti")


def holdout_conflicting_truths(holdout: DataFrame) -> DataFrame:
    """Hold-out keys listed with two or more different true ratings.

    Each distinct (key, rating) row is scored separately, so such a key
    counts once per value in error reports.
    """
    return (
        holdout.select(*KEY, "rating")
        .distinct()
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .filter(F.col("n_values") >= 2)
    )


def cold_start_requests(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Requests whose user or product (or both) has no training rating."""
    users = train.select("user_id").distinct().withColumn("known_user", F.lit(True))
    products = train.select("product_id").distinct().withColumn("known_product", F.lit(True))
    flagged = requests.join(users, "user_id", "left").join(products, "product_id", "left")
    u_missing = F.col("known_user").isNull()
    p_missing = F.col("known_product").isNull()
    reason = (
        F.when(u_missing & p_missing, F.lit("both"))
        .when(u_missing, F.lit("user"))
        .when(p_missing, F.lit("product"))
    )
    return flagged.select(*KEY, reason.alias("reason")).filter(F.col("reason").isNotNull())


def warm_requests(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Requests whose user and product both have training ratings."""
    users = train.select("user_id").distinct()
    products = train.select("product_id").distinct()
    return requests.join(users, "user_id", "left_semi").join(products, "product_id", "left_semi")


def one_rating_per_user(train: DataFrame) -> DataFrame:
    """Each user's training rating of their smallest product id."""
    first = F.min(F.struct("product_id", "rating")).alias("f")
    return train.groupBy("user_id").agg(first).select(
        "user_id", F.col("f.product_id").alias("product_id"), F.col("f.rating").alias("rating")
    )


def labelled_counts(counts: dict[str, DataFrame]) -> DataFrame:
    """Turn named row counts of several DataFrames into one row of bigint columns.

    Each input contributes a one-row (metric, n) aggregate; a pivot lays them
    side by side, so the row is built without any cross join.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n")).withColumn("metric", F.lit(name)) for name, df in counts.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    names = list(counts)
    row = stacked.groupBy().pivot("metric", names).agg(F.first("n"))
    return row.select([F.col(n).cast("long").alias(n) for n in names])
