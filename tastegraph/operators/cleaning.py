"""Cleaning raw rating events: current ratings, invalid rows, quality audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.ratings import has_rating

KEY = ["user_id", "product_id"]
EVENT_COLUMNS = ["user_id", "product_id", "rating", "rated_at", "loaded_at", "channel"]


def latest_ratings(events: DataFrame) -> DataFrame:
    """One current rating per (user_id, product_id).

    Null and NaN ratings are ignored; any other value is kept, even outside
    the star scale.  The winner is the row with the greatest rated_at, then
    loaded_at, then rating, so late deliveries never overwrite newer ratings
    and exact repeats change nothing.  ``max`` over a struct is a declarative
    aggregate, so each map task pre-reduces its rows before the shuffle.
    """
    winner = F.max(F.struct("rated_at", "loaded_at", "rating")).alias("w")
    return (
        events.filter(has_rating(F.col("rating")))
        .groupBy(*KEY)
        .agg(winner)
        .select(*KEY, F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at"))
    )


def invalid_rating_rows(events: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Every event whose rating is null, NaN or outside [lo, hi], with the reason."""
    r = F.col("rating")
    reason = (
        F.when(r.isNull(), F.lit("null"))
        .when(F.isnan(r), F.lit("nan"))
        .when((r < lo) | (r > hi), F.lit("out_of_range"))
    )
    return (
        events.select("user_id", "product_id", "rating", "rated_at", "loaded_at", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def rating_load_audit(events: DataFrame, lo: float = 0.0, hi: float = 5.0, late_hours: int = 24) -> DataFrame:
    """One row of load-quality counts over all rating events.

    Identical rows are first collapsed with their multiplicity (one shuffle on
    all six columns, pre-aggregated map-side); a second, much smaller
    aggregation per key then yields distinct keys and every counter.
    """
    r = F.col("rating")
    late = F.col("loaded_at") > F.col("rated_at") + F.expr(f"INTERVAL {late_hours} HOURS")
    rows = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("c")).otherwise(0))

    per_key = rows.groupBy(*KEY).agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        weighted(r.isNull()).alias("n_null"),
        weighted(F.isnan(r)).alias("n_nan"),
        weighted(has_rating(r) & ((r < lo) | (r > hi))).alias("n_oor"),
        weighted(has_rating(r)).alias("n_valid"),
        weighted(late).alias("n_late"),
    )
    out = per_key.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null").alias("n_null_rating"),
        F.sum("n_nan").alias("n_nan_rating"),
        F.sum("n_oor").alias("n_out_of_range"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeated_rows"),
        F.count_if(F.col("n_valid") > 0).alias("n_keys"),
        (F.sum("n_valid") - F.count_if(F.col("n_valid") > 0)).alias("n_superseded"),
        F.sum("n_late").alias("n_late"),
    )
    return out.select([F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns])


def conflicting_rating_keys(events: DataFrame) -> DataFrame:
    """Keys whose present ratings carry at least two distinct values."""
    return (
        events.filter(has_rating(F.col("rating")))
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .filter(F.col("n_values") >= 2)
    )
