"""Rating predictions: user-based and item-based neighbourhoods, baselines, post-processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.ratings import clamp
from tastegraph.functions.stats import popularity_factor
from tastegraph.operators.neighborhood import NeighbourhoodInputs, gated_product_weights, top_product_weights
from tastegraph.operators.profiles import product_means, product_popularity, user_means

KEY = ["user_id", "product_id"]


def user_based_predictions(
    nb: NeighbourhoodInputs, population: float | None = 3374.0, rho: float | None = None
) -> DataFrame:
    """Unclamped user-based predictions for every warm request.

    prediction = mean(u) when no neighbour weight is non-zero, otherwise
    (mean(u) + dev / den) * ln(population / raters(p)); ``population=None``
    drops the factor and ``rho`` case-amplifies the weights.  Returns
    user_id, product_id, prediction, n_neighbors, weighted.
    """
    # Inner joins with per-user and per-product statistics keep exactly the
    # warm requests, so no separate membership test is needed.
    means = user_means(nb.train).select("user_id", F.col("mean_rating").alias("user_mean"))
    pop = product_popularity(nb.train, population or 1.0).select("product_id", "factor")
    terms = nb.user_neighbour_terms(rho)
    base = nb.requests.join(means, "user_id").join(pop, "product_id").join(terms, KEY, "left")
    weighted = F.coalesce(F.col("den"), F.lit(0.0)) > 0
    blended = F.col("user_mean") + F.col("dev") / F.col("den")
    if population is not None:
        blended = blended * F.col("factor")
    return base.select(
        *KEY,
        F.when(weighted, blended).otherwise(F.col("user_mean")).alias("prediction"),
        F.coalesce(F.col("n_neighbors"), F.lit(0)).cast("long").alias("n_neighbors"),
        weighted.alias("weighted"),
    )


def item_based_predictions(nb: NeighbourhoodInputs, neighbours: DataFrame, n: int = 2) -> DataFrame:
    """Unclamped item-based predictions for every warm request.

    The user's ratings of the n best gated neighbours are averaged with the
    signed Pearson weights: sum(w * r) / sum(|w|); the product's training
    mean is used when no such weight is non-zero.  Returns user_id,
    product_id, prediction, weighted.
    """
    gated = gated_product_weights(nb.expansions, nb.product_weights(), neighbours)
    top = top_product_weights(gated, n)
    terms = top.groupBy(*KEY).agg(
        F.sum(F.col("weight") * F.col("rating")).alias("num"), F.sum(F.abs("weight")).alias("den")
    )
    means = product_means(nb.train).select("product_id", F.col("mean_rating").alias("product_mean"))
    users = user_means(nb.train).select("user_id")
    weighted = F.coalesce(F.col("den"), F.lit(0.0)) > 0
    return (
        nb.requests.join(users, "user_id")
        .join(means, "product_id")
        .join(terms, KEY, "left")
        .select(
            *KEY,
            F.when(weighted, F.col("num") / F.col("den")).otherwise(F.col("product_mean")).alias("prediction"),
            weighted.alias("weighted"),
        )
    )


def product_mean_baseline(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Each request predicted by its product's training mean (user may be cold)."""
    means = product_means(train).select("product_id", F.col("mean_rating").alias("prediction"))
    return requests.select(*KEY).join(means, "product_id").select(*KEY, "prediction")


def user_mean_baseline(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Each request predicted by its user's training mean (product may be cold)."""
    means = user_means(train).select("user_id", F.col("mean_rating").alias("prediction"))
    return requests.select(*KEY).join(means, "user_id").select(*KEY, "prediction")


def clamp_predictions(predictions: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Predictions forced into [lo, hi]: user_id, product_id, prediction."""
    return predictions.select(*KEY, clamp(F.col("prediction"), lo, hi).alias("prediction"))


def rescale_predictions(predictions: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Min-max rescale a batch of predictions onto [lo, hi]; null when the batch range is 0.

    The batch minimum and maximum are one distributed aggregate whose two
    numbers are fetched and used as literals, so the rescale itself is a
    plain projection.  Returns user_id, product_id, raw, prediction.
    """
    bounds = predictions.agg(F.min("prediction").alias("p_lo"), F.max("prediction").alias("p_hi")).collect()[0]
    p_lo, p_hi = bounds["p_lo"], bounds["p_hi"]
    raw = F.col("prediction")
    if p_lo is None or p_hi is None or not p_hi > p_lo:
        scaled = F.lit(None).cast("double")
    else:
        scaled = F.lit(lo) + F.lit(hi - lo) * (raw - F.lit(p_lo)) / F.lit(p_hi - p_lo)
    return predictions.select(*KEY, raw.alias("raw"), scaled.alias("prediction"))


__all__ = [
    "clamp_predictions",
    "item_based_predictions",
    "popularity_factor",
    "product_mean_baseline",
    "rescale_predictions",
    "user_based_predictions",
    "user_mean_baseline",
]
