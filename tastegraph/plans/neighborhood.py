"""Jobs exposing the neighbourhood steps and the raw neighbourhood predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators import neighborhood, predict
from tastegraph.plans.data import RatingData
from tastegraph.session import materialize

CASE_AMPLIFICATION = 1.5
POPULATION = 3374.0


def co_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared products, with both ratings, of every user pair a user-based request needs."""
    return RatingData(spark, data_dir, stage_train=True).neighbourhood.co_rated_products()


def co_rating_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common raters, with both ratings, of every product pair an item-based request needs."""
    return RatingData(spark, data_dir, stage_train=True).neighbourhood.co_rating_users()


def user_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weight of each needed user pair over their shared training products."""
    return RatingData(spark, data_dir, stage_train=True).neighbourhood.user_weights()


def product_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson weight of each needed product pair over their common training raters."""
    return RatingData(spark, data_dir, stage_train=True).neighbourhood.product_weights()


def amplified_user_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """User Pearson weights with case amplification (rho = 1.5)."""
    w = RatingData(spark, data_dir, stage_train=True).neighbourhood.user_weights()
    return neighborhood.amplified_weights(w, CASE_AMPLIFICATION)


def gated_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warm request, each other rated product's weight, zeroed outside the ten-neighbour gate."""
    d = RatingData(spark, data_dir, stage_train=True)
    nb = d.neighbourhood
    # An expansion exists only for a user with training ratings, and a product
    # weight only for a product with training raters, so every row is warm.
    return neighborhood.gated_product_weights(nb.expansions, nb.product_weights(), d.neighbours())


def top_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warm request, the two largest signed gated weights."""
    return neighborhood.top_product_weights(gated_product_weights(spark, data_dir), 2)


def user_based_raw(data: RatingData, population: float | None = POPULATION, rho: float | None = None) -> DataFrame:
    return predict.user_based_predictions(data.neighbourhood, population, rho)


def item_based_raw(data: RatingData, source: str = "all") -> DataFrame:
    return predict.item_based_predictions(data.neighbourhood, data.neighbours(source), 2)


def user_based_raw_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped user-based predictions with n_neighbors and whether weights were used."""
    return user_based_raw(RatingData(spark, data_dir, stage_train=True))


def user_based_no_factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped user-based predictions without the inverse-popularity factor."""
    return user_based_raw(RatingData(spark, data_dir, stage_train=True), population=None).select("user_id", "product_id", "prediction")


def user_based_amplified_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped user-based predictions with case-amplified weights."""
    raw = user_based_raw(RatingData(spark, data_dir, stage_train=True), rho=CASE_AMPLIFICATION)
    return raw.select("user_id", "product_id", "prediction")


def item_based_raw_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped item-based predictions with whether the product-mean fallback was used."""
    return item_based_raw(RatingData(spark, data_dir, stage_train=True))


def item_based_train_neighbors_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped item-based predictions whose neighbour gate is built from training ratings only."""
    return predict.clamp_predictions(item_based_raw(RatingData(spark, data_dir, stage_train=True), source="train"))


def rescaled_item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw item-based predictions min-max rescaled onto [0, 5] over the batch."""
    raw = item_based_raw(RatingData(spark, data_dir, stage_train=True))
    return predict.rescale_predictions(materialize(raw, spark, "raw-predictions"))


def product_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request predicted by its product's mean training rating."""
    d = RatingData(spark, data_dir)
    return predict.product_mean_baseline(d.requests, d.train)


def user_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request predicted by its user's mean training rating."""
    d = RatingData(spark, data_dir)
    return predict.user_mean_baseline(d.requests, d.train)

# Jobs of this module, by name.
JOB_NAMES = [
    "co_rated_products",
    "co_rating_users",
    "user_pearson_weights",
    "product_pearson_weights",
    "amplified_user_weights",
    "gated_product_weights",
    "top_product_weights",
    "user_based_raw_predictions",
    "user_based_no_factor_predictions",
    "user_based_amplified_predictions",
    "item_based_raw_predictions",
    "item_based_train_neighbors_predictions",
    "rescaled_item_based_predictions",
    "product_mean_baseline",
    "user_mean_baseline",
]
