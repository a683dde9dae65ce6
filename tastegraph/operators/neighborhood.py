"""Neighbourhood building blocks for user-based and item-based prediction.

The expensive part of neighbourhood prediction is finding, for each request
(u, p), the other users v who rated p *and* share a product with u.  Pairing
every requester with every rater of p would cost (requests x raters) rows,
which the hot product makes quadratic.  Instead every request is expanded
only through the user's own ratings q and the co-raters of the product pair
(p, q).  The work is then close to the number of neighbours, and ``meetings``
does it without shuffling them.

Inputs use ``train`` = (user_id, product_id, rating) with unique keys and
``requests`` = distinct (user_id, product_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.functions.stats import amplify, pearson_from_sums
from tastegraph.operators.meetings import SHARED, STEPS, TERMS, WEIGHTS, meet, pair_weights, request_terms, shared_products
from tastegraph.operators.pairing import pair_within
from tastegraph.operators.profiles import user_sums


def request_expansions(train: DataFrame, requests: DataFrame) -> DataFrame:
    """(user_id, product_id, neighbor_id, x): each request with each other training rating of its user."""
    own = train.select("user_id", F.col("product_id").alias("neighbor_id"), F.col("rating").alias("x"))
    return (
        requests.select("user_id", "product_id")
        .join(own, "user_id")
        .filter(F.col("neighbor_id") != F.col("product_id"))
    )


def needed_product_pairs(expansions: DataFrame) -> DataFrame:
    """Distinct (product_id, neighbor_id) pairs some request needs."""
    return expansions.select("product_id", "neighbor_id").distinct()


def with_deviations(train: DataFrame) -> DataFrame:
    """Training rows with deg (the user's rating count) and dev = rating minus
    the user's mean over their other products (null for a single rating)."""
    sums = user_sums(train)
    loo = F.try_divide(F.col("rating_sum") - F.col("rating"), (F.col("n_ratings") - 1).cast("double"))
    return train.join(sums, "user_id").select(
        "user_id",
        "product_id",
        "rating",
        F.col("n_ratings").alias("deg"),
        (F.col("rating") - F.when(F.col("n_ratings") > 1, loo)).alias("dev"),
    )


def pair_co_raters(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each of the distinct (product_id, neighbor_id) pairs, the users who rated both.

    Returns product_id, neighbor_id, user_id, x (rating of product_id),
    y (rating of neighbor_id) and dev (x minus that user's mean over their
    other products).  A user's ratings meet each other in cells of bounded size
    however much a user rated.  Two ratings meet once, smaller product first,
    and only then take the directions that are asked for.
    """
    rated = with_deviations(train)
    low, high = (
        rated.select("user_id", F.col("product_id").alias(end), F.col("rating").alias(f"{end}_rating"), F.col("dev").alias(f"{end}_dev"), "deg")
        for end in ("low", "high")
    )
    asked = pairs.select(
        F.least("product_id", "neighbor_id").alias("low"),
        F.greatest("product_id", "neighbor_id").alias("high"),
        (F.col("product_id") < F.col("neighbor_id")).alias("rising"),
    )
    met = pair_within(low, high, "user_id", ("low", "high"), "deg").filter("low < high").join(asked, ["low", "high"])

    def directed(name: str, rising: str, falling: str):
        return F.when(F.col("rising"), F.col(rising)).otherwise(F.col(falling)).alias(name)

    return met.select(
        directed("product_id", "low", "high"),
        directed("neighbor_id", "high", "low"),
        "user_id",
        directed("x", "low_rating", "high_rating"),
        directed("y", "high_rating", "low_rating"),
        directed("dev", "low_dev", "high_dev"),
    )


def pearson_weights(rows: DataFrame, keys: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """Pearson weight per group of paired observations, with n_common.

    Count and five sums are declarative aggregates (partial, map-side); the
    weight follows the one-pass formula of ``pearson_from_sums``.
    """
    X, Y = F.col(x), F.col(y)
    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum(X).alias("sx"),
        F.sum(Y).alias("sy"),
        F.sum(X * Y).alias("sxy"),
        F.sum(X * X).alias("sxx"),
        F.sum(Y * Y).alias("syy"),
    )
    weight = pearson_from_sums(
        F.col("n_common"), F.col("sx"), F.col("sy"), F.col("sxy"), F.col("sxx"), F.col("syy")
    )
    return sums.select(*keys, "n_common", weight.alias("weight"))


class NeighbourhoodInputs:
    """Shared intermediate results of one train / request split.

    Building them once lets user-based and item-based prediction, and their
    variants, reuse the same expansions and co-rater rows in one plan.
    """

    def __init__(self, train: DataFrame, requests: DataFrame):
        self.train = train
        self.requests = requests
        self.expansions = request_expansions(train, requests)
        self.pairs = needed_product_pairs(self.expansions)
        self.co_raters = pair_co_raters(train, self.pairs)

    def co_rating_users(self) -> DataFrame:
        """product_id, neighbor_id, user_id, x, y for every needed product pair."""
        return self.co_raters.select("product_id", "neighbor_id", "user_id", "x", "y")

    def product_weights(self) -> DataFrame:
        """Pearson weight of every needed product pair over its co-raters."""
        return pearson_weights(self.co_raters, ["product_id", "neighbor_id"])

    def _user_pairs(self, finish, schema) -> DataFrame:
        """Rows of every user pair (u, v) that a request needs, v having rated a product requested for u.

        A pair that several requests need belongs to the one with the
        smallest product: the others leave out raters of earlier products.
        """
        other = self.requests.select("user_id", F.col("product_id").alias("shared_id"))
        earlier = self.requests.select("user_id", "product_id").join(other, "user_id").filter("shared_id < product_id")
        asked = self._asked().unionByName(earlier.withColumns({"x": F.lit(0.0), "earlier": F.lit(True)}))
        pairs = asked.select("product_id", F.col("shared_id").alias("neighbor_id")).distinct()
        return meet(asked, _raters(pair_co_raters(self.train, pairs)), self.requests, self.train, finish, schema)

    def _asked(self) -> DataFrame:
        shared = F.col("neighbor_id").alias("shared_id")
        return self.expansions.select("user_id", "product_id", shared, "x", F.lit(False).alias("earlier"))

    def co_rated_products(self) -> DataFrame:
        """user_id, neighbor_id, product_id (shared), x, y: one row per shared product of a needed user pair."""
        return self._user_pairs(shared_products, SHARED)

    def user_weights(self) -> DataFrame:
        """Pearson weight of every needed user pair over their shared products."""
        return self._user_pairs(pair_weights, WEIGHTS)

    def user_neighbour_terms(self, rho: float | None = None) -> DataFrame:
        """Per request: n_neighbors, den = sum |w| and dev = sum w * (r(v,p) - loo mean of v).

        Requests meet the raters of their product in cells, where the products
        that u and v share give the pair's Pearson weight; only one row per
        request and cell is shuffled.  With ``rho`` the weights are
        case-amplified first.

        Neighbours whose deviation isn't finite, because of an infinite
        rating, count in n_neighbors but carry no weight.
        """
        terms = meet(self._asked(), _raters(self.co_raters), self.requests, self.train, request_terms(rho), TERMS)
        sums = [(F.sum(f"{name}_whole") + F.sum(f"{name}_steps") / STEPS).alias(name) for name in ("den", "dev")]
        return terms.groupBy("user_id", "product_id").agg(F.sum("n_neighbors").alias("n_neighbors"), *sums)


def _raters(co_raters: DataFrame) -> DataFrame:
    return co_raters.select("product_id", F.col("neighbor_id").alias("shared_id"), "user_id", "y", "dev")


def amplified_weights(weights: DataFrame, rho: float = 1.5) -> DataFrame:
    """user_id, neighbor_id, weight, amplified = weight * |weight|^(rho - 1)."""
    return weights.select("user_id", "neighbor_id", "weight", amplify(F.col("weight"), rho).alias("amplified"))


def gated_product_weights(expansions: DataFrame, product_weights: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Per request, each other rated product with a Pearson weight, zeroed outside the top neighbours.

    Zero rows are kept: they outrank negative weights when the best two are
    chosen.
    """
    gate = neighbours.select("product_id", "neighbor_id", F.lit(True).alias("in_top"))
    return (
        expansions.join(product_weights.select("product_id", "neighbor_id", "weight"), ["product_id", "neighbor_id"])
        .join(gate, ["product_id", "neighbor_id"], "left")
        .select(
            "user_id",
            "product_id",
            "neighbor_id",
            F.when(F.col("in_top"), F.col("weight")).otherwise(F.lit(0.0)).alias("weight"),
            F.col("x").alias("rating"),
        )
    )


def top_product_weights(gated: DataFrame, n: int = 2) -> DataFrame:
    """Per request, the n largest signed weights, ties to the larger neighbour id."""
    w = Window.partitionBy("user_id", "product_id").orderBy(F.col("weight").desc(), F.col("neighbor_id").desc())
    return (
        gated.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("user_id", "product_id", "neighbor_id", "weight", "rating", F.col("rank").cast("int").alias("rank"))
    )
