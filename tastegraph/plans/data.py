"""Lazily built, shared inputs of every job over one data folder."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import cleaning, minhash, profiles, similarity, split
from tastegraph.operators.neighborhood import NeighbourhoodInputs
from tastegraph.session import materialize
from tastegraph.sources import tables

# Banding used to find similar products (36 bands) and item-based neighbours (35 bands), 5 rows each.
SIMILAR_BANDS = 36
NEIGHBOUR_BANDS = 35
BAND_ROWS = 5
NUM_HASHES = 180
HASH_SEED = 1
NEIGHBOURS_K = 10
# Rating events for one task, where events are dealt by key.
TASK_EVENTS = 1_000_000


def keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating events dealt by user and product.

    A larger table makes more parts, not larger ones, so jobs that group or
    join by this key need no more memory for a task.
    """
    events = tables.read_video_ratings(spark, data_dir)
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(events.count() / TASK_EVENTS))
    return events.repartition(parts, "user_id", "product_id")


class RatingData:
    """The tables of one data folder and the DataFrames derived from them.

    Every property is a lazy DataFrame built once per instance, so a job
    that uses, say, the training set in several branches hands Spark one
    plan in which the shared sub-plans are recognised and their shuffles
    reused.
    """

    def __init__(self, spark: SparkSession, data_dir: str = "", stage_train: bool = False, events: DataFrame | None = None):
        """``events`` stands in for the folder's rating events.  ``stage_train`` writes the training set, and the audience if it is used,
        once as parquet tables in the shared folder; jobs that read them in many
        branches then scan those tables instead of re-deriving them from the
        events each time."""
        self.spark = spark
        self.data_dir = data_dir
        self.stage_train = stage_train
        if events is not None:
            self.events = events

    @cached_property
    def events(self) -> DataFrame:
        return tables.read_video_ratings(self.spark, self.data_dir)

    @cached_property
    def holdout(self) -> DataFrame:
        return tables.read_holdout(self.spark, self.data_dir)

    @cached_property
    def curated(self) -> DataFrame:
        return tables.read_curated_pairs(self.spark, self.data_dir)

    @cached_property
    def lines(self) -> DataFrame:
        return tables.read_rating_lines(self.spark, self.data_dir)

    @cached_property
    def current(self) -> DataFrame:
        """One current rating per key (null and NaN ignored)."""
        return cleaning.latest_ratings(self.events)

    @cached_property
    def train(self) -> DataFrame:
        """Current ratings minus hold-out keys."""
        train = split.training_ratings(self.current, self.holdout)
        return materialize(train, self.spark, "train") if self.stage_train else train

    @cached_property
    def requests(self) -> DataFrame:
        """Distinct hold-out keys."""
        return split.scoring_requests(self.holdout)

    @cached_property
    def warm(self) -> DataFrame:
        """Requests whose user and product both have training ratings."""
        return split.warm_requests(self.requests, self.train)

    @cached_property
    def cold(self) -> DataFrame:
        return split.cold_start_requests(self.requests, self.train)

    @cached_property
    def audience(self) -> DataFrame:
        """Distinct (product_id, user_id) over all events, whatever the rating."""
        audience = profiles.audiences(self.events)
        return materialize(audience, self.spark, "audience") if self.stage_train else audience

    @cached_property
    def train_audience(self) -> DataFrame:
        """Distinct (product_id, user_id) of the training set."""
        return profiles.audiences(self.train)

    @cached_property
    def signatures(self) -> DataFrame:
        return minhash.minhash_signatures(self.events, NUM_HASHES, HASH_SEED)

    @cached_property
    def train_signatures(self) -> DataFrame:
        return minhash.minhash_signatures(self.train, NUM_HASHES, HASH_SEED)

    @cached_property
    def neighbourhood(self) -> NeighbourhoodInputs:
        return NeighbourhoodInputs(self.train, self.requests)

    @cached_property
    def classes(self) -> DataFrame:
        """Products with identical audiences, over all events."""
        return similarity.audience_classes(self.audience)

    @cached_property
    def train_classes(self) -> DataFrame:
        """Products with identical audiences in the training set."""
        return similarity.audience_classes(self.train_audience)

    def _of(self, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Signatures, audience and classes from all events or from training only."""
        if source == "all":
            return self.signatures, self.audience, self.classes
        return self.train_signatures, self.train_audience, self.train_classes

    def class_candidates(self, bands: int, source: str) -> DataFrame:
        """LSH candidate pairs among one product of each class."""
        signatures, _, classes = self._of(source)
        named = classes.filter("product_id = class_id").select("product_id")
        return minhash.lsh_candidates(signatures.join(named, "product_id", "left_semi"), bands, BAND_ROWS)

    def candidates(self, bands: int = SIMILAR_BANDS, source: str = "all") -> DataFrame:
        """LSH candidate pairs with n_bands, from all events or from training only.

        Products with identical audiences agree in every band, so only one of
        each class is looked up and its pairs are expanded afterwards.
        """
        classes = self._of(source)[2]
        itself = [F.col("class_id").alias(name) for name in ("product_a", "product_b")]
        alike = classes.filter("product_id != class_id").select(*itself, F.lit(bands).alias("n_bands")).distinct()
        return similarity.expand_pairs(self.class_candidates(bands, source).unionByName(alike), classes)

    def verified(self, bands: int = SIMILAR_BANDS, source: str = "all") -> DataFrame:
        """Candidate pairs with their exact audience Jaccard."""
        _, audience, classes = self._of(source)
        found = similarity.pair_overlap(self.class_candidates(bands, source), audience)
        alike = classes.filter("product_id != class_id").select(F.col("class_id").alias("product_id")).distinct()
        n, itself = F.col("n_users"), [F.col("product_id").alias(name) for name in ("product_a", "product_b")]
        alike = similarity.audience_sizes(audience).join(alike, "product_id").select(*itself, n.alias("n_common"), n.alias("n_union"), F.lit(1.0).alias("jaccard"))
        return similarity.expand_pairs(found.unionByName(alike), classes)

    def neighbours(self, source: str = "all") -> DataFrame:
        """Each product's ten nearest 35-band candidate neighbours."""
        _, audience, classes = self._of(source)
        edges = similarity.symmetric_edges(similarity.pair_overlap(self.class_candidates(NEIGHBOUR_BANDS, source), audience))
        return similarity.top_neighbors_of_members(edges, classes, NEIGHBOURS_K)
