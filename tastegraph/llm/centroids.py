"""K-means on whole numbers, with vectors cut into blocks of columns.

Vectors lie in chunks of rows, and each chunk in blocks of columns.  A block
adds its part to the distances of its chunk's vectors, and later its part to
the sums that make the new centroids, so no task needs whole vectors.  All
sums are exact: results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastegraph.llm.vector_search import whole_vectors
from tastegraph.session import materialize

COLUMNS = 32
ROWS = 4096
LARGEST = 1 << 27
BLOCKS = pa.schema([("chunk", pa.int64()), ("block", pa.int32()), ("ids", pa.list_(pa.int64())), ("data", pa.binary())])
PARTIAL = pa.schema([("chunk", pa.int64()), ("distances", pa.binary())])
NEAREST = pa.schema([("chunk", pa.int64()), ("clusters", pa.binary()), ("distances", pa.binary())])
SUMS = pa.schema([("cluster", pa.int32()), ("dimension", pa.int32()), ("total", pa.int64()), ("n", pa.int64())])
MEMBERS = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])


def pack(numbers: np.ndarray) -> bytes:
    """A matrix of whole numbers: the width of its rows and of its numbers in bytes, then the numbers, as narrow as they allow."""
    peak = int(np.abs(numbers).max(initial=0))
    size = 2 if peak < 1 << 15 else 4 if peak < 1 << 31 else 8
    return np.array([numbers.shape[1], size], np.int32).tobytes() + numbers.astype(f"i{size}").tobytes()


def unpack(data: bytes) -> np.ndarray:
    width, size = np.frombuffer(data, np.int32, 2)
    return np.frombuffer(data, f"i{size}", offset=8).reshape(-1, width).astype(np.int64)


def column_blocks(vectors: DataFrame) -> DataFrame:
    """(chunk, block, ids, data): vectors in chunks of rows, each in blocks of columns; ids stay with block 0."""

    def cut(batches):
        chunk = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                matrix = part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
                for block, first in enumerate(range(0, matrix.shape[1], COLUMNS)):
                    ids = None if block else part["vec_id"].to_pylist()
                    row = {"chunk": chunk, "block": block, "ids": ids, "data": pack(matrix[:, first : first + COLUMNS])}
                    yield pa.RecordBatch.from_pylist([row], schema=BLOCKS)
                chunk += 1

    return vectors.mapInArrow(cut, from_arrow_schema(BLOCKS))


def nearest_centroids(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(chunk, clusters, distances): the nearest centroid of each vector of a chunk, ties to the smaller number."""

    def partial(batches):
        for batch in batches:
            for chunk, block, data in zip(*(batch[name].to_pylist() for name in ("chunk", "block", "data"))):
                part, slices = unpack(data), centroids[:, block * COLUMNS : (block + 1) * COLUMNS]
                distances = (part**2).sum(axis=1)[:, None] - 2 * part @ slices.T + (slices**2).sum(axis=1)
                yield pa.RecordBatch.from_pylist([{"chunk": chunk, "distances": pack(distances)}], schema=PARTIAL)

    def closest(batches):
        for batch in batches:
            for chunk, parts in zip(batch["chunk"].to_pylist(), batch["parts"]):
                distances = sum(unpack(part.as_py()) for part in parts.values)
                clusters = distances.argmin(axis=1)[:, None]
                found = pack(clusters), pack(np.take_along_axis(distances, clusters, axis=1))
                yield pa.RecordBatch.from_pydict(dict(zip(NEAREST.names, ([chunk], [found[0]], [found[1]]))), schema=NEAREST)

    parts = blocks.select("chunk", "block", "data").mapInArrow(partial, from_arrow_schema(PARTIAL))
    return parts.groupBy("chunk").agg(F.collect_list("distances").alias("parts")).mapInArrow(closest, from_arrow_schema(NEAREST))


def moved_centroids(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""

    def add(batches):
        totals, counts = np.zeros_like(centroids), np.zeros_like(centroids)
        for batch in batches:
            for block, data, clusters in zip(*(batch[name].to_pylist() for name in ("block", "data", "clusters"))):
                part, owner, first = unpack(data), unpack(clusters)[:, 0], block * COLUMNS
                columns = slice(first, first + part.shape[1])
                for cluster in np.unique(owner):
                    members = part[owner == cluster]
                    totals[cluster, columns] += members.sum(axis=0)
                    counts[cluster, columns] += len(members)
        cluster, dimension = counts.nonzero()
        found = cluster, dimension, totals[cluster, dimension], counts[cluster, dimension]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(found, SUMS.types)], schema=SUMS)

    last = (centroids.shape[1] - 1) // COLUMNS
    owners = nearest.select("chunk", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block"), "clusters")
    joined = blocks.join(owners.hint("shuffle_hash"), ["chunk", "block"]).select("block", "data", "clusters")
    sums = joined.mapInArrow(add, from_arrow_schema(SUMS)).groupBy("cluster", "dimension").agg(F.sum("total"), F.sum("n"))
    moved = centroids.copy()
    for cluster, dimension, total, n in sums.collect():
        moved[cluster, dimension] = total // n
    return moved


def first_centroids(whole: DataFrame, k: int, seed: str) -> np.ndarray:
    """The k vectors whose vec_id, behind the seed, has the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64)


def cluster(vectors: DataFrame, dimensions: int = 64, k: int = 8, rounds: int = 10, scale: int = 1024, seed: str = "3") -> DataFrame:
    """Group vectors around k centroids by Lloyd's algorithm, in whole numbers.

    ``vectors`` has vec_id and embedding; a component x counts as
    floor(scale * x).  Each of the rounds assigns every vector to its nearest
    centroid and moves the centroids; then vectors are assigned once more.
    Returns vec_id, cluster (from 0), distance (squared), cluster_inertia and
    inertia (distance summed over the cluster and over all), and
    centroid_sha256 (of the final centroid's components, joined by commas).

    Left out are vectors that are null, of other length, or that hold a null,
    a NaN, an infinity, or a whole number of 2^27 or more, whose squares could
    not be added exactly.  Repeated rows are separate vectors.  A vector
    without vec_id takes part, but starts a centroid only if ids run out.
    With fewer than k vectors each starts one; no vectors give no rows.
    """
    spark = vectors.sparkSession
    fits = (F.size("vector") == dimensions) & F.forall("vector", lambda x: F.abs(x) < LARGEST)
    whole = whole_vectors(vectors, scale).filter(fits)
    centroids = first_centroids(whole, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    def members(batches):
        for batch in batches:
            for ids, *found in zip(*(batch[name].to_pylist() for name in ("ids", "clusters", "distances"))):
                clusters, distances = (unpack(data)[:, 0] for data in found)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(clusters, pa.int32()), pa.array(distances)], schema=MEMBERS)

    # Blocks are written before they are dealt, so that a repeated task finds the same chunks.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    blocks = materialize(column_blocks(whole), spark, "column-blocks").repartition(tasks, "chunk", "block").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(rounds):
            centroids = moved_centroids(blocks, nearest_centroids(blocks, centroids), centroids)
        ids = blocks.filter("block = 0").select("chunk", "ids")
        found = ids.join(nearest_centroids(blocks, centroids), "chunk").select("ids", "clusters", "distances")
        found = materialize(found.mapInArrow(members, from_arrow_schema(MEMBERS)), spark, "clusters")
    finally:
        blocks.unpersist()
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
