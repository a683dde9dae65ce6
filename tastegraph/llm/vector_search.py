"""Exact top-k inner-product search by branch and bound over dimension blocks.

Vectors lie in columns, one row per dimension.  Scores are summed up a block of
dimensions at a time.  What the other dimensions can still add lies between
plus and minus the product of the two remaining lengths, so candidates that
can't reach the k best are dropped early and the others moved together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

DIMENSIONS = 16
QUERY_ROWS, QUERIES_AT_ONCE = 16384, 1024
VECTOR_ROWS, BLOCKS_IN_CELL = 8192, 8
EXACT = 1 << 52


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); vectors that are null or hold a null, NaN or infinity are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(usable)
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"))


def remaining(columns: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector from every block of dimensions on; rounded up."""
    squares = np.add.reduceat(columns.astype(np.float64) ** 2, np.arange(0, len(columns), DIMENSIONS))
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) * (1 + 1e-9)


def best_in_block(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """(query row, vector column, score) of each query's k best vectors, ties to smaller ids; never a query's own id."""
    blocks = range(0, len(vectors), DIMENSIONS)
    of_queries, of_vectors = remaining(queries), remaining(vectors)
    first = queries[:DIMENSIONS].T @ vectors[:DIMENSIONS]
    for row, scores in enumerate(first):
        alive = np.flatnonzero(ids != query_ids[row])
        scores = scores[alive]
        for step, start in enumerate(blocks):
            if start:
                scores = scores + queries[start : start + DIMENSIONS, row] @ vectors[start : start + DIMENSIONS, alive]
            if len(alive) > k and step + 1 < len(blocks):
                slack = of_queries[step + 1, row] * of_vectors[step + 1, alive] + 1e-6
                least = np.partition(scores - slack, len(alive) - k)[len(alive) - k]
                stays = scores + slack >= least
                alive, scores = alive[stays], scores[stays]
        order = np.lexsort((ids[alive], -scores))[:k]
        yield np.full(len(order), row), alive[order], scores[order]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The k vectors with the highest integer inner product for each query, found exactly.

    Both tables have vec_id and embedding.  Components x count as
    floor(scale * x).  Returns query_id, rank (from 1), vec_id and score, ties
    to the smaller vec_id; fewer than k rows where there are fewer candidates.
    A query never finds its own vec_id.  Vectors without vec_id, that are null
    or that hold a null or non-finite component take no part, nor do pairs of
    unequal length.  Repeated rows are separate candidates.  An empty table
    gives no rows.

    Queries and vectors are packed into blocks of bounded size.  Every block
    of queries meets every block of vectors once, in cells that hold one block
    of queries and a few of vectors, and k rows stay for each query.  Vectors
    are copied once for every QUERY_ROWS queries, and queries once for every
    VECTOR_ROWS * BLOCKS_IN_CELL vectors.
    """
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def packed(table: DataFrame, name: str, rows: int) -> tuple[DataFrame, int]:
        whole = whole_vectors(table, scale).filter("vec_id IS NOT NULL").withColumn("size", F.size("vector"))
        blocks = 1 + whole.count() // rows
        numbered = whole.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int"))
        gathered = F.collect_list(F.struct("vec_id", "vector"))
        return numbered.groupBy("size", "block").agg(gathered.alias(name)), blocks

    def matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = rows.field("vec_id").to_numpy(zero_copy_only=False), rows.field("vector")
        return ids, vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).T

    def run(batches):
        for batch in batches:
            for left, right in zip(batch["queries"], batch["vectors"]):
                (ids, v), n = matrix(right.values), len(left.values)
                for start in range(0, n, QUERIES_AT_ONCE):
                    query_ids, q = matrix(left.values.slice(start, QUERIES_AT_ONCE))
                    peak = len(q) * float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0))
                    exact = np.float32 if peak < 1 << 23 else np.float64 if peak < EXACT else object
                    found = [*best_in_block(np.ascontiguousarray(q, exact), np.ascontiguousarray(v, exact), query_ids, ids, k)]
                    row, column, score = (np.concatenate(part) for part in zip(*found))
                    yield pa.RecordBatch.from_pydict({"query_id": query_ids[row], "vec_id": ids[column], "score": score.astype(np.int64)}, schema=schema)

    (left, query_blocks), (right, vector_blocks) = packed(queries, "queries", QUERY_ROWS), packed(vectors, "vectors", VECTOR_ROWS)
    context, key = vectors.sparkSession.sparkContext, ["size", "block", "cell"]
    cells = max(1 + (vector_blocks - 1) // BLOCKS_IN_CELL, min(vector_blocks, context.defaultParallelism))
    left = left.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    right = right.withColumn("cell", F.pmod("block", F.lit(cells))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    # A fixed number of partitions, as small blocks take long to compare.
    pairs = left.join(right.repartition(max(cells, context.defaultParallelism), *key), key).select("queries", "vectors")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(run, from_arrow_schema(schema))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
