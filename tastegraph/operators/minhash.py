"""MinHash signatures and banded locality-sensitive hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.hashing import hash_coefficients, minhash_sql


def chunked_min_array(
    df: DataFrame, key: str, values: list[str], out: str = "signature", chunk: int = 45
) -> DataFrame:
    """Per key, the array of ``min(values[k])`` for SQL expressions ``values``, aggregated in chunks.

    Whole-stage code generation stops at about a hundred fields, so one
    aggregate with 180 minima would run interpreted.  Each chunk of ``chunk``
    minima is its own generated aggregate (partial, map-side) over the same
    pruned scan, and the per-key results are joined on the key.  Expressions
    are passed as SQL text so that building the plan costs one call per
    chunk rather than one per expression.
    """
    parts = []
    for start in range(0, len(values), chunk):
        names = [f"_v{start + i}" for i in range(len(values[start : start + chunk]))]
        projected = df.selectExpr(key, *[f"{v} AS {n}" for v, n in zip(values[start : start + chunk], names)])
        agg = projected.groupBy(key).agg({n: "min" for n in names})
        parts.append(agg.selectExpr(key, *[f"`min({n})` AS _m{n[2:]}" for n in names]))
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.join(part, key)
    return joined.selectExpr(key, "array(" + ", ".join(f"_m{k}" for k in range(len(values))) + f") AS {out}")


def minhash_signatures(
    memberships: DataFrame,
    num_hashes: int = 180,
    seed: int = 1,
    key: str = "product_id",
    member: str = "user_id",
    chunk: int = 45,
) -> DataFrame:
    """Per key, the least h_k over its members for k = 0 .. num_hashes-1.

    Repeated (key, member) rows need no de-duplication because ``min`` is
    idempotent.  The hashes are plain arithmetic inside generated code.

    A signature is a hundred times as large as a membership, so memberships
    are brought together by key first, and then about one signature per key
    crosses the shuffle instead of one per key and input file.  They are dealt
    by a hash of the key, which leaves Spark free to split the part of a very
    frequent key over several tasks.
    """
    coeffs = hash_coefficients(num_hashes, seed)
    hashes = [minhash_sql(member, a, b) for a, b in coeffs]
    dealt = memberships.select(key, member, F.xxhash64(key).alias("_deal")).hint("rebalance", "_deal")
    return chunked_min_array(dealt, key, hashes, "signature", chunk)


def merge_signatures(left: DataFrame, right: DataFrame, key: str = "product_id") -> DataFrame:
    """Element-wise minimum of two signature tables (a key in either side is kept)."""
    both = left.withColumnRenamed("signature", "s1").join(
        right.withColumnRenamed("signature", "s2"), key, "full"
    )
    merged = F.when(F.col("s1").isNull(), F.col("s2")).when(F.col("s2").isNull(), F.col("s1")).otherwise(
        F.zip_with("s1", "s2", lambda x, y: F.least(x, y))
    )
    return both.select(key, merged.alias("signature"))


def band_keys(signatures: DataFrame, bands: int, rows: int, key: str = "product_id") -> DataFrame:
    """One row per (key, band) holding that band's ``rows`` signature values."""
    per_band = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.struct(b.alias("band"), F.slice("signature", b * rows + 1, F.lit(rows)).alias("band_key")),
    )
    return signatures.select(key, F.inline(per_band))


def lsh_candidates(
    signatures: DataFrame, bands: int = 36, rows: int = 5, key: str = "product_id"
) -> DataFrame:
    """Unordered pairs whose signatures agree on all rows of at least one band.

    An equi-join on (band, band values) groups colliding keys in buckets; each
    colliding pair is counted once per agreeing band (``n_bands``).
    """
    banded = band_keys(signatures, bands, rows, key)
    left = banded.select(F.col(key).alias("product_a"), "band", "band_key")
    right = banded.select(F.col(key).alias("product_b"), "band", "band_key")
    return (
        left.join(right, ["band", "band_key"])
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).cast("int").alias("n_bands"))
    )
