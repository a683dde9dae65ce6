"""Exact set similarity between products: Jaccard of their audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegraph.operators.pairing import pair_within

# Hash buckets that part users with equally many ratings.
PREFIX_BUCKETS = 256


def audience_sizes(audience: DataFrame) -> DataFrame:
    """Distinct users per product from a long-form (product_id, user_id) audience."""
    return audience.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_users"))


def pair_overlap(pairs: DataFrame, audience: DataFrame) -> DataFrame:
    """Exact audience overlap of each (product_a, product_b) pair.

    ``audience`` holds distinct (product_id, user_id) rows.  For every pair
    the smaller audience is expanded and probed against the larger one, so
    work is the sum of the smaller sizes: a pair with the hot product costs
    only as much as its partner.  Products with no audience count as empty.
    Returns product_a, product_b, n_common, n_union, jaccard (null on an
    empty union).
    """
    sizes = audience_sizes(audience)
    sized = (
        pairs.select("product_a", "product_b")
        .join(sizes.select(F.col("product_id").alias("product_a"), F.col("n_users").alias("n_a")), "product_a", "left")
        .join(sizes.select(F.col("product_id").alias("product_b"), F.col("n_users").alias("n_b")), "product_b", "left")
        .select("product_a", "product_b", F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"))
    )
    a_small = F.col("n_a") <= F.col("n_b")
    probes = sized.select(
        "product_a",
        "product_b",
        F.when(a_small, F.col("product_a")).otherwise(F.col("product_b")).alias("expand_id"),
        F.when(a_small, F.col("product_b")).otherwise(F.col("product_a")).alias("probe_id"),
    )
    expanded = probes.join(
        audience.select(F.col("product_id").alias("expand_id"), "user_id"), "expand_id"
    )
    common = (
        expanded.join(
            audience.select(F.col("product_id").alias("probe_id"), "user_id"), ["probe_id", "user_id"], "left_semi"
        )
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    out = sized.join(common, ["product_a", "product_b"], "left").select(
        "product_a", "product_b", F.coalesce("n_common", F.lit(0)).alias("n_common"), "n_a", "n_b"
    )
    n_union = F.col("n_a") + F.col("n_b") - F.col("n_common")
    return out.select(
        "product_a",
        "product_b",
        "n_common",
        n_union.alias("n_union"),
        F.when(n_union > 0, F.col("n_common") / n_union).alias("jaccard"),
    )


def filter_similar(edges: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Edges whose Jaccard reaches the threshold, boundary included.

    With n_common and n_union present and a threshold of 1/2 the test is the
    exact integer comparison 2 * n_common >= n_union.
    """
    if threshold == 0.5 and {"n_common", "n_union"} <= set(edges.columns):
        return edges.filter(F.col("n_common") * 2 >= F.col("n_union"))
    return edges.filter(F.col("jaccard") >= threshold)


def exact_similar_pairs(audience: DataFrame, num: int = 1, den: int = 2) -> DataFrame:
    """Every product pair with Jaccard >= num/den, compared exactly in integers.

    Users are put in one global order, rarest first.  Two products can only
    qualify if the first n - ceil(n * num / den) + 1 users of each audience of
    n share a user.  A user who rated a large part of the catalogue comes last
    in every order, so it sits in almost no prefix and creates almost no pairs.

    Prefixes are cut between groups of users with the same number of ratings
    and the same hash bucket, and keep the group in which they end.  So no
    pair is lost, and no window holds a row per user however many a product has.

    Users that two products share lie in both prefixes, or behind the prefix
    that ends first.  So the users shared in the prefixes and the longer rest
    bound the overlap, and pairs that can't reach the threshold are dropped.

    The other candidates are verified by exact overlap (expanding the smaller
    audience) and kept when den * n_common >= num * n_union.
    """
    candidates = prefix_candidates(audience, num, den)
    verified = pair_overlap(candidates, audience)
    return verified.filter(F.col("n_common") * den >= F.col("n_union") * num)


def prefix_candidates(audience: DataFrame, num: int = 1, den: int = 2) -> DataFrame:
    """(product_a, product_b) of all pairs that may reach num/den, by the users that their prefixes share."""
    sizes = audience_sizes(audience)
    freq = audience.groupBy("user_id").agg(F.count(F.lit(1)).alias("f"))
    placed = audience.join(freq, "user_id").withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(PREFIX_BUCKETS)))
    groups = placed.groupBy("product_id", "f", "bucket").agg(F.count(F.lit(1)).alias("n")).join(sizes, "product_id")
    before = Window.partitionBy("product_id").orderBy("f", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix_len = F.expr(f"n_users - (n_users * {num} + {den} - 1) div {den} + 1")
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).filter(F.col("before") < prefix_len)
    groups = groups.withColumn("rest", F.col("n_users") - F.sum("n").over(Window.partitionBy("product_id")))
    prefix = placed.join(groups.select("product_id", "f", "bucket", "n_users", "rest"), ["product_id", "f", "bucket"])
    pa = prefix.select(F.col("product_id").alias("product_a"), "user_id", F.col("n_users").alias("na"), F.col("rest").alias("rest_a"))
    pb = prefix.select(F.col("product_id").alias("product_b"), "user_id", F.col("n_users").alias("nb"), F.col("rest").alias("rest_b"))
    # The threshold in terms of the overlap: n_common * (num + den) >= (na + nb) * num.
    needed = (F.col("na") + F.col("nb")) * num - F.greatest("rest_a", "rest_b") * (num + den)
    return (
        pa.join(pb, "user_id")
        .filter((F.col("product_a") < F.col("product_b")) & (F.greatest("na", "nb") * num <= F.least("na", "nb") * den))
        .groupBy("product_a", "product_b", needed.alias("needed"))
        .agg(F.count(F.lit(1)).alias("shared"))
        .filter(F.col("shared") * (num + den) >= F.col("needed"))
        .select("product_a", "product_b")
    )


def co_occurring_pairs(audience: DataFrame) -> DataFrame:
    """Every unordered product pair sharing at least one user, with exact Jaccard.

    Pairs come from a self-join on the user, in cells of bounded size; counts
    are reduced map-side by pair.  Work is the sum over users of their product
    count squared, which is what listing all co-occurring pairs requires.
    Each pair brings the sum of its audience sizes along, so the many pairs
    needn't be shuffled again to look sizes up.
    """
    degrees = audience.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    rated = audience.join(audience_sizes(audience), "product_id").join(degrees, "user_id")
    left = rated.select(F.col("product_id").alias("product_a"), "user_id", F.col("n_users").alias("n_a"), "n")
    right = rated.select(F.col("product_id").alias("product_b"), "user_id", F.col("n_users").alias("n_b"), "n")
    common = (
        pair_within(left, right, "user_id", ("product_a", "product_b"), "n")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b", (F.col("n_a") + F.col("n_b")).alias("n_both"))
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    n_union = F.col("n_both") - F.col("n_common")
    return common.select("product_a", "product_b", "n_common", n_union.alias("n_union"), (F.col("n_common") / n_union).alias("jaccard"))


def symmetric_edges(pairs: DataFrame) -> DataFrame:
    """Each (product_a, product_b, jaccard) pair as two directed edges."""
    return pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("neighbor_id"), "jaccard"),
                F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("neighbor_id"), "jaccard"),
            )
        ).alias("e")
    ).select("e.*")


def top_neighbors(edges: DataFrame, k: int = 10) -> DataFrame:
    """Each product's k edges of highest Jaccard, ties to the larger neighbour id.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a product with millions of edges ships only k of them per
    map task.
    """
    w = Window.partitionBy("product_id").orderBy(F.col("jaccard").desc(), F.col("neighbor_id").desc())
    return (
        edges.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("product_id", "neighbor_id", "jaccard", F.col("rank").cast("int").alias("rank"))
    )


def audience_classes(audience: DataFrame) -> DataFrame:
    """(product_id, class_id): products with exactly the same users share a class, named after the smallest of them.

    Sets are compared by size and two independent 64-bit hashes.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "user_id")).alias(f"hash_{seed}") for seed in (1, 2)]
    sets = audience.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_users"), *hashes)
    same = ["n_users", "hash_1", "hash_2"]
    return sets.join(sets.groupBy(*same).agg(F.min("product_id").alias("class_id")), same).select("product_id", "class_id")


def expand_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of classes as pairs of their members, product_a < product_b; other columns are repeated.

    A class paired with itself stands for all pairs of its members.
    """
    a = classes.select(F.col("class_id").alias("product_a"), F.col("product_id").alias("_a"))
    b = classes.select(F.col("class_id").alias("product_b"), F.col("product_id").alias("_b"))
    members = pairs.join(a, "product_a").join(b, "product_b").filter((F.col("product_a") != F.col("product_b")) | (F.col("_a") < F.col("_b")))
    values = [name for name in pairs.columns if name not in ("product_a", "product_b")]
    return members.select(F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b"), *values)


def top_neighbors_of_members(edges: DataFrame, classes: DataFrame, k: int = 10) -> DataFrame:
    """What top_neighbors gives for all members, from directed edges between classes only.

    Members of a class are equally similar to any other product, and 1 to
    each other.  So k + 1 members of each class are enough to choose from, and
    k + 1 neighbours of a class serve all its members, each without itself.
    The work grows with the number of products, not of pairs in a class.
    """
    largest = Window.partitionBy("class_id").orderBy(F.col("product_id").desc())
    chosen = classes.withColumn("place", F.row_number().over(largest)).filter(F.col("place") <= k + 1)
    chosen = chosen.select(F.col("class_id").alias("neighbor_id"), F.col("product_id").alias("member"))
    own = classes.select(F.col("class_id").alias("product_id")).distinct()
    own = own.select("product_id", F.col("product_id").alias("neighbor_id"), F.lit(1.0).alias("jaccard"))
    offered = edges.select("product_id", "neighbor_id", "jaccard").unionByName(own).join(chosen, "neighbor_id")
    offered = top_neighbors(offered.select("product_id", F.col("member").alias("neighbor_id"), "jaccard"), k + 1)
    offered = offered.select(F.col("product_id").alias("class_id"), "neighbor_id", "jaccard")
    return top_neighbors(classes.join(offered, "class_id").filter(F.col("product_id") != F.col("neighbor_id")), k)


def normalize_pairs(pairs: DataFrame, a: str = "product_a", b: str = "product_b") -> DataFrame:
    """Unordered pairs as distinct (smaller, larger) rows; self-pairs dropped."""
    return (
        pairs.filter(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("product_a"), F.greatest(a, b).alias("product_b"))
        .distinct()
    )


def pair_precision_recall(found: DataFrame, truth: DataFrame) -> DataFrame:
    """tp, fp, fn, precision and recall of found pairs against true pairs.

    Both inputs are distinct, normalised (product_a < product_b) pairs.
    """
    f = found.select("product_a", "product_b").withColumn("in_found", F.lit(True))
    t = truth.select("product_a", "product_b").withColumn("in_truth", F.lit(True))
    both = f.join(t, ["product_a", "product_b"], "full")
    counts = both.agg(
        F.count_if(F.col("in_found") & F.col("in_truth")).alias("tp"),
        F.count_if(F.col("in_found") & F.col("in_truth").isNull()).alias("fp"),
        F.count_if(F.col("in_found").isNull() & F.col("in_truth")).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"),
        F.try_divide(tp.cast("double"), (tp + fp).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
    )


def recall_by_decile(exact: DataFrame, found: DataFrame) -> DataFrame:
    """Per exact Jaccard decile, how many true pairs the found pairs contain."""
    f = found.select("product_a", "product_b").withColumn("hit", F.lit(1))
    decile = F.expr("(n_common * 10) div n_union").cast("int")
    return (
        exact.join(f, ["product_a", "product_b"], "left")
        .groupBy(decile.alias("decile"))
        .agg(F.count(F.lit(1)).alias("n_exact"), F.count("hit").alias("n_found"))
        .select("decile", "n_exact", "n_found", (F.col("n_found") / F.col("n_exact")).alias("recall"))
    )
