"""Column expressions shared by the operators."""

from tastegraph.functions.ratings import (
    BUCKET_LABELS,
    clamp,
    error_bucket,
    has_rating,
    in_scale,
)
from tastegraph.functions.stats import amplify, pearson_from_sums, popularity_factor
from tastegraph.functions.hashing import MERSENNE_PRIME, hash_coefficients, minhash_value

__all__ = [
    "BUCKET_LABELS",
    "MERSENNE_PRIME",
    "amplify",
    "clamp",
    "error_bucket",
    "has_rating",
    "hash_coefficients",
    "in_scale",
    "minhash_value",
    "pearson_from_sums",
    "popularity_factor",
]
