"""Expressions about rating values: validity, clamping and error buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the five absolute-error buckets, bucket 0 to bucket 4.
BUCKET_LABELS = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]


def has_rating(rating: Column) -> Column:
    """True when a rating is present: neither null nor NaN."""
    return rating.isNotNull() & ~F.isnan(rating)


def in_scale(rating: Column, lo: float = 0.0, hi: float = 5.0) -> Column:
    """True for a present rating inside [lo, hi]; the ends are valid."""
    return has_rating(rating) & (rating >= lo) & (rating <= hi)


def clamp(value: Column, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Force a prediction into [lo, hi]; a null stays null."""
    return F.when(value < lo, F.lit(lo)).when(value > hi, F.lit(hi)).otherwise(value)


def error_bucket(abs_error: Column) -> Column:
    """Bucket 0..4 of an absolute error: [0,1), [1,2), [2,3), [3,4), [4, inf).

    The error is rounded to 9 places first so that float residue such as
    0.9999999999 lands in the bucket a person would expect.  A NaN error
    (from a NaN true rating) sorts above every number, as in Spark's
    ordering, and lands in the last bucket.
    """
    rounded = F.round(abs_error, 9)
    return F.when(F.isnan(abs_error), F.lit(4)).otherwise(F.least(F.floor(rounded), F.lit(4))).cast("int")
