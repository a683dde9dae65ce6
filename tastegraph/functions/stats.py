"""Similarity and weighting formulas written as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson_from_sums(
    n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, syy: Column, digits: int = 9
) -> Column:
    """Pearson correlation from one-pass sums over n paired observations.

    c = n*Sxy - Sx*Sy; the weight is 0 when c is 0 (one observation or a
    constant side), else c / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2)), rounded.
    The sums stay exact for whole and half-star ratings, so the c = 0 test is
    exact; a non-positive variance term also gives 0 for arbitrary reals, and
    so do sums that overflow or contain an infinite rating.
    """
    nd = n.cast("double")
    c = nd * sxy - sx * sy
    vx = nd * sxx - sx * sx
    vy = nd * syy - sy * sy
    finite = is_finite(c) & is_finite(vx * vy)
    return (
        F.when((c == 0) | (vx <= 0) | (vy <= 0) | ~finite, F.lit(0.0))
        .otherwise(F.round(c / F.sqrt(vx * vy), digits))
    )


def is_finite(value: Column) -> Column:
    """Neither NaN, which sorts above infinity, nor infinite."""
    return F.abs(value) < float("inf")


def amplify(weight: Column, rho: float = 1.5) -> Column:
    """Case amplification w * |w|^(rho - 1); keeps the sign, fixes 0, 1 and -1."""
    return weight * F.pow(F.abs(weight), F.lit(rho - 1.0))


def popularity_factor(n_raters: Column, population: float = 3374.0) -> Column:
    """Inverse-frequency factor ln(population / n_raters)."""
    return F.log(F.lit(float(population)) / n_raters.cast("double"))
