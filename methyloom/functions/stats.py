"""Numeric column expressions that Spark SQL lacks, written as native
expressions so they stay inside whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

# Coefficients of the Chebyshev fit of the complementary error function
# (Numerical Recipes, erfcc): fractional error below 1.2e-7 for every x >= 0.
ERFC_COEFFS = (
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
)


def _erfc_nonneg(x: Column) -> Column:
    """erfc(x) for x >= 0 with small relative error until exp underflows."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    poly = F.lit(ERFC_COEFFS[-1])
    for c in reversed(ERFC_COEFFS[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-x * x + poly)


def erfc(x: Column) -> Column:
    ax = F.abs(x)
    pos = _erfc_nonneg(ax)
    return F.when(x >= 0, pos).otherwise(F.lit(2.0) - pos)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal Z; relative error stays small far into
    the upper tail (down to about 1e-300, below which it underflows to 0)."""
    return F.lit(0.5) * erfc(z / F.lit(math.sqrt(2.0)))


def safe_log2(x: Column) -> Column:
    """log2 of a positive value, NULL otherwise."""
    return F.when(x > 0, F.log2(x))
