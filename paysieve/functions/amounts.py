"""Expressions that compare an amount with a mean, safely handling nulls and division by zero."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: str) -> Column:
    """Replace NaN with null. NaN would otherwise propagate through means and pass every ``>`` comparison."""
    return F.expr(f"nanvl({value}, NULL)")


def clamp_to_finite(value: str) -> str:
    """Return SQL that clamps an infinite value to the largest finite double of the same sign."""
    return f"IF(abs({value}) = double('inf'), sign({value}) * {sys.float_info.max}D, {value})"


def amount_deviation(amount: str, mean: str) -> Column:
    """Return ``amount - mean`` clamped to a finite value, or null if either input is null."""
    return F.expr(clamp_to_finite(f"{amount} - {mean}"))


def safe_ratio(amount: str, mean: str) -> Column:
    """Return ``amount / mean``, defaulting to a neutral 1 if the mean is 0 or either input is null."""
    return F.expr(f"coalesce(try_divide({amount}, {mean}), 1D)")


def smoothed_ratio(amount: str, mean: str) -> Column:
    """Return ``amount / (mean + 1)``, or null if undefined. Smoothing avoids extreme ratios for means near 0."""
    return F.expr(f"try_divide({amount}, {mean} + 1)")


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Return the ratio, or 0 if it is undefined, following the convention for precision and recall."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")
