"""Ratio and rounding expressions used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_double(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def round_half_even(col: Column | str, decimals: int) -> Column:
    """Round half to even by scaling in double precision, matching NumPy and pandas.

    Spark's ``round`` and ``bround`` use the decimal representation and differ on values like 1.015.
    """
    scale = 10.0**decimals
    return F.rint(_to_double(col) * scale) / scale


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(_to_double(numerator), _to_double(denominator))


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int = 1
) -> Column:
    """Return the ratio as a rounded percentage, or null if ``denominator`` is zero."""
    return round_half_even(ratio(numerator, denominator) * 100, decimals)


def sum_or_zero(col: Column | str) -> Column:
    """Sum ``col``, returning zero if there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))
