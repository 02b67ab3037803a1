"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimal until a result leaves the library. Floating-point sums are order-dependent,
so two customers with the same purchases could otherwise get different scores.
"""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 4)

_MONEY_QUANTUM = Decimal("0.0001")
_SCALE_FACTOR = 10_000.0
_EXACT_DOUBLE_LIMIT = 1e15

# A trillion amounts below this threshold can be summed without overflowing MONEY.
_OVERFLOW_THRESHOLD = 1e22


def line_total(quantity: Column, price: Column) -> Column:
    """Return quantity times price as an exact decimal, rounding the price half up to four places.

    Spark casts a double to a decimal via a string, which would dominate the scan time. Typical
    prices are exact multiples of 0.0001, so a fast path multiplies them as scaled integers.
    """
    scaled_price = F.rint(price * _SCALE_FACTOR)
    scaled_total = scaled_price * quantity
    is_exact = (scaled_price / _SCALE_FACTOR == price) & (
        F.abs(scaled_total) < _EXACT_DOUBLE_LIMIT
    )
    fast_path_total = scaled_total.cast("bigint").cast("decimal(18,0)") * F.lit(
        _MONEY_QUANTUM
    )
    return F.when(is_exact, fast_path_total).otherwise(quantity * price.cast(MONEY))


def split_line_total(quantity: Column, price: Column) -> tuple[Column, Column]:
    """Split ``line_total`` into exact and overflow parts that sum to it, for untrimmed prices.

    An amount that could overflow a decimal sum goes entirely in the overflow part, as a double.
    Any other goes in the exact part. Summing the parts separately keeps unaffected groups exact.
    """
    approx_total = price * quantity
    may_overflow = (F.abs(price) < math.inf) & (
        F.greatest(F.abs(price), F.abs(approx_total)) >= _OVERFLOW_THRESHOLD
    )
    exact_total = F.when(may_overflow, 0).otherwise(line_total(quantity, price))
    return exact_total, F.when(may_overflow, approx_total).otherwise(0.0)


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type used for published results."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
