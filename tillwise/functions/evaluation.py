"""Helpers for preventing repeated evaluation of an expression on the same row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns while preventing their expressions from being inlined into downstream filters.

    Predicate pushdown through a projection inlines a column's expression at every reference, which
    can evaluate it dozens of times. Spark does not push filters on a generator's output below it,
    so the columns come from a single-row generator. Filters on other columns are still pushed down.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline_outer(F.array(struct_col)))
