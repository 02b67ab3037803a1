"""Control totals of output tables, used to reconcile runs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numeric import sum_or_zero


def compute_control_totals(
    tables: Mapping[str, DataFrame], sum_columns: Mapping[str, str], name_column: str
) -> DataFrame:
    """Return each table's name (in ``name_column``), row count and ``sum_columns`` total."""
    table_totals = [
        table.agg(
            F.lit(name).alias(name_column),
            F.count("*").alias("row_count"),
            sum_or_zero(sum_columns[name]).cast("double").alias("total"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, table_totals)
