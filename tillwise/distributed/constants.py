"""Helpers for embedding small values in a query plan as literals, avoiding a join."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def constant(scalar_df: DataFrame) -> Column:
    """Eagerly evaluate a one-row, one-column aggregate and return a literal of the same type.

    A scalar subquery would be recomputed by every action. The value is serialized as JSON to
    preserve decimals, nested types and timestamps without a time zone.
    """
    name = scalar_df.columns[0]
    [[json_value]] = scalar_df.select(
        F.to_json(F.struct(name), _JSON_OPTIONS)
    ).collect()
    return F.from_json(F.lit(json_value), scalar_df.schema, _JSON_OPTIONS)[name]


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a single array literal of any length; ``lit`` creates one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Embed a few rows, such as fitted centres, in the query plan as a local relation."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
