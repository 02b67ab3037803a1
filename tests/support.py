"""Helpers for building small test tables and comparing query results."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise import schema
from tillwise.session import build_local_session

TABLES = {
    "invoice_lines": schema.INVOICE_LINES_SCHEMA,
    "invoice_files": schema.INVOICE_FILES_SCHEMA,
    "invoice_feed": schema.INVOICE_FEED_SCHEMA,
    "funnel_events": schema.FUNNEL_EVENTS_SCHEMA,
}

SHOPS = ("sample", "odd", "one_sale", "undated", "empty")

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

Query = Callable[[SparkSession, str], DataFrame]


class Question(NamedTuple):
    """A query and the name of the shop dataset to run it on."""

    query: Query
    shop: str

    def __str__(self) -> str:
        return f"{self.query.__name__}-{self.shop}"


class Answer(NamedTuple):
    """The collected result of a query run on the tables in ``data_dir``."""

    data_dir: str
    columns: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, query: Query, spark: SparkSession, data_dir: str) -> "Answer":
        result_df = query(spark, data_dir)
        return cls(data_dir, result_df.dtypes, rows(result_df))

    def table(self, *key_columns: str) -> pd.DataFrame:
        """Return the rows as a pandas DataFrame, indexed and sorted by a key that must be unique."""
        return _to_indexed_pandas(self.columns, self.rows, key_columns)

    def sql(self, sql: str, *key_columns: str) -> pd.DataFrame:
        """Run a DuckDB query on the same input and return the result in the format of ``table``."""
        return _to_indexed_pandas(*run_sql(sql, self.data_dir), key_columns)


def _to_indexed_pandas(
    columns: Sequence, records: Sequence, key_columns: Sequence[str]
) -> pd.DataFrame:
    pdf = pd.DataFrame(records, columns=[name for name, _ in columns])
    return (
        pdf.set_index(list(key_columns), verify_integrity=True).sort_index()
        if key_columns
        else pdf
    )


def parametrize_queries(
    queries: Query | list[Query], shops: Sequence[str] = SHOPS
) -> pytest.MarkDecorator:
    """Parametrize a test by query and shop, passing each result through the ``answer`` fixture."""
    queries = queries if isinstance(queries, list) else [queries]
    cases = [Question(query, shop) for query in queries for shop in shops]
    return pytest.mark.parametrize("answer", cases, indirect=True, ids=str)


def start_session() -> SparkSession:
    """Start a local session in a DST time zone. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.log.level": "OFF",
    }
    return build_local_session(settings=settings)


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def line(**overrides) -> dict:
    """Build an invoice line from defaults that pass the cleaning rules, with optional overrides."""
    return {
        "invoice_no": "1",
        "stock_code": "A1",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": at("2024-01-10 10:00"),
        "unit_price": 2.5,
        "customer_id": "101",
        "country": "France",
    } | overrides


def make_event(
    event_id: int, stage: str | None, event_time: str | None, **overrides
) -> dict:
    """Build a funnel event for visitor 1, with optional overrides."""
    event = {"event_id": event_id, "visitor_id": 1, "stage": stage, "country": "France"}
    return event | {"occurred_at": event_time and at(event_time)} | overrides


def export(file_id: int, content: str) -> dict:
    """Build an ``invoice_files`` record for a till export with the given content."""
    return {
        "file_id": file_id,
        "file_name": f"till_{file_id}.csv",
        "received_at": at("2024-06-01"),
        "content": content.encode("latin-1"),
    }


def _to_arrow_table(records: Iterable[Mapping], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from records using the named input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(records, TABLES[table_name]), TABLES[table_name]
    )


def write_shop(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the four input tables as Parquet files. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, table_schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), table_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_inbox_file(
    inbox_dir: Path, table_name: str, records: Iterable[Mapping]
) -> str:
    """Write records for an input table to a new Parquet file in ``inbox_dir``."""
    inbox_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(records, TABLES[table_name]),
        inbox_dir / f"{len(os.listdir(inbox_dir))}.parquet",
    )
    return str(inbox_dir)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the input tables and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _same(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: Sequence, expected: Sequence, ordered: bool = False
) -> None:
    """Assert that two lists of rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame's columns, types and rows match those of a DuckDB query."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} is not {expected_dtypes}"
    assert_same_rows(rows(result_df), expected_rows, ordered)
