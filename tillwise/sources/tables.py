"""Readers and writers for Parquet tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise import schema
from tillwise.distributed.workspace import run_concurrently
from tillwise.paths import join_path, reserve_output_path, exists, require_input, touch

_COMPLETE = "_COMPLETE"


def read_table(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read the expected columns of a Parquet table after validating its path and schema."""
    df = spark.read.parquet(require_input(spark, path))
    return schema.require_columns(df, expected_schema).select(*expected_schema.names)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales history, one row per invoice line."""
    return read_table(
        spark, join_path(data_dir, "invoice_lines.parquet"), schema.INVOICE_LINES_SCHEMA
    )


def invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw till exports, one row per file with its binary content."""
    return read_table(
        spark, join_path(data_dir, "invoice_files.parquet"), schema.INVOICE_FILES_SCHEMA
    )


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines sent after the sales history ends (at-least-once delivery)."""
    return read_table(
        spark, join_path(data_dir, "invoice_feed.parquet"), schema.INVOICE_FEED_SCHEMA
    )


def funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web shop's visitor funnel events (at-least-once delivery)."""
    return read_table(
        spark, join_path(data_dir, "funnel_events.parquet"), schema.FUNNEL_EVENTS_SCHEMA
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous run's table, and read it back."""
    df.write.mode("overwrite").parquet(reserve_output_path(df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_table(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``, overwriting any previous table.

    The null partition always gets a file, so that even an empty table keeps its schema.
    """
    spark = df.sparkSession
    null_partition_path = join_path(path, f"{partition_col}=__HIVE_DEFAULT_PARTITION__")
    df.write.mode("overwrite").partitionBy(partition_col).parquet(
        reserve_output_path(spark, path)
    )
    df.limit(0).drop(partition_col).write.mode("ignore").parquet(null_partition_path)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``out_dir/<name>`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, join_path(out_dir, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has a completion marker."""
    return exists(spark, join_path(path, _COMPLETE))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the completion marker for the table at ``path``."""
    touch(spark, join_path(path, _COMPLETE))


def write_table_if_incomplete(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> None:
    """Build and write a table unless it is marked complete. Partial output is overwritten."""
    if not is_complete(spark, path):
        write_table(build_df(), path)
        mark_complete(spark, path)


def read_completed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table completed by ``write_table_if_incomplete``, or raise ``FileNotFoundError``."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(path)
