"""Corpus table schemas and readers, with helpers for keying, filtering and sampling rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import materialize
from tillwise.paths import join_path
from tillwise.sources.tables import read_table

DOCUMENTS = (
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("source", StringType())
    .add("n_chars", LongType())
)
PAGES = (
    StructType()
    .add("page_id", LongType())
    .add("url", StringType())
    .add("html", StringType())
)
BENCHMARK = StructType().add("item_id", LongType()).add("text", StringType())

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# One or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw documents, including their language label and source."""
    return read_table(spark, join_path(data_dir, "documents.parquet"), DOCUMENTS)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return read_table(spark, join_path(data_dir, "pages.parquet"), PAGES)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data."""
    return read_table(spark, join_path(data_dir, "benchmark.parquet"), BENCHMARK)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def split_words(text: Column) -> Column:
    """Split text into words. Equivalent to matching ``WORD_PATTERN``, but twice as fast."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def document_key() -> Column:
    """Build a non-null ``key`` column that identifies documents even with null or reused ids.

    Only duplicate rows, with the same id and text, share a key.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("key")


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``keys`` table, preserving all columns."""
    keyed_docs = docs.select(document_key(), row_struct())
    return join_dimension(
        keyed_docs, keys.select("key"), "key", how="left_anti"
    ).select("row.*")


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def balanced_sample(
    df: DataFrame, label_col: str, content_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, roughly balanced across non-null labels.

    Each label is downsampled during the scan, so only about ``2 * max_rows`` rows are shuffled.
    """
    label_counts = materialize(
        df.groupBy(label_col).agg(F.count("*").alias("_rows")).dropna()
    )
    rows_per_label = max_rows / max(label_counts.count(), 1)
    return (
        join_dimension(df, label_counts, label_col)
        .withColumn("_rank", deterministic_uniform(seed, content_col) * F.col("_rows"))
        .filter(F.col("_rank") < 2 * rows_per_label)
        .distinct()
        .orderBy("_rank", label_col)
        .limit(max_rows)
        .select(*df.columns)
    )
