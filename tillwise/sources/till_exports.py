"""Parse till exports: Latin-1 CSV files with per-file headers and possibly malformed records.

Spark's CSV reader applies one header to all files and cannot report dropped records per file. These
functions instead take a table with one row per file. They split its content into records and fields
with native expressions, map fields to columns by that file's header, and account for every record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import materialize
from tillwise.functions import text
from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.records import split_fields, split_into_records, unquote
from tillwise.paths import require_input
from tillwise.schema import HEADER_TO_COLUMN, INVOICE_FILES_SCHEMA, LINE_COLUMNS
from tillwise.sources.tables import read_table

RECORDS_PER_CHUNK = 2000

_FILE_COLUMNS = ("file_id", "file_name", "received_at", "status", "digest")
_COLUMN_PARSERS = {
    "quantity": text.parse_integer,
    "invoice_date": text.parse_time,
    "unit_price": text.parse_decimal,
}

# With this many input partitions per core, no single file (2 GB at most) can cause a straggler.
_SUFFICIENT_PARTITIONS_PER_CORE = 8


def read_export_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read ``.csv`` files (case-insensitive), one row per file with its ``path``.

    ``file_id`` hashes the path, modification time and content, so a rewritten file gets a new ID.
    """
    options = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
    return spark.read.load(
        require_input(spark, input_dir), "binaryFile", **options
    ).selectExpr(
        "xxhash64(path, modificationTime, content) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS received_at",
        "content",
        "path",
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``.csv`` file under ``path``, falling back to the Parquet table there."""
    csv_files_df = read_export_folder(spark, path)
    if csv_files_df.inputFiles():
        return csv_files_df
    return read_table(spark, path, INVOICE_FILES_SCHEMA)


def _split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split each file into bounded chunks of records, with its ``status`` and header layout."""
    records = split_into_records(F.decode("content", "ISO-8859-1"))
    header = F.transform(
        split_fields(F.get("records", 0)),
        lambda name: text.strip_whitespace(unquote(name)),
    )
    required_headers = f"array({', '.join(map(repr, HEADER_TO_COLUMN))})"
    is_valid_header = f"forall({required_headers}, name -> size(filter(header, each -> each = name)) = 1)"
    chunk_offsets = f"sequence(1, size(records) - 1, {RECORDS_PER_CHUNK})"
    chunks = f"transform({chunk_offsets}, start -> slice(records, start + 1, {RECORDS_PER_CHUNK}))"
    return (
        with_pushdown_barrier(files_df, {"records": records})
        .selectExpr(
            "file_id",
            "file_name",
            "received_at",
            "sha2(content, 256) digest",
            "records",
        )
        .withColumn("header", header)
        .selectExpr(
            "* EXCEPT (header)",
            f"CASE WHEN header IS NULL THEN 'empty' WHEN {is_valid_header} THEN 'accepted'"
            " ELSE 'refused' END AS status",
            "size(header) AS width",
            f"transform({required_headers}, name -> int(array_position(header, name)) - 1) AS positions",
        )
        .selectExpr(
            "* EXCEPT (records)",
            f"posexplode_outer(IF(status = 'accepted' AND size(records) > 1, {chunks}, NULL))"
            " AS (chunk_no, chunk)",
        )
    )


def split_records(files_df: DataFrame) -> DataFrame:
    """Explode accepted files into one row per data record, with its eight fields as strings.

    A rejected file or one with no data records is retained as one row with a null ``record``. If
    the input is small enough for one file to cause skew, chunks are repartitioned across all cores.
    """
    chunks_df = _split_into_chunks(files_df)
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() < parallelism * _SUFFICIENT_PARTITIONS_PER_CORE:
        chunks_df = chunks_df.repartition(parallelism, "file_id", "chunk_no")
    records_df = chunks_df.selectExpr(
        "* EXCEPT (chunk)", "posexplode_outer(chunk) AS (place, record)"
    )
    return (
        with_pushdown_barrier(records_df, {"fields": split_fields(F.col("record"))})
        .selectExpr(
            *_FILE_COLUMNS,
            f"chunk_no * {RECORDS_PER_CHUNK}L + place + 1 AS record_no",
            "record",
            "size(fields) > width AS too_long",
            *[
                f"get(fields, positions[{i}]) AS {name}"
                for i, name in enumerate(LINE_COLUMNS)
            ],
        )
        .withColumns({name: unquote(F.col(name)) for name in LINE_COLUMNS})
        .withColumns({name: text.null_if_missing(F.col(name)) for name in LINE_COLUMNS})
    )


def read_invoice_files(files_df: DataFrame) -> DataFrame:
    """Return accepted files' records as untrimmed strings, dropping those with too many fields."""
    return (
        split_records(files_df).filter("NOT too_long").select("file_id", *LINE_COLUMNS)
    )


def cast_and_validate_fields(records_df: DataFrame) -> DataFrame:
    """Cast numeric and date fields, and add a rejection ``reason`` for invalid records."""
    typed_cols = {
        f"typed_{name}": parse(F.col(name)) for name, parse in _COLUMN_PARSERS.items()
    }
    reason = F.when(F.col("too_long"), "too_long")
    for name in _COLUMN_PARSERS:
        cast_failed = F.expr(f"{name} IS NOT NULL AND typed_{name} IS NULL")
        reason = reason.when(cast_failed, f"unreadable_{name}")
    return (
        with_pushdown_barrier(records_df, typed_cols)
        .withColumns(
            {"reason": reason}
            | {name: F.col(f"typed_{name}") for name in _COLUMN_PARSERS}
        )
        .drop(*typed_cols)
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Apply ``split_records``, cast the fields, and add a rejection ``reason`` for invalid rows.

    The raw record text is retained only for rejected rows.
    """
    return cast_and_validate_fields(split_records(files_df)).selectExpr(
        *_FILE_COLUMNS,
        "record_no",
        "IF(status = 'refused', 'refused_header', reason) AS reason",
        "IF(reason IS NULL, NULL, record) AS record",
        *LINE_COLUMNS,
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and the eight invoice line columns for valid ``parse_records`` rows."""
    return parsed_df.filter("record_no IS NOT NULL AND reason IS NULL").select(
        "file_id", *LINE_COLUMNS
    )


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return rejected files and records, with the rejection reason and raw record text."""
    columns = ("file_id", "file_name", "record_no", "reason", "record")
    return parsed_df.filter("reason IS NOT NULL").select(*columns)


def count_records_by_file(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status, digest and record counts by parse outcome."""
    return parsed_df.groupBy(*_FILE_COLUMNS).agg(
        F.expr("count(record_no) AS records"),
        F.expr("count_if(reason = 'too_long') AS too_long"),
        F.expr("count_if(startswith(reason, 'unreadable')) AS unreadable"),
        F.expr("count_if(record_no IS NOT NULL AND reason IS NULL) AS loaded"),
    )


def audit_invoice_files(files_df: DataFrame) -> DataFrame:
    """Return the counts from ``count_records_by_file`` and flag duplicate files.

    For a duplicate, ``same_as`` is the lowest ``file_id`` with identical content.
    """
    counts_df = materialize(count_records_by_file(parse_records(files_df)))
    duplicates_df = materialize(
        counts_df.groupBy("digest")
        .agg(F.min("file_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_dimension(counts_df, duplicates_df, "digest", how="left").selectExpr(
        "* EXCEPT (received_at, digest, first_id, copies)",
        "IF(first_id < file_id, first_id, NULL) AS same_as",
    )
