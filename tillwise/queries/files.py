"""Queries for reading, ingesting and auditing raw till export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.distributed.workspace import new_scratch_dir
from tillwise.plans.ingestion import LineStore
from tillwise.sources import tables, till_exports

_NUM_LOADS = 3


def read_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from valid exports as strings, mapping columns by each file's header."""
    return till_exports.read_invoice_files(tables.invoice_files(spark, data_dir))


def ingest_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a typed table, quarantine malformed input, and return the table."""
    store = LineStore(spark, new_scratch_dir(spark, "invoice-lines"))
    store.load(tables.invoice_files(spark, data_dir))
    return store.lines()


def compact_line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports in batches, drop those superseded by a resend, and compact by month."""
    files_df = tables.invoice_files(spark, data_dir)
    store = LineStore(spark, new_scratch_dir(spark, "invoice-lines"))
    for batch in range(_NUM_LOADS):
        store.load(
            files_df.filter(F.pmod(F.hash("file_id"), _NUM_LOADS) == batch),
            supersede=True,
        )
    store.compact()
    store.expire()
    return store.monthly_lines()


def invoice_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's validity, duplicate status and record load outcomes."""
    return till_exports.audit_invoice_files(tables.invoice_files(spark, data_dir))


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected files and records with their location, reason and raw text for correction."""
    files_df = tables.invoice_files(spark, data_dir)
    return till_exports.get_quarantined_records(till_exports.parse_records(files_df))
