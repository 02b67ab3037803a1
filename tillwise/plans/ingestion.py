"""Ingest till exports into a typed table of invoice lines and quarantine invalid records."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.distributed.joins import broadcast_if_small, join_dimension, matching
from tillwise.distributed.workspace import cached, materialize, run_concurrently, spill
from tillwise.functions.times import month_label, timestamp_ntz_literal
from tillwise.paths import join_path
from tillwise.schema import LINE_COLUMNS
from tillwise.sources import large_csv, till_exports
from tillwise.sources.tables import write_table, write_tables
from tillwise.sources.versioned import CommitLog, VersionedTable


def ingest_exports(files: DataFrame, out_dir: str) -> DataFrame:
    """Parse files into invoice lines for one run, overwriting ``quarantine`` under ``out_dir``."""
    parsed = spill(till_exports.parse_records(files).drop("digest"))
    write_table(
        till_exports.get_quarantined_records(parsed), join_path(out_dir, "quarantine")
    )
    return till_exports.get_valid_lines(parsed).drop("file_id")


def ingest_large_export(
    spark: SparkSession, path: str, out_dir: str
) -> dict[str, DataFrame]:
    """Load CSV of any size in parallel, overwriting ``lines`` and ``quarantine`` under ``out_dir``.

    The quarantine holds the ``reason`` and the raw text of each oversized or malformed ``record``.
    """
    typed = till_exports.cast_and_validate_fields(large_csv.read_records(spark, path))
    parsed = spill(
        typed.withColumn("record", F.expr("IF(reason IS NULL, NULL, record)"))
    )
    results = {
        "lines": parsed.filter("reason IS NULL").select(*LINE_COLUMNS),
        "quarantine": parsed.filter("reason IS NOT NULL").select("reason", "record"),
    }
    return write_tables(results, out_dir)


class LineStore:
    """An incremental table of typed invoice lines that ingests each ``file_id`` exactly once.

    Each load appends to three tables in one commit: the lines, the quarantine, and a registry of
    processed files that later loads use to skip them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = CommitLog(spark, root)
        self._tables = {
            "lines": VersionedTable(
                spark, join_path(root, "lines"), partition_by="year_month"
            ),
            "quarantine": VersionedTable(spark, join_path(root, "quarantine")),
            "files": VersionedTable(spark, join_path(root, "files")),
        }

    def load(self, files: DataFrame, supersede: bool = False) -> None:
        """Parse and append the ``files`` that have not been processed yet.

        With ``supersede``, files with the same name are versions of one export, and only the most
        recently received accepted version is current. Files with a ``path`` column are always
        versioned by path and stamped with the load time, so the file now at that path is the
        latest version regardless of its own timestamp.
        """
        if "path" in files.columns:
            now = timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None))
            files = files.withColumns({"file_name": F.col("path"), "received_at": now})
            supersede = True
        version = self._log.next_version()
        if version:
            incoming_ids = materialize(files.select("file_id"))
            processed_files = self._tables["files"].read(
                version - 1, matching(incoming_ids)
            )
            new_ids = materialize(
                incoming_ids.join(processed_files, "file_id", "left_anti")
            )
            if new_ids.isEmpty():
                return
            files = files.join(broadcast_if_small(new_ids), "file_id", "left_semi")
        with cached(till_exports.parse_records(files)) as parsed:
            month = month_label(F.col("invoice_date"))
            is_version = F.lit(supersede)
            outputs = {
                "lines": till_exports.get_valid_lines(parsed).withColumn(
                    "year_month", month
                ),
                "quarantine": till_exports.get_quarantined_records(parsed),
                "files": till_exports.count_records_by_file(parsed).withColumn(
                    "is_version", is_version
                ),
            }
            write_and_populate_cache, *remaining_writes = (
                partial(self._tables[name].add, df, version)
                for name, df in outputs.items()
            )
            write_and_populate_cache()
            run_concurrently(self._spark, *remaining_writes)
        self._log.commit(version)

    def superseded(self) -> DataFrame:
        """Return accepted files replaced by a later one of the same name (highest ID wins ties)."""
        accepted = self.files().filter("is_version AND status = 'accepted'")
        latest_file_id = F.max(F.struct("received_at", "file_id"))["file_id"].alias(
            "replaced_by"
        )
        versions = accepted.groupBy("file_name").agg(
            latest_file_id, F.count("*").alias("versions")
        )
        multi_version_files = materialize(
            versions.filter("versions > 1").drop("versions")
        )
        return join_dimension(accepted, multi_version_files, "file_name").filter(
            "file_id != replaced_by"
        )

    def _current(self, lines: DataFrame) -> DataFrame:
        return join_dimension(
            lines, self.superseded().select("file_id"), "file_id", how="left_anti"
        )

    def monthly_lines(self) -> DataFrame:
        """Return ``lines`` with ``year_month``, which allows partition pruning on compacted data."""
        return self._current(self._tables["lines"].read(self._log.latest()))

    def lines(self) -> DataFrame:
        """Return the current lines with their ``file_id``. No cleaning rules are applied."""
        return self.monthly_lines().drop("year_month")

    def compact(self) -> None:
        """Compact all loads into one, partitioning lines by month and dropping superseded ones."""
        latest_version = self._log.next_version() - 1
        self._tables["lines"].compact(latest_version, self._current)
        for name in ("quarantine", "files"):
            self._tables[name].compact(latest_version, lambda df: df.hint("rebalance"))

    def expire(self) -> list[str]:
        """Delete data made obsolete by compaction. See ``VersionedTable.expire``."""
        latest_version = self._log.next_version() - 1
        return [
            directory
            for table in self._tables.values()
            for directory in table.expire(latest_version)
        ]

    def quarantine(self) -> DataFrame:
        """Return all rejected files and invalid records, with the rejection reason."""
        return self._tables["quarantine"].read(self._log.latest())

    def files(self) -> DataFrame:
        """Return all processed files, with their status and record counts."""
        return self._tables["files"].read(self._log.latest())
