"""A report pipeline that can resume after an interruption at any point."""

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwise.distributed.workspace import run_concurrently
from tillwise.operators import cleaning, funnel, products, rfm, sales, segments
from tillwise.paths import join_path
from tillwise.plans.manifest import compute_control_totals
from tillwise.sources.tables import (
    is_complete,
    read_completed_table,
    write_table_if_incomplete,
)

logger = logging.getLogger(__name__)


class ReportStep(NamedTuple):
    """A step's upstream table (``None`` for raw input), transformation and control total column."""

    source: str | None
    build: Callable[[DataFrame], DataFrame]
    totalled: str


STEPS = {
    "clean_invoice_lines": ReportStep(
        None, cleaning.clean_transactions, "total_amount"
    ),
    "customer_segments": ReportStep(
        "clean_invoice_lines", rfm.customer_segments, "monetary"
    ),
    "monthly_sales": ReportStep("clean_invoice_lines", sales.monthly_sales, "revenue"),
    "country_stats": ReportStep("clean_invoice_lines", sales.country_stats, "revenue"),
    "top_products": ReportStep("clean_invoice_lines", products.top_products, "revenue"),
    "segment_revenue": ReportStep(
        "customer_segments", segments.segment_revenue, "revenue"
    ),
    "conversion_funnel": ReportStep(
        "customer_segments", funnel.conversion_funnel, "users"
    ),
}


class ReportRun:
    """Build the seven tables in ``STEPS`` under a directory dedicated to one run over one input.

    A table is complete once its marker exists, which is written after the last data file. Reports
    are built from persisted tables, so they stay consistent across a restart even if the input
    has changed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def unfinished(self) -> list[str]:
        """Return the names of missing or partially written tables."""
        return [
            name
            for name in STEPS
            if not is_complete(self._spark, join_path(self._root, name))
        ]

    def table(self, name: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it is missing or incomplete."""
        return read_completed_table(self._spark, join_path(self._root, name))

    def run(self, raw_lines: DataFrame, max_tables: int = len(STEPS)) -> list[str]:
        """Write up to ``max_tables`` pending tables and return their names."""
        pending, written = self.unfinished(), []
        while pending and len(written) < max_tables:
            ready = [name for name in pending if STEPS[name].source not in pending]
            batch = ready[: max_tables - len(written)]
            run_concurrently(
                self._spark, *[partial(self._write, name, raw_lines) for name in batch]
            )
            written += batch
            pending = [name for name in pending if name not in batch]
        return written

    def _write(self, name: str, raw_lines: DataFrame) -> None:
        step = STEPS[name]
        source = self.table(step.source) if step.source else raw_lines
        write_table_if_incomplete(
            self._spark, join_path(self._root, name), partial(step.build, source)
        )
        logger.info("finished %s", name)

    def manifest(self) -> DataFrame:
        """Return the row count and control total of each table in a completed run."""
        tables = run_concurrently(
            self._spark, *[partial(self.table, name) for name in STEPS]
        )
        sum_columns = {name: step.totalled for name, step in STEPS.items()}
        return compute_control_totals(
            dict(zip(STEPS, tables)), sum_columns, "table_name"
        )
