"""Persisted reports, built once from historical data and updated incrementally from the feed."""

from abc import ABC, abstractmethod
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.distributed.joins import matching
from tillwise.distributed.workspace import materialize, run_concurrently
from tillwise.functions.money import money_as_double
from tillwise.functions.times import month_label
from tillwise.operators import cleaning, rfm, sales
from tillwise.operators.cleaning import PriceBounds
from tillwise.paths import join_path
from tillwise.plans.preparation import freeze_price_bounds, frozen_price_bounds
from tillwise.plans.running_totals import CustomerTotals, RunningTotals
from tillwise.sources.versioned import CommitLog, VersionedTable


class IncrementalReport(ABC):
    """A report stored under ``root`` that processes each feed ``line_id`` exactly once."""

    def __init__(self, spark: SparkSession, root: str, totals: RunningTotals):
        self._spark = spark
        self._totals = totals
        self._root = root
        self._log = CommitLog(spark, root)
        self._merged_ids = VersionedTable(spark, join_path(root, "merged_lines"))

    @cached_property
    def _bounds(self) -> PriceBounds:
        return frozen_price_bounds(self._spark, self._root)

    @abstractmethod
    def _take_in(self, clean_lines: DataFrame, version: int) -> None:
        """Write the updates for a batch of cleaned lines. Version 0 is the historical load."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored report."""

    def build(self, history: DataFrame) -> None:
        """Build the initial report from raw historical lines, unless it already exists."""
        if self._log.next_version():
            return
        freeze_price_bounds(history, self._root)
        self._take_in(cleaning.clean_transactions(history, self._bounds), 0)
        self._log.commit(0)

    def merge(self, feed: DataFrame) -> None:
        """Merge raw feed lines into the report. Writes nothing if all were already merged."""
        version = self._log.latest() + 1
        lines = materialize(cleaning.deduplicate_sales(feed, self._bounds))
        prior_merge_count = version - 1
        if prior_merge_count:
            merged_ids = self._merged_ids.read(
                prior_merge_count - 1, matching(lines.select("line_id"))
            )
            lines = materialize(lines.join(merged_ids, "line_id", "left_anti"))
        if lines.isEmpty():
            return
        new_ids = lines.select("line_id").sortWithinPartitions("line_id")
        run_concurrently(
            self._spark,
            partial(self._merged_ids.add, new_ids, prior_merge_count),
            partial(self._take_in, lines, version),
        )
        self._log.commit(version)

    def compact(self) -> None:
        """Compact all committed merges into snapshots so later merges read fewer directories."""
        latest_version = self._log.latest()
        self._totals.compact(latest_version)
        self._merged_ids.compact(latest_version - 1, lambda ids: ids.orderBy("line_id"))

    def expire(self) -> list[str]:
        """Delete data that the latest version no longer needs. See ``VersionedTable.expire``."""
        latest_version = self._log.latest()
        return self._totals.expire(latest_version) + self._merged_ids.expire(
            latest_version - 1
        )


class MonthlySalesReport(IncrementalReport):
    """Incremental ``monthly_sales`` report. Each merge writes only the affected months."""

    def __init__(self, spark: SparkSession, root: str):
        monthly_totals = RunningTotals(
            spark,
            root,
            keys=["month"],
            sums=["revenue"],
            maxima=["in_history", "in_feed"],
            distinct={"orders": "invoice_no", "customers": "customer_id"},
        )
        super().__init__(spark, root, monthly_totals)

    def _take_in(self, clean_lines: DataFrame, version: int) -> None:
        lines = cleaning.drop_undated_lines(clean_lines).selectExpr(
            "trunc(date(invoice_date), 'month') AS month",
            "invoice_no",
            "customer_id",
            "total_amount AS revenue",
            f"{version == 0} AS in_history",
            f"{version > 0} AS in_feed",
        )
        self._totals.add(lines, version)

    def read(self) -> DataFrame:
        """Return monthly metrics and whether the feed ``inserted`` or ``updated`` each month."""
        action = (
            "IF(in_feed, IF(in_history, 'updated', 'inserted'), 'unchanged') AS action"
        )
        monthly_totals = self._totals.read(self._log.latest()).select(
            month_label(F.col("month")).alias("year_month"),
            "revenue",
            "orders",
            "customers",
            sales.revenue_per_customer(),
            F.expr(action),
        )
        return money_as_double(monthly_totals).orderBy("year_month")


class SegmentReport(IncrementalReport):
    """Incremental ``customer_segments``, rescored from stored totals rather than the full history.

    Scores are relative, so one sale can change any customer's segment. Each merge therefore
    rewrites all customers.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CustomerTotals(spark, root))
        self._segments = VersionedTable(spark, join_path(root, "segments"))

    def _take_in(self, clean_lines: DataFrame, version: int) -> None:
        self._totals.add(clean_lines, version)
        scored = rfm.score_and_segment(rfm.with_recency(self._totals.read(version)))
        previous_exprs = ("segment AS previous_segment", "true AS known")
        if version:
            previous = self._segments.read(version - 1).selectExpr(
                "customer_id", *previous_exprs
            )
            with_previous = scored.join(previous, "customer_id", "left")
        else:
            with_previous = scored.selectExpr("*", *previous_exprs)
        merged = with_previous.selectExpr(
            *rfm.SEGMENT_COLUMNS,
            "previous_segment",
            "IF(known, IF(segment <=> previous_segment, 'stayed', 'moved'), 'inserted') movement",
        )
        self._segments.replace(merged, version)

    def read(self) -> DataFrame:
        """Return customers with their previous segment and ``movement`` in the latest merge.

        Until a merge adds new lines, ``movement`` is ``stayed`` for every customer.
        """
        return self._segments.read(self._log.latest())

    def expire(self) -> list[str]:
        return super().expire() + self._segments.expire(self._log.latest())
