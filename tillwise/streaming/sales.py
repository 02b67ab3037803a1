"""Streaming sales aggregates. Late lines count toward their sale date, with no lateness limit."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.joins import fits_in_broadcast, matching
from tillwise.distributed.workspace import materialize
from tillwise.functions.money import money_as_double
from tillwise.functions.times import week_start
from tillwise.operators import cleaning, rfm, sales
from tillwise.paths import join_path
from tillwise.plans.running_totals import RunningTotals
from tillwise.sources.tables import read_completed_table, write_table_if_incomplete
from tillwise.streaming.feed import FeedJob
from tillwise.streaming.job import AggregateStreamJob, VersionedStreamJob
from tillwise.streaming.redelivery import as_sightings, first_sightings

LATE_AFTER_HOURS = 24


class DailySales(FeedJob, AggregateStreamJob):
    """Maintains revenue, exact order and customer counts, and late-data metrics per sale date.

    Streaming does not support distinct counts, so each invoice or customer is counted on its first
    occurrence per date. A batch looks up only its own IDs in the state store, regardless of how
    late its lines arrive.
    """

    _keys = ("sale_date",)

    def _transform(self, stream: DataFrame) -> DataFrame:
        occurrences = as_sightings(
            self._clean(cleaning.drop_undated_lines(stream)),
            F.col("invoice_date").cast("date").alias("sale_date"),
            ["invoice_no", "customer_id"],
            total_amount=F.col("total_amount"),
            is_late=F.expr(
                f"sent_at - invoice_date > INTERVAL {LATE_AFTER_HOURS} HOURS"
            ),
        )
        return (
            first_sightings(occurrences, "sale_date")
            .groupBy("sale_date")
            .agg(
                sales.revenue(),
                F.expr("count_if(kind = 'invoice_no') AS orders"),
                F.expr("count_if(kind = 'customer_id') AS customers"),
                F.expr("count_if(is_late) AS late_lines"),
                F.expr("sum(IF(is_late, total_amount, 0)) AS late_revenue"),
            )
            .transform(money_as_double)
        )


class SegmentSales(FeedJob, VersionedStreamJob):
    """Maintains weekly sales per RFM segment, using a static snapshot of historical segments."""

    def build(self, history: DataFrame) -> None:
        super().build(history)

        def build_segments() -> DataFrame:
            customers = rfm.customer_segments(self._clean(history))
            return customers.select("customer_id", "segment").fillna(
                rfm.UNSCORED, "segment"
            )

        write_table_if_incomplete(
            self.spark, join_path(self.root, "segments"), build_segments
        )

    @cached_property
    def _segments(self) -> DataFrame:
        return read_completed_table(self.spark, join_path(self.root, "segments"))

    @cached_property
    def _segments_are_small(self) -> bool:
        return fits_in_broadcast(self._segments)

    @cached_property
    def _totals(self) -> RunningTotals:
        return RunningTotals(
            self.spark,
            self.root,
            keys=["week_start", "segment"],
            sums=["line_count", "revenue"],
            distinct={"customers": "customer_id"},
        )

    def _transform(self, stream: DataFrame) -> DataFrame:
        return self._sales(cleaning.drop_undated_lines(stream))

    def _take_in(self, batch: DataFrame, version: int) -> None:
        """Join the batch to customer segments and update the running totals.

        Aggregating by customer and week first avoids skew on the join key. A segment table too
        large to broadcast is filtered to the batch's customers to avoid shuffling all customers
        in every batch.
        """
        week = week_start(F.col("invoice_date")).alias("week_start")
        line_count = F.count("*").alias("line_count")
        weekly_sales = batch.groupBy("customer_id", week).agg(
            line_count, sales.revenue()
        )
        if self._segments_are_small:
            segments = F.broadcast(self._segments)
        else:
            weekly_sales = materialize(weekly_sales)
            segments = self._segments.transform(
                matching(weekly_sales.select("customer_id"))
            )
        enriched = weekly_sales.join(segments, "customer_id", "left").fillna(
            rfm.ABSENT, "segment"
        )
        self._totals.add(enriched, version)

    def result(self) -> DataFrame:
        """Return line count, revenue and exact customer count per Monday-based week and segment."""
        return money_as_double(self._totals.read(self._log.latest()))
