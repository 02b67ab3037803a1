"""Tests for streaming jobs and merges with late data, redeliveries, crashes and restarts."""

from datetime import date

import pytest
from tests.support import (
    assert_matches_sql,
    at,
    write_inbox_file,
    make_event,
    make_df,
    line,
    rows,
)
from tillwise.functions.money import money_as_double
from tillwise.plans.merges import MonthlySalesReport, SegmentReport
from tillwise.queries import updates_sql
from tillwise.sources import tables
from tillwise.streaming.sales import DailySales
from tillwise.streaming.sessions import FunnelSessions

ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_overlapping_batches(records):
    """Split records into three overlapping batches, regardless of event-time order."""
    batch_size = len(records) // 3
    return [
        records[:batch_size],
        records[batch_size - 20 : 2 * batch_size],
        records[2 * batch_size :] + records[:20],
    ]


def make_feed_message(line_id, sent_at, **overrides):
    return line(line_id=line_id, sent_at=at(sent_at), **overrides)


def test_skewed_customer_lines_are_deduplicated_before_counting_customers(
    spark, tmp_path
):
    job = DailySales(spark, str(tmp_path / "job"))
    job.build(make_df(spark, "invoice_lines", [line()]))
    lines = [
        make_feed_message(line_id, "2024-01-10 10:00") for line_id in range(30_000)
    ]
    query = job.watch(write_inbox_file(tmp_path / "inbox", "invoice_feed", lines))
    query.awaitTermination()
    assert rows(job.result()) == [(date(2024, 1, 10), 75_000.0, 1, 1, 0, 0.0)]
    num_arrow_batches = 3 * len(lines) / int(spark.conf.get(ARROW_BATCH_ROWS))
    [dedupe_operator] = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 2 * (
        num_arrow_batches - 1
    )
    assert query.lastProgress.numInputRows == len(lines)


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = FunnelSessions(spark, str(tmp_path / "job"))
    initial_events = [
        make_event(1, "visit", "2024-01-10 09:00"),
        make_event(2, "browse", "2024-01-10 10:00"),
    ]
    job.watch(
        write_inbox_file(tmp_path / "inbox", "funnel_events", initial_events)
    ).awaitTermination()
    assert job.result().count() == 2
    late_events = [make_event(3, "cart", "2024-01-10 09:30")]
    job.watch(
        write_inbox_file(tmp_path / "inbox", "funnel_events", late_events)
    ).awaitTermination()
    assert rows(job.result()) == [
        (1, at("2024-01-10 09:00"), at("2024-01-10 10:00"), 3, "cart")
    ]


def test_small_batch_writes_one_file_and_preserves_spark_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    visits = [
        make_event(n, "visit", "2024-01-10 09:00", visitor_id=n) for n in range(50)
    ]
    job = FunnelSessions(spark, str(tmp_path / "job"))
    query = job.watch(
        write_inbox_file(tmp_path / "inbox", "funnel_events", visits),
        state_partitions=3,
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert len(job.result().inputFiles()) == 1
    assert spark.conf.getAll == original_conf


def test_feed_job_fails_to_start_without_history(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="price_bounds"):
        DailySales(spark, str(tmp_path / "job")).watch(str(tmp_path))


def test_merge_writes_only_affected_months(spark, tmp_path):
    history = [line(invoice_date=at(f"2024-0{month}-10")) for month in (1, 2, 3)]
    report = MonthlySalesReport(spark, str(tmp_path))
    report.build(make_df(spark, "invoice_lines", history))
    report.merge(make_df(spark, "invoice_feed", [make_feed_message(1, "2024-04-01")]))
    written_df = spark.read.parquet(str(tmp_path / "totals" / "version=1"))
    assert rows(written_df.select("month", "revenue", "orders")) == [
        (date(2024, 1, 1), 5, 1)
    ]


@pytest.mark.parametrize(
    "feed", [[], [make_feed_message(1, "2024-04-01", customer_id=None)]]
)
def test_segments_are_unchanged_when_feed_has_no_valid_lines(spark, tmp_path, feed):
    report = SegmentReport(spark, str(tmp_path))
    report.build(
        make_df(
            spark,
            "invoice_lines",
            [line(customer_id=customer_id) for customer_id in "abc"],
        )
    )
    report.merge(make_df(spark, "invoice_feed", feed))
    result_df = report.read().selectExpr("previous_segment = segment", "movement")
    assert rows(result_df) == [(True, "stayed")] * 3


def test_merging_the_same_feed_again_writes_nothing(spark, data_dirs, tmp_path):
    data_dir, mtimes_per_run = data_dirs["odd"], []
    for _ in range(2):
        report = SegmentReport(spark, str(tmp_path))
        report.build(tables.invoice_lines(spark, data_dir))
        report.merge(tables.invoice_feed(spark, data_dir))
        mtimes_per_run.append(
            {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
        )
    assert mtimes_per_run[0] == mtimes_per_run[1]
    stored_df = money_as_double(report.read())
    assert_matches_sql(stored_df, updates_sql.MERGED_CUSTOMER_SEGMENTS, data_dir)
