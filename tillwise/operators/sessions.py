"""Sessionize visitor events using an inactivity gap.

Events are pre-aggregated to one session fragment per visitor and time bucket. This limits skew from
crawlers: window partition size depends on the time range covered, not on event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.times import time_bucket
from tillwise.operators.funnel import STAGES
from tillwise.operators.visits import filter_valid_events

SESSION_GAP_MINUTES = 30


def build_session_fragments(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate valid, deduplicated events to one session fragment per visitor and time bucket.

    The bucket width equals the inactivity gap, so a fragment never spans two sessions.
    """
    return (
        events.groupBy(
            "visitor_id",
            time_bucket(F.col("occurred_at"), gap_minutes * 60).alias("slot"),
        )
        .agg(
            F.expr("min(occurred_at) AS session_start"),
            F.expr("max(occurred_at) AS session_end"),
            F.expr("count(*) AS event_count"),
            F.expr("max(stage_order) AS stage_order"),
        )
        .drop("slot")
    )


def merge_session_fragments(
    fragments: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge each visitor's fragments that overlap or are at most ``gap_minutes`` apart.

    Sessions and fragments share a schema, so stored sessions can be merged with new fragments.
    """
    visitor_window = Window.partitionBy("visitor_id").orderBy(
        "session_start", "session_end"
    )
    latest_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    return (
        fragments.withColumn("after_gap", F.col("session_start") > latest_end + gap)
        .withColumn("session", F.count_if("after_gap").over(visitor_window))
        .groupBy("visitor_id", "session")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(event_count) AS event_count"),
            F.expr("max(stage_order) AS stage_order"),
        )
        .drop("session")
    )


def with_furthest_stage(sessions: DataFrame) -> DataFrame:
    """Replace each session's maximum ``stage_order`` with the stage name, ``furthest_stage``."""
    stage_name = F.element_at(F.lit(list(STAGES)), F.col("stage_order"))
    return sessions.withColumn("furthest_stage", stage_name).drop("stage_order")


def sessionize_events(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return visitor sessions and their furthest stage, splitting on gaps over ``gap_minutes``."""
    valid_events = filter_valid_events(events).select(
        "event_id", "visitor_id", "occurred_at", "stage_order"
    )
    fragments = build_session_fragments(valid_events.distinct(), gap_minutes)
    return with_furthest_stage(merge_session_fragments(fragments, gap_minutes))
