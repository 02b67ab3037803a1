"""Conversion funnel metrics measured from the web shop's event log.

Crawlers can heavily skew the event distribution. Every operator therefore pre-aggregates events to
one row per visitor and time bucket, so the data collected per visitor scales with the time range
covered rather than with event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.numeric import ratio
from tillwise.functions.text import ascii_lower, strip_whitespace
from tillwise.functions.times import time_bucket
from tillwise.operators.funnel import (
    ASSUMED_RATES,
    STAGES,
    validate_rates,
    with_funnel_rates,
    unpivot_stage_counts,
)
from tillwise.operators.rfm import ABSENT, UNSCORED

GUEST = "Guest"

_SLOT_SECONDS = 60
_STAGE_COUNTS = range(len(STAGES) + 1)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a visitor, a timestamp and a known stage, adding a 1-based ``stage_order``.

    Stage matching ignores case and surrounding spaces. Redelivered events are not deduplicated.
    """
    stage = F.col("stage")
    normalized_stage = F.when(stage.isin(*STAGES), stage).otherwise(
        ascii_lower(F.trim(stage))
    )
    stage_order = F.array_position(F.lit(list(STAGES)), normalized_stage).cast("int")
    non_null_events = events.filter(
        "visitor_id IS NOT NULL AND occurred_at IS NOT NULL"
    )
    return (
        with_pushdown_barrier(non_null_events, {"stage_order": stage_order})
        .filter("stage_order > 0")
        .drop("stage")
    )


def filter_signed_in_events(events: DataFrame) -> DataFrame:
    """Keep valid events with a non-blank ``customer_id``, trimmed as in cleaned invoice lines."""
    customer_id = strip_whitespace(F.col("customer_id"))
    return (
        filter_valid_events(events)
        .withColumn("customer_id", customer_id)
        .filter("customer_id != ''")
    )


def visitor_progress(events: DataFrame) -> DataFrame:
    """Return each visitor's number of stages ``reached`` in order and their first-visit country.

    A stage is reached by an event at or after the time the previous stage was reached. Duplicates
    do not affect the result, so no deduplication is needed. Events are collected into one-minute
    buckets regardless of timestamp precision, and only bucket summaries are combined per visitor.
    """
    sorted_slots = "sort_array(collect_list(struct(slot, leaves_with)))"
    reached = f"aggregate({sorted_slots}, 0, (so_far, stretch) -> stretch.leaves_with[so_far])"
    return (
        _compute_slot_transitions(filter_valid_events(events))
        .groupBy("visitor_id")
        .agg(
            F.expr(reached).alias("reached"),
            F.min("first_visit")["country"].alias("country"),
        )
    )


def _stages_reached_after_path(before: int) -> Column:
    """Count the stages reached after a ``path`` of stage numbers, starting from ``before``.

    The search for each stage starts at the previous match. ``locate`` returns 0 for a missing
    stage and for any search starting at 0, so no later stage is counted.
    """
    position, reached = "1", str(before)
    for stage in range(before + 1, len(STAGES) + 1):
        position = f"locate('{stage}', path, {position})"
        reached += f" + int({position} > 0)"
    return F.expr(reached)


def _compute_slot_transitions(events: DataFrame) -> DataFrame:
    """Aggregate events into a six-element state transition array per visitor and time bucket.

    ``leaves_with[n]`` is the number of stages reached after the bucket, given n before it.
    """
    sorted_events = F.expr("sort_array(collect_set(struct(occurred_at, stage_order)))")
    first_visit = (
        "min(struct(occurred_at, event_id, country)) FILTER (WHERE stage_order = 1)"
    )
    return (
        events.groupBy(
            "visitor_id", time_bucket(F.col("occurred_at"), _SLOT_SECONDS).alias("slot")
        )
        .agg(sorted_events.alias("steps"), F.expr(first_visit).alias("first_visit"))
        .selectExpr(
            "visitor_id",
            "first_visit",
            "slot",
            "array_join(CAST(steps.stage_order AS array<string>), '') AS path",
        )
        .withColumn(
            "leaves_with", F.array(*map(_stages_reached_after_path, _STAGE_COUNTS))
        )
    )


def _visitors_per_stage() -> list[Column]:
    return [
        F.expr(f"count_if(reached > {n}) AS {stage}") for n, stage in enumerate(STAGES)
    ]


def measured_funnel(events: DataFrame) -> DataFrame:
    """Count the visitors who reached each stage in order and compute the funnel rates."""
    counts = visitor_progress(events).agg(*_visitors_per_stage())
    return with_funnel_rates(unpivot_stage_counts(counts, list(map(F.col, STAGES))))


def funnel_by_segment(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the measured funnel per value segment for drop-off analysis.

    Visitors are attributed to their latest signed-in account, or to ``GUEST`` if they have none.
    Counts are aggregated per account before the segment join, so guests form a single row in it.
    """
    latest_customer_id = F.max(F.struct("occurred_at", "event_id", "customer_id"))[
        "customer_id"
    ]
    accounts = (
        filter_signed_in_events(events)
        .groupBy("visitor_id")
        .agg(latest_customer_id.alias("customer_id"))
    )
    segments = customers.select("customer_id", "segment").fillna(UNSCORED, "segment")
    fallback_segment = F.when(F.col("customer_id").isNull(), GUEST).otherwise(ABSENT)
    counts = (
        visitor_progress(events)
        .join(accounts, "visitor_id", "left")
        .groupBy("customer_id")
        .agg(*_visitors_per_stage())
        .join(segments, "customer_id", "left")
        .groupBy(F.coalesce("segment", fallback_segment).alias("segment"))
        .agg(*[F.sum(stage).alias(stage) for stage in STAGES])
    )
    return with_funnel_rates(
        unpivot_stage_counts(counts, list(map(F.col, STAGES)), "segment"), "segment"
    )


def compare_funnel_rates(
    events: DataFrame, rates: Sequence[float] = ASSUMED_RATES
) -> DataFrame:
    """Return the measured and assumed conversion rates and their ratio per country and stage."""
    validate_rates(rates)
    counts = (
        visitor_progress(events)
        .filter("country IS NOT NULL")
        .groupBy("country")
        .agg(*_visitors_per_stage())
    )
    transitions = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(previous_stage).alias("entered"),
            F.col(stage).alias("converted"),
            ratio(stage, previous_stage).alias("measured_rate"),
            F.lit(float(rate)).alias("assumed_rate"),
        )
        for previous_stage, stage, rate in zip(STAGES, STAGES[1:], rates)
    ]
    return counts.select("country", F.inline(F.array(*transitions))).withColumn(
        "ratio", ratio("measured_rate", "assumed_rate")
    )
