"""Tests for funnel estimation and for edge cases in visitor progression and sessionization."""

import pytest

from tests.support import at, make_event, make_df, rows
from tillwise.operators import funnel, sessions, visits


def make_events_df(spark, *steps):
    records = [
        make_event(n, stage, f"2024-03-10 {time}")
        for n, (stage, time) in enumerate(steps)
    ]
    return make_df(spark, "funnel_events", records)


def test_estimate_funnel_uses_double_precision_division(spark):
    paying_customers = spark.range(17).toDF("customer_id")
    stages = funnel.estimate_funnel(paying_customers, rates=(0.68, 1, 1, 1))
    assert [row.users for row in stages.collect()] == [24, 17, 17, 17, 17]


@pytest.mark.parametrize(
    "rates", [(0.5, 0.5, 0.5), (0.5, 0.5, 0.5, 0), (68, 50, 60, 38)]
)
def test_estimate_funnel_rejects_invalid_rates(spark, rates):
    with pytest.raises(ValueError, match="4 rates"):
        funnel.estimate_funnel(spark.range(1).toDF("customer_id"), rates)


@pytest.mark.parametrize(
    ("steps", "reached"),
    [
        pytest.param(
            [("browse", "01:00"), ("visit", "01:00")], 2, id="equal times qualify"
        ),
        pytest.param([("browse", "00:59"), ("visit", "01:00")], 1, id="too early"),
        pytest.param(
            [("browse", "01:00:00.1"), ("visit", "01:00:00.2")], 1, id="just too early"
        ),
        pytest.param([("visit", "01:00"), ("cart", "01:01")], 1, id="stage skipped"),
        pytest.param([("browse", "01:00"), ("cart", "01:01")], 0, id="no visit"),
        pytest.param(
            [
                ("cart", "01:10"),
                ("visit", "01:20"),
                (" BROWSE", "02:30"),
                ("cart", "23:00"),
            ],
            3,
            id="repeated later",
        ),
    ],
)
def test_visitor_progress_counts_only_sequential_stages(spark, steps, reached):
    assert (
        visits.visitor_progress(make_events_df(spark, *steps)).first().reached
        == reached
    )


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    events = make_events_df(
        spark, ("cart", "01:45"), ("visit", "02:15"), ("browse", "02:45:00.000001")
    )
    second_session_start = at("2024-03-10 02:45:00.000001")
    assert sorted(rows(sessions.sessionize_events(events.union(events)))) == [
        (1, at("2024-03-10 01:45"), at("2024-03-10 02:15"), 2, "cart"),
        (1, second_session_start, second_session_start, 1, "browse"),
    ]
