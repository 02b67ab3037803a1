"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests import support
from tillwise.operators import baskets, cleaning, rfm, sales, visits
from tillwise.operators.cleaning import PriceBounds
from tillwise.sources import tables, till_exports


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def clean(spark, data_dirs):
    raw = tables.invoice_lines(spark, data_dirs["sample"])
    return cleaning.clean_transactions(raw, PriceBounds(0.5, 20.0))


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(clean, plan_of):
    plan = plan_of(sales.monthly_sales(clean))
    [pushed_filters], [read_schema] = re.findall("PushedFilters: .*", plan), re.findall(
        "ReadSchema: .*", plan
    )
    assert (
        "IsNotNull(customer_id)" in pushed_filters
        and "GreaterThan(quantity,0)" in pushed_filters
    )
    assert "LessThanOrEqual(unit_price,20.0)" in pushed_filters
    assert not re.search("description|stock_code|country", read_schema)
    assert "partial_sum" in plan


def test_reading_scored_customers_requires_no_join_or_shuffle(clean, plan_of):
    assert not re.search("Join|Exchange|Window", plan_of(rfm.customer_segments(clean)))


def test_customer_ranking_uses_range_partitioning_not_single_partition(
    clean, plan_of, monkeypatch
):
    plans = []
    original_checkpoint = type(clean).checkpoint

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(clean), "checkpoint", explain_and_checkpoint)
    rfm.customer_segments(clean)
    assert any("rangepartitioning(frequency" in plan for plan in plans)
    assert not any(re.search("Window|Join|SinglePartition", plan) for plan in plans)


def test_product_pairs_are_counted_without_shuffle(spark, plan_of, monkeypatch):
    records = [
        support.line(invoice_no=str(n), stock_code=code)
        for n in range(5)
        for code in "AB"
    ]
    raw = support.make_df(spark, "invoice_lines", records)
    clean = cleaning.clean_transactions(raw, PriceBounds(0.5, 20.0))
    plans = []
    original_checkpoint = type(clean).checkpoint

    def explain_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(clean), "checkpoint", explain_and_checkpoint)
    baskets.bought_together(clean)
    [pair_count_plan] = [plan for plan in plans if "shared_baskets" in plan]
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", pair_count_plan, re.MULTILINE)
    assert "Exchange" not in plan_nodes[plan_nodes.index("HashAggregate") :]


def test_measured_funnel_is_lazy_and_scans_events_once(spark, data_dirs, plan_of):
    events = tables.funnel_events(spark, data_dirs["sample"])
    spark.sparkContext.setJobGroup(
        "planning", "no job should run before the result is asked for"
    )
    plan = plan_of(visits.measured_funnel(events))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert plan.count("ReadSchema") == 1
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_export_is_decoded_and_split_only_once(spark, data_dirs, plan_of):
    files = tables.invoice_files(spark, data_dirs["sample"])
    lines = till_exports.get_valid_lines(till_exports.parse_records(files))
    for df in (till_exports.read_invoice_files(files), lines):
        assert plan_of(df).count("ISO-8859-1") == 1


def test_plans_have_no_python_udfs_or_cartesian_joins(spark, data_dirs, clean, plan_of):
    parsed = till_exports.parse_records(
        tables.invoice_files(spark, data_dirs["sample"])
    )
    funnel_df = visits.measured_funnel(tables.funnel_events(spark, data_dirs["sample"]))
    for df in (clean, parsed, funnel_df):
        assert not re.search(
            "Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(df)
        )
