"""Tests for percentiles, ranking and joins, forcing the large-table code paths on small inputs."""

from collections import Counter
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, rows
from tillwise.distributed import joins, quantiles, ranking, workspace
from tillwise.distributed.constants import constant, literal_table
from tillwise.distributed.ranking import with_global_row_number

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.99, 1]

_RANDOM = np.random.default_rng(5)
DISTRIBUTIONS = {
    "spread": _RANDOM.lognormal(3, 2, 3000),
    "signed": _RANDOM.normal(0, 1e-3, 3000),
    "tied": _RANDOM.choice([0.1, 2.5, 2.5001, 9.0], 3000),
    "crowded": 1000 + _RANDOM.exponential(1, 3000) ** 8 * 1e-9,
    "huge": 10.0 ** _RANDOM.uniform(9, 300, 3000),
}


@pytest.fixture(scope="module")
def series(spark):
    schema = ", ".join(f"{name} double" for name in DISTRIBUTIONS)
    return literal_table(
        spark, np.column_stack(list(DISTRIBUTIONS.values())).tolist(), schema
    )


def test_percentiles_match_numpy(series):
    actual = quantiles.exact_percentiles(series, list(DISTRIBUTIONS), PROBABILITIES)
    for name, values in DISTRIBUTIONS.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-13, abs=0
        )


@pytest.mark.parametrize("few_values", [10, 10_000])
@pytest.mark.parametrize("name", ["tied", "crowded"])
def test_percentiles_from_counts_at_low_and_high_cardinality(
    series, monkeypatch, name, few_values
):
    monkeypatch.setattr(quantiles, "_FEW_VALUES", few_values)
    actual = quantiles.percentiles_from_counts(
        series.groupBy(name).count(), PROBABILITIES
    )
    assert actual == pytest.approx(
        np.quantile(DISTRIBUTIONS[name], PROBABILITIES), rel=1e-15, abs=0
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(), min_size=1, max_size=40))
def test_cut_points_match_order_statistics(spark, values):
    df = literal_table(spark, [(value,) for value in values], "x double")
    ordered = sorted(
        value for value in values if value is not None and not np.isnan(value)
    )
    expected = [
        ordered[i * (len(ordered) - 1) // 5] if ordered else None for i in range(1, 5)
    ]
    assert quantiles.cut_points(df, ["x"], 5) == {"x": expected}


def test_cut_points_handle_infinite_values(spark):
    values = [-np.inf, -1e300, -1e200, -1e100, 1e100, 1e200, 1e300, np.inf, np.inf]
    df = literal_table(spark, [(value,) for value in values], "x double")
    assert quantiles.cut_points(df, ["x"], 8) == {"x": values[1:-1]}


def test_percentiles_reject_out_of_range_probabilities(series):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.exact_percentiles(series, ["tied"], [50])


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_cut_points_are_computed_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    groups = DISTRIBUTIONS | {"single": np.array([4.0]), "pair": np.array([2.0, 1.0])}
    records = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = literal_table(spark, records, "name string, x double")
    expected = {
        name: [np.sort(values)[i * (len(values) - 1) // 5] for i in range(1, 5)]
        for name, values in groups.items()
    }
    assert dict(rows(quantiles.cut_points_by_group(df, "name", ["x"], 5))) == expected


def test_global_row_number_is_exact_and_splits_skewed_value_across_partitions(
    spark, many_partitions
):
    df = spark.range(3000).selectExpr(
        "string(id) AS key", "IF(id % 10 < 9, 1, id) AS value"
    )
    ranked = with_global_row_number(
        df, [F.desc("value"), "key"], "position", total="size"
    )
    result = rows(ranked.withColumn("task", F.spark_partition_id()))
    result.sort(key=lambda row: (-row[1], row[0]))
    assert [row[2:4] for row in result] == [
        (row_number, 3000) for row_number in range(1, 3001)
    ]
    assert max(Counter(row[4] for row in result).values()) < 750


def test_running_sum_accumulates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BLOCK", 7)
    ranked = with_global_row_number(
        spark.range(100).selectExpr("id", "id % 9 - 3 AS x"), ["id"], "position"
    )
    summed = ranking.with_running_sum(ranked, "position", "x").orderBy("id")
    expected = np.cumsum(np.arange(100) % 9 - 3)
    assert rows(summed.select("running_x", "total_x")) == [
        (x, expected[-1]) for x in expected
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, monkeypatch, many_partitions, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 25 > 0 THEN id % 3000 END AS key"
    facts = spark.range(0, 20_000, numPartitions=32).selectExpr("id", key_expr)
    dimension = spark.range(2500).selectExpr("id AS key", "-id AS found")
    joined = joins.join_dimension(facts, dimension, "key", how=how)
    result = rows(joined.withColumn("task", F.spark_partition_id()))
    assert Counter(row[:3] for row in result) == Counter(
        rows(facts.join(dimension, "key", how))
    )
    assert max(Counter(row[3] for row in result).values()) < 5000


def test_only_hot_keys_get_salt_buckets_in_proportion_to_frequency(spark):
    facts = spark.range(16_000).selectExpr(
        "CASE WHEN id < 8000 THEN -1 WHEN id < 12000 THEN -2 ELSE id END AS customer",
        "id AS code",
    )
    assert sorted(joins.estimate_salt_buckets(facts, "customer").values()) == [4, 8]
    assert joins.estimate_salt_buckets(facts, "customer", "code") == {}
    assert joins.estimate_salt_buckets(facts.limit(0), "customer") == {}


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_matching_semi_joins_on_common_columns(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    semi_join = joins.matching(
        literal_table(spark, [(1, 11), (1, 21), (3, 0)], "key int, value int")
    )
    assert sorted(rows(semi_join(spark.range(5).toDF("key")))) == [(1,), (3,)]
    pairs = spark.range(20).selectExpr("id % 10 AS key", "id AS value")
    assert rows(semi_join(pairs)) == [(1, 11)]


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_in_broadcast(spark.range(100).selectExpr("string(id)"))
    assert not joins.fits_in_broadcast(
        spark.range(2).selectExpr("repeat('x', 6000) AS text")
    )


def test_constant_preserves_type_and_value(spark):
    value = (
        at("2024-03-10 02:30:00.000001"),
        Decimal("12345678901234567890.0001"),
        0.1,
        None,
    )
    df = literal_table(
        spark, [value], "a timestamp_ntz, b decimal(38,4), c double, d string"
    )
    constant_col = constant(df.select(F.struct("*").alias("value")))
    assert rows(spark.range(2).select(constant_col)) == [(value,)] * 2


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = workspace.materialize(spark.range(10)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
