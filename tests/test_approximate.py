"""Test that sketch-based queries match exact results within their stated error bounds."""

import numpy as np
import pytest

from tests.support import parametrize_queries, assert_same_rows, run_sql
from tillwise.operators import rfm
from tillwise.operators.approximate import ACCURACY, approx_customer_segments
from tillwise.queries import approximate
from tillwise.queries.customers_sql import CUSTOMER_SEGMENTS
from tillwise.queries.inputs_sql import WITH_CLEAN
from tillwise.queries.sales_sql import COUNTRY_MONTH_SALES
from tillwise.queries.segments_sql import RFM_SCORE_GRID

SHOPS = ("larger_sample", "odd", "one_sale", "undated", "empty")


def assert_is_percentile(estimate, values, probability, error):
    assert estimate in values
    assert (values < estimate).sum() <= (probability + error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - error) * len(values) - 1


@parametrize_queries(approximate.approx_price_bounds, SHOPS)
def test_price_bounds(answer):
    prices = answer.sql(f"{WITH_CLEAN} SELECT unit_price FROM valid")[
        "unit_price"
    ].to_numpy()
    assert [row[:2] for row in answer.rows] == [("lower", 0.01), ("upper", 0.99)]
    for _, probability, *actual in answer.rows:
        if len(prices):
            price = actual[1]
            assert_is_percentile(price, prices, probability, error=0.0001)
            assert actual == [
                len(prices),
                price,
                (prices < price).sum(),
                (prices <= price).sum(),
            ]
        else:
            assert actual == [0, None, 0, 0]


@parametrize_queries(approximate.approx_distinct_customers, SHOPS)
def test_distinct_counts_at_every_grouping_level(answer):
    exact = {
        row[:4]: row[4:] for row in run_sql(COUNTRY_MONTH_SALES, answer.data_dir)[1]
    }
    assert_same_rows([row[:4] for row in answer.rows], list(exact))
    exact_counts = {key[:3]: value for key, value in exact.items()}
    for *key, _, customers, orders in answer.rows:
        assert min(orders, customers) >= 1
        assert (orders, customers) == pytest.approx(
            exact_counts[tuple(key)], rel=0.04, abs=1
        )


@parametrize_queries(approximate.approx_segment_quartiles, SHOPS)
def test_segment_quartiles(answer):
    segments = answer.sql(CUSTOMER_SEGMENTS).groupby("segment")
    assert len(answer.table("segment", "metric")) == 3 * segments.ngroups
    for segment, metric, customers, *quartiles in answer.rows:
        values = segments.get_group(segment)[metric].to_numpy()
        assert customers == len(values)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_is_percentile(estimate, values, probability, error=0.0001)


@parametrize_queries(approximate.approx_customer_segments, SHOPS)
def test_customer_segments(answer):
    actual = answer.table("customer_id")
    exact = answer.sql(CUSTOMER_SEGMENTS, "customer_id")
    tie_independent_columns = ["recency", "frequency", "monetary", "r_score", "m_score"]
    assert actual[tie_independent_columns].equals(exact[tie_independent_columns])
    frequency_columns = ["frequency", "f_score"]
    assert np.array_equal(
        actual[frequency_columns].sort_values(frequency_columns),
        exact[frequency_columns].sort_values(frequency_columns),
    )
    segments = answer.sql(RFM_SCORE_GRID, "r_score", "f_score", "m_score")["segment"]
    for *_, r, f, m, total, segment in answer.rows:
        assert (total, segment) == (
            (r + f + m, segments[r, f, m]) if r else (None, None)
        )


def test_scores_beyond_sketch_capacity_differ_only_at_quintile_boundaries(spark):
    num_customers = 10 * ACCURACY
    metrics_df = spark.range(num_customers).selectExpr(
        "string(id) AS customer_id",
        "pmod(xxhash64(id, 1), 1000000) AS recency",
        "IF(id % 3 > 0, 1, 2 + id % 7) AS frequency",
        "exp(randn(2)) AS monetary",
    )
    actual = approx_customer_segments(metrics_df).toPandas()
    actual["r_score"] = 6 - actual["r_score"]
    for metric, score in rfm.SCORE_COLUMN_BY_METRIC.items():
        assert actual.sort_values([metric, score])[score].is_monotonic_increasing
        cumulative_counts = actual.groupby(score).size().cumsum().tolist()
        assert cumulative_counts == pytest.approx(
            [num_customers * n / 5 for n in range(1, 6)],
            abs=2 * num_customers / ACCURACY,
        )
