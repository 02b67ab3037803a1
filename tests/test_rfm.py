"""Tests for RFM quintile scores, segment rules and metric distributions."""

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import rows
from tillwise.distributed.constants import literal_table
from tillwise.operators import distributions, rfm

METRICS_SCHEMA = "customer_id string, recency bigint, frequency bigint, monetary double"


@pytest.fixture(scope="module")
def population() -> pd.DataFrame:
    rng, size = np.random.default_rng(11), 1003
    columns = {
        "country": rng.choice(["France", "Spain"], size, p=[0.9, 0.1]),
        "customer_id": [str(i) for i in range(size)],
        "recency": rng.integers(1, 402, size),
        "frequency": rng.geometric(0.5, size),
        "monetary": rng.lognormal(4, 1, size).round(),
    }
    return pd.DataFrame(columns).sort_values("customer_id", ignore_index=True)


def score_with_pandas(customers_pdf: pd.DataFrame) -> list[tuple]:
    recency, frequency, monetary = (
        pd.qcut(values, 5, labels=False)
        for values in (
            customers_pdf["recency"],
            customers_pdf["frequency"].rank(method="first"),
            customers_pdf["monetary"],
        )
    )
    return list(
        zip(customers_pdf["customer_id"], 5 - recency, frequency + 1, monetary + 1)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_scores_match_pandas_qcut_regardless_of_partitioning(
    spark, population, many_partitions, partitions
):
    scored_df = rfm.with_quintile_scores(
        spark.createDataFrame(population).repartition(partitions)
    )
    assert sorted(
        rows(scored_df.select("customer_id", *rfm.SCORE_COLUMNS))
    ) == score_with_pandas(population)


def test_groups_sharing_partitions_are_scored_independently(
    spark, population, many_partitions
):
    scored_df = rfm.with_quintile_scores_by_group(
        spark.createDataFrame(population), "country"
    )
    expected = [
        row
        for _, group in population.groupby("country")
        for row in score_with_pandas(group)
    ]
    assert sorted(rows(scored_df.select("customer_id", *rfm.SCORE_COLUMNS))) == sorted(
        expected
    )


def test_frequency_ties_are_broken_by_lexicographic_customer_id(spark):
    ids = ["", "10", "100", "9", "T1", "～", "😀"]
    metrics_df = literal_table(
        spark,
        [(customer_id, 1, 1, 1.0) for customer_id in reversed(ids)],
        METRICS_SCHEMA,
    )
    scored_df = rfm.frequency_score(rfm.frequency_rank(metrics_df)).orderBy(
        "frequency_rank"
    )
    assert rows(scored_df.select("customer_id", "f_score")) == list(
        zip(ids, [1, 1, 2, 3, 4, 5, 5])
    )


def test_monetary_ties_share_a_score_even_if_quintiles_are_empty(spark):
    records = [
        (str(n), 1, 1, spend) for n, spend in enumerate([5.0, 5.0, 5.0, 5.0, 9.0])
    ]
    scored_df = rfm.with_monetary_score(literal_table(spark, records, METRICS_SCHEMA))
    assert [row.m_score for row in scored_df.collect()] == [1, 1, 1, 1, 5]


def test_customer_with_null_recency_is_scored_on_other_metrics_only(spark):
    metrics_df = literal_table(
        spark, [("a", 3, 1, 1.0), ("b", None, 2, 2.0)], METRICS_SCHEMA
    )
    scored_df = rfm.score_and_segment(metrics_df).drop(*rfm.METRICS)
    assert sorted(rows(scored_df)) == [
        ("a", 5, 1, 1, 7, "New"),
        ("b", None, 5, 5, None, None),
    ]


@pytest.fixture(scope="module")
def all_scores(spark):
    triples = product(range(1, 6), repeat=3)
    return literal_table(spark, triples, "r_score int, f_score int, m_score int")


def test_segment_rules_cover_all_score_combinations(all_scores):
    segments = {
        f"{r}{f}{m}": name for r, f, m, name in rows(rfm.assign_segments(all_scores))
    }
    expected_counts = {
        "Champion": 16,
        "Loyal": 41,
        "Potential": 34,
        "At Risk": 16,
        "Lost": 9,
        "New": 9,
    }
    assert Counter(segments.values()) == expected_counts
    new_segment_scores = [scores for scores, name in segments.items() if name == "New"]
    assert new_segment_scores == "311 312 313 321 331 411 412 421 511".split()


def test_segments_can_be_renamed(all_scores):
    renamed_df = rfm.assign_segments(all_scores, {"Lost": "Perdu"})
    assert renamed_df.where("segment = 'Perdu'").count() == 9
    with pytest.raises(ValueError, match="Gone"):
        rfm.assign_segments(all_scores, {"Gone": "Perdu"})


def test_histograms_match_numpy(spark, population):
    histograms_pdf = distributions.rfm_histograms(
        spark.createDataFrame(population)
    ).toPandas()
    metrics_pdf = population.assign(log_monetary=np.log1p(population["monetary"]))
    for name, bins in histograms_pdf.sort_values("bin_no").groupby("series"):
        counts, edges = np.histogram(metrics_pdf[name], 40)
        assert bins["customers"].tolist() == counts.tolist()
        assert bins["lower_edge"].tolist() == pytest.approx(edges[:-1])


@pytest.mark.parametrize(
    ("customers", "partitions"), [(196, 4), (147, 3), (400, 4), (1000, 7)]
)
def test_correlation_detects_constant_columns_across_partitions(
    spark, customers, partitions
):
    metrics_df = spark.range(0, customers, numPartitions=partitions).selectExpr(
        "IF(id = 0, NULL, id) AS recency",
        "IF(id = 0, 5, 1) AS frequency",
        "0.1D AS monetary",
    )
    matrix = {
        row[:2]: row[3]
        for row in rows(distributions.rfm_correlation(metrics_df, rfm.METRICS))
    }
    non_null_pairs = {pair for pair, value in matrix.items() if value is not None}
    assert non_null_pairs == {("recency", "recency"), ("frequency", "frequency")}


def test_correlation_is_null_for_constant_column(spark):
    metrics_df = literal_table(
        spark, [(str(n), n, 9 - n, 0.1) for n in range(9)], METRICS_SCHEMA
    )
    matrix = {
        row[:2]: row[3]
        for row in rows(distributions.rfm_correlation(metrics_df, rfm.METRICS))
    }
    assert matrix["recency", "frequency"] == pytest.approx(-1)
    assert {value for pair, value in matrix.items() if "monetary" in pair} == {None}
