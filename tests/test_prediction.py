"""Tests for the repurchase and future spend models against simple baselines on a 90-day holdout."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import parametrize_queries, assert_same_rows, at, make_df, line, rows
from tillwise.distributed.constants import literal_table
from tillwise.functions.times import timestamp_ntz_literal
from tillwise.operators import cleaning, prediction, rfm
from tillwise.operators.cleaning import PriceBounds
from tillwise.queries import customers, inputs
from tillwise.queries.customers_sql import RFM_METRICS
from tillwise.queries.segments_sql import CUSTOMER_OUTCOMES, TRAINING_EXAMPLES

METRICS = ["recency", "frequency", "monetary"]
SHOPS = ("larger_sample", "odd", "one_sale", "empty")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@parametrize_queries([customers.repurchase_model, customers.future_spend_model], SHOPS)
def test_every_pre_cutoff_customer_has_outcome_and_prediction(answer):
    actual = answer.table("customer_id")
    expected = answer.sql(CUSTOMER_OUTCOMES, "customer_id")
    *observed_cols, prediction_col = actual.columns
    pd.testing.assert_frame_equal(
        actual[observed_cols], expected[observed_cols], rtol=1e-12
    )
    assert (
        actual[prediction_col]
        .between(0, 1 if prediction_col == "probability" else 100)
        .all()
    )


@parametrize_queries(customers.repurchase_model, ["larger_sample"])
def test_repurchase_model_outperforms_recency_and_base_rate_baselines(answer):
    holdout = answer.table()
    train = answer.sql(TRAINING_EXAMPLES)
    labels = holdout["repurchased"]
    probability = holdout["probability"]
    assert area_under_roc(probability, labels) > area_under_roc(
        -holdout["recency"], labels
    )
    base_rate = train["repurchased"].mean()
    assert ((probability - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()


@parametrize_queries(customers.repurchase_gains, SHOPS)
def test_gains_bands_cover_all_customers_and_repurchasers(answer):
    bands = answer.table("band")
    expected = answer.sql(CUSTOMER_OUTCOMES)
    assert bands["customers"].sum() == len(expected)
    assert bands["repurchasers"].sum() == expected["repurchased"].sum()
    assert bands["predicted_rate"].astype(float).round(12).is_monotonic_decreasing


def test_repurchase_gains_match_hand_computed_values(spark):
    records = zip("ecbda", [0.1, 0.5, 0.5, 0.5, 0.8], [False, True, False, True, True])
    scored = literal_table(
        spark, records, "customer_id string, probability double, bought boolean"
    )
    gains = prediction.repurchase_gains(
        scored.withColumnRenamed("bought", "repurchased"), bands=2
    )
    expected = [(1, 3, 2, 0.6, 2 / 3, 10 / 9, 2 / 3), (2, 2, 1, 0.3, 0.5, 5 / 6, 1.0)]
    assert_same_rows(rows(gains), expected, ordered=True)


@parametrize_queries(customers.future_spend_model, ["larger_sample"])
def test_future_spend_model_is_no_worse_than_linear_baseline(answer):
    def build_design_matrix(df):
        return np.log1p(df[METRICS]).assign(intercept=1.0)

    holdout = answer.table()
    train = answer.sql(TRAINING_EXAMPLES)
    weights, *_ = np.linalg.lstsq(
        build_design_matrix(train), np.log1p(train["actual_spend"])
    )
    actual_log_spend = np.log1p(holdout["actual_spend"])
    model_error = np.linalg.norm(holdout["predicted_log_spend"] - actual_log_spend)
    assert model_error <= np.linalg.norm(
        build_design_matrix(holdout) @ weights - actual_log_spend
    )


@parametrize_queries(
    customers.customer_forecast, ["odd", "one_sale", "undated", "empty"]
)
def test_forecast_covers_all_customers_with_invoice_dates(answer):
    actual = answer.table("customer_id")
    expected = answer.sql(RFM_METRICS, "customer_id").dropna()
    assert actual["recency"].to_dict() == expected["recency"].to_dict()
    assert (
        actual["probability"].between(0, 1).all()
        and (actual["predicted_log_spend"] >= 0).all()
    )


@parametrize_queries(customers.repurchase_model, ["larger_sample"])
def test_forecast_outperforms_recency_baseline_in_90_day_backtest(spark, answer):
    clean = inputs.load_clean_lines(spark, answer.data_dir)
    cutoff = timestamp_ntz_literal(
        rfm.snapshot_date(clean).first().snapshot - timedelta(days=90)
    )
    forecast = prediction.forecast_customers(
        clean.where(F.col("invoice_date") < cutoff)
    )
    forecast = forecast.toPandas().set_index("customer_id").sort_index()
    labels = answer.table("customer_id")["repurchased"]
    for prediction_col in ("probability", "predicted_log_spend"):
        recency_auc = area_under_roc(-forecast["recency"], labels)
        assert area_under_roc(forecast[prediction_col], labels) > recency_auc


@pytest.mark.parametrize(
    ("days_ago", "probability", "log_spend"),
    [
        pytest.param([100, 0], 0.5, 0.0, id="no examples"),
        pytest.param([200, 0], 0.0, 0.0, id="only the unseen period has a return"),
        pytest.param(
            [200, 179, 89, 0], 1.0, np.log1p(2.5), id="sales exactly at the cutoffs"
        ),
    ],
)
def test_single_customer_predictions_use_only_training_labels(
    spark, days_ago, probability, log_spend
):
    records = [
        line(invoice_date=at("2024-12-01") - timedelta(days)) for days in days_ago
    ]
    clean = cleaning.clean_transactions(
        make_df(spark, "invoice_lines", records), PriceBounds(1, 9)
    )
    assert prediction.predict_repurchase(clean).first().probability == probability
    assert prediction.predict_future_spend(clean).first()[-1] == pytest.approx(
        log_spend
    )


def test_scoring_succeeds_after_observation_in_same_session(spark):
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}
    today = at("2024-12-01")
    days_ago = {"regular": [210, 190, 120, 100, 0], "gone": [300]}
    records = [
        line(
            customer_id=customer_id,
            invoice_no=str(days),
            invoice_date=today - timedelta(days),
        )
        for customer_id, purchases in days_ago.items()
        for days in purchases
    ]
    clean = cleaning.clean_transactions(
        make_df(session, "invoice_lines", records), PriceBounds(1, 9)
    )
    scored = prediction.predict_repurchase(clean)
    probability = dict(rows(scored.select("customer_id", "probability")))
    assert 0 < probability["gone"] < 0.5 < probability["regular"] < 1
    gains = prediction.repurchase_gains(scored, bands=2)
    assert rows(gains.select("band", "customers", "repurchasers")) == [
        (1, 1, 1),
        (2, 1, 0),
    ]
