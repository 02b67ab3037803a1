"""Queries for customer recency, frequency and monetary (RFM) metrics and scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import money_as_double
from tillwise.operators import distributions, prediction, rfm, segments
from tillwise.queries import inputs

ANALYSIS_DATE = datetime(2024, 10, 1, 12)


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default snapshot timestamp, 24 hours after the latest cleaned sale."""
    return rfm.snapshot_date(inputs.load_clean_lines(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and total spend per customer."""
    return money_as_double(inputs.metrics(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores (1 to 5) and segment."""
    return money_as_double(inputs.customers(spark, data_dir))


def segments_at_given_snapshot(
    spark: SparkSession, data_dir: str, snapshot: datetime | str = ANALYSIS_DATE
) -> DataFrame:
    """Score and segment customers, measuring recency against the given snapshot timestamp."""
    return money_as_double(
        rfm.customer_segments(inputs.load_clean_lines(spark, data_dir), snapshot)
    )


def segments_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers, ranking them within each country."""
    return money_as_double(
        rfm.segments_within_country(inputs.load_clean_lines(spark, data_dir))
    )


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a unique rank by purchase frequency."""
    return rfm.frequency_rank(
        inputs.metrics(spark, data_dir).select("customer_id", "frequency")
    )


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency and recency score."""
    return rfm.with_recency_score(
        inputs.metrics(spark, data_dir).select("customer_id", "recency")
    )


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's frequency and frequency score."""
    return rfm.frequency_score(
        inputs.metrics(spark, data_dir).select("customer_id", "frequency")
    )


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend and monetary score."""
    monetary_df = inputs.metrics(spark, data_dir).select("customer_id", "monetary")
    return money_as_double(rfm.with_monetary_score(monetary_df))


def rfm_total_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three RFM scores and their sum."""
    scored_df = rfm.with_quintile_scores(inputs.metrics(spark, data_dir))
    return rfm.with_rfm_total_score(scored_df.select("customer_id", *rfm.SCORE_COLUMNS))


def rfm_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a scoring run in one row: snapshot, customer count and total score range."""
    return segments.rfm_overview(rfm.score_and_segment(inputs.metrics(spark, data_dir)))


def describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of each RFM metric."""
    return distributions.describe_rfm(inputs.metrics(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in 40 equal-width bins each for recency, frequency and log spend."""
    return distributions.rfm_histograms(inputs.metrics(spark, data_dir))


def rfm_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians of recency, frequency and log spend."""
    return distributions.rfm_medians(inputs.metrics(spark, data_dir))


def rfm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between recency, frequency, spend and total score."""
    return distributions.rfm_correlation(inputs.customers(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of the top 1, 2, ... 100 percent of customers."""
    return distributions.revenue_concentration(inputs.metrics(spark, data_dir))


def repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repurchase probability and actual outcome for the last 90 days."""
    return prediction.predict_repurchase(inputs.load_clean_lines(spark, data_dir))


def repurchase_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual repurchase by customer decile, highest probability first."""
    return prediction.repurchase_gains(repurchase_model(spark, data_dir))


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the last 90 days."""
    return prediction.predict_future_spend(inputs.load_clean_lines(spark, data_dir))


def customer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's purchase probability and spend for the next 90 days."""
    return prediction.forecast_customers(inputs.load_clean_lines(spark, data_dir))
