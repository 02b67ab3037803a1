"""Queries for RFM segment revenue, purchasing behaviour and changes over time."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.money import money_as_double
from tillwise.operators import (
    backtest,
    campaigns,
    cohorts,
    history,
    products,
    rfm,
    segments,
    sensitivity,
)
from tillwise.queries import inputs
from tillwise.sources.tables import invoice_lines


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment, largest segment first."""
    return segments.segment_counts(inputs.customers(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's customer count and mean recency, frequency and spend."""
    return segments.segment_profile(inputs.customers(spark, data_dir))


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's revenue contribution with its share of customers."""
    return segments.segment_revenue(inputs.customers(spark, data_dir))


def segment_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's mean metrics and its size relative to the largest segment."""
    return segments.segment_positions(inputs.customers(spark, data_dir))


def score_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of recency, frequency or monetary values for each score."""
    return segments.score_boundaries(inputs.customers(spark, data_dir))


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and revenue for each of the 125 RFM score combinations."""
    return segments.rfm_score_grid(inputs.customers(spark, data_dir))


def segment_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by each customer's current segment."""
    clean_df = inputs.load_clean_lines(spark, data_dir)
    return segments.segment_monthly_sales(clean_df, rfm.customer_segments(clean_df))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each segment."""
    clean_df = inputs.load_clean_lines(spark, data_dir)
    return products.segment_top_products(clean_df, rfm.customer_segments(clean_df))


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk customers ranked by value, with their country and top product."""
    clean_df = inputs.load_clean_lines(spark, data_dir)
    return campaigns.win_back_list(clean_df, rfm.customer_segments(clean_df))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regular customers well past their usual purchase interval, regardless of segment."""
    clean_df = inputs.load_clean_lines(spark, data_dir)
    return campaigns.overdue_customers(clean_df, rfm.customer_segments(clean_df))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's scores and segment."""
    return money_as_double(
        history.segment_history(inputs.load_clean_lines(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer segment transitions between consecutive month ends."""
    return history.segment_migration(
        history.segment_history(inputs.load_clean_lines(spark, data_dir))
    )


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest segments assigned as of 90 days earlier against subsequent purchases."""
    return backtest.backtest_segments(inputs.load_clean_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first purchase month."""
    return cohorts.cohort_retention(inputs.load_clean_lines(spark, data_dir))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to first repeat purchase, accounting for right-censoring of new customers."""
    return cohorts.repeat_purchase_curve(inputs.load_clean_lines(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, steady and lapsed customers."""
    return cohorts.revenue_bridge(inputs.load_clean_lines(spark, data_dir))


def price_trim_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the segmentation with and without price outlier trimming."""
    return sensitivity.price_trim_sensitivity(invoice_lines(spark, data_dir))


def net_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's baseline segment with one based on spend net of cancellations."""
    return sensitivity.net_spend_segments(invoice_lines(spark, data_dir))
