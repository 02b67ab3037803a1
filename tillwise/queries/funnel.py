"""Queries for the conversion funnel, estimated from invoices or measured from visitor events."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import campaigns, funnel, sessions, visits
from tillwise.queries import inputs
from tillwise.sources.tables import funnel_events


def estimate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users per stage by working backwards from the paying customer count."""
    return funnel.estimate_funnel(inputs.load_clean_lines(spark, data_dir))


def estimate_funnel_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users per stage from compounded rates, rounding each count down only once."""
    return funnel.estimate_funnel_compound(inputs.load_clean_lines(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated funnel with overall conversion, step conversion and drop-off rates."""
    return funnel.conversion_funnel(inputs.load_clean_lines(spark, data_dir))


def conversion_funnel_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compound estimate with overall conversion, step conversion and drop-off rates."""
    return funnel.with_funnel_rates(estimate_funnel_compound(spark, data_dir))


def funnel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paying customers plus estimated cart-to-checkout drop-off and overall conversion."""
    return funnel.funnel_kpis(estimate_funnel(spark, data_dir))


def funnel_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated stages, flagging those with over 50% drop-off from the prior stage."""
    return funnel.funnel_bottlenecks(conversion_funnel(spark, data_dir))


def measured_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from observed visitor events."""
    return visits.measured_funnel(funnel_events(spark, data_dir))


def funnel_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assumed and measured stage conversion rates by country."""
    return visits.compare_funnel_rates(funnel_events(spark, data_dir))


def funnel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stored event log in one batch and report each session's furthest stage."""
    return sessions.sessionize_events(funnel_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signed-in customers who added to a cart but did not pay, with their RFM segment."""
    events_df = funnel_events(spark, data_dir)
    return campaigns.abandoned_carts(events_df, inputs.customers(spark, data_dir))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measured funnel for each RFM segment and for guests."""
    events_df = funnel_events(spark, data_dir)
    return visits.funnel_by_segment(events_df, inputs.customers(spark, data_dir))
