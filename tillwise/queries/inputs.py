"""Derived tables used as inputs by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, rfm
from tillwise.sources import tables


def load_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the invoice lines."""
    return cleaning.clean_transactions(tables.invoice_lines(spark, data_dir))


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM metrics from the cleaned invoice lines."""
    return rfm.rfm_metrics(load_clean_lines(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment the customers in the cleaned invoice lines."""
    return rfm.customer_segments(load_clean_lines(spark, data_dir))
