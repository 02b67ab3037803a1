"""Sketch-based approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.distributed.workspace import new_scratch_dir
from tillwise.functions.money import money_as_double
from tillwise.operators import approximate
from tillwise.queries import inputs
from tillwise.sources import tables


def approx_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price-trimming bounds with a rank error of at most 0.01%."""
    return approximate.approx_price_bounds(tables.invoice_lines(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per country and month, and estimate distinct customers and orders from them."""
    sketches = approximate.country_month_sketches(
        inputs.load_clean_lines(spark, data_dir)
    )
    stored_sketches = tables.write_table(
        sketches, new_scratch_dir(spark, "country-month-sketches")
    )
    return approximate.approx_distinct_customers(stored_sketches)


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers using approximate quintile cut points."""
    return money_as_double(
        approximate.approx_customer_segments(inputs.metrics(spark, data_dir))
    )


def approx_segment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of recency, frequency and monetary value per segment."""
    return approximate.approx_segment_quartiles(inputs.customers(spark, data_dir))
