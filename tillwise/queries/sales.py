"""Queries for sales by time, country and product."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.distributed.workspace import new_scratch_dir
from tillwise.operators import baskets, products, sales
from tillwise.queries.inputs import load_clean_lines
from tillwise.sources.csv_files import write_result


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, active customers and revenue per customer by month."""
    return sales.monthly_sales(load_clean_lines(spark, data_dir))


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, flagging the months with the most active customers."""
    return sales.peak_months(monthly_sales(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, customer count, order count and revenue share by country."""
    return sales.country_stats(load_clean_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight countries by revenue, with each one's share of the top-eight total."""
    return sales.top_countries(load_clean_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(load_clean_lines(spark, data_dir))


def product_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full product ranking to CSV and read it back."""
    ranking_df = products.product_ranking(load_clean_lines(spark, data_dir))
    return write_result(ranking_df, new_scratch_dir(spark, "product-sales"))


def product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class using 80% and 95% cumulative revenue thresholds."""
    return products.product_classes(load_clean_lines(spark, data_dir))


def split_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes with multiple descriptions, which split their revenue in the rankings."""
    return products.split_products(load_clean_lines(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-purchased products for each product, with confidence and lift."""
    return baskets.bought_together(load_clean_lines(spark, data_dir))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week and hour of day."""
    return sales.weekday_hour_sales(load_clean_lines(spark, data_dir))


def country_month_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country and month, with subtotals and a grand total."""
    return sales.country_month_sales(load_clean_lines(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and revenue per day and over a trailing 30-day window."""
    return sales.rolling_active_customers(load_clean_lines(spark, data_dir))
