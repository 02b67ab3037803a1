"""Queries for the cleaning pipeline, its individual steps and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.distributed.workspace import new_scratch_dir
from tillwise.functions.money import money_as_double
from tillwise.operators import cleaning, quality, refunds
from tillwise.plans import preparation
from tillwise.queries import inputs
from tillwise.sources.tables import invoice_lines


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines with amount and calendar columns, and log rejections per rule."""
    return money_as_double(preparation.clean_and_report(invoice_lines(spark, data_dir)))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invoice lines to clean and quarantine tables, and return the quarantined lines."""
    output_dir = new_scratch_dir(spark, "cleaning")
    return preparation.split_history(invoice_lines(spark, data_dir), output_dir)[
        "rejected_lines"
    ]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of each raw column."""
    return quality.column_profile(invoice_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines removed by each cleaning rule."""
    return quality.cleaning_audit(invoice_lines(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaning in one row: line counts, customers, products, revenue and date range."""
    return quality.cleaning_summary(invoice_lines(spark, data_dir))


def price_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact price percentile bounds used in cleaning and the outlier line counts."""
    return quality.price_trim_bounds(invoice_lines(spark, data_dir))


def cleaning_audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts and amounts by month and cleaning outcome."""
    return quality.cleaning_audit_by_month(invoice_lines(spark, data_dir))


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's revenue comes from duplicate lines."""
    return quality.duplicate_line_impact(inputs.load_clean_lines(spark, data_dir))


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers that span multiple customers, countries or dates."""
    return quality.inconsistent_invoices(inputs.load_clean_lines(spark, data_dir))


def matched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the latest preceding sale and count returned units with no purchase."""
    return refunds.match_refunds(invoice_lines(spark, data_dir))


def drop_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines with a null customer ID (guest purchases)."""
    return cleaning.drop_missing_customers(invoice_lines(spark, data_dir))


def drop_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cancellations from the raw lines."""
    return cleaning.drop_cancellations(invoice_lines(spark, data_dir))


def keep_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a positive quantity."""
    return cleaning.keep_positive_quantity(invoice_lines(spark, data_dir))


def keep_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a positive unit price."""
    return cleaning.keep_positive_price(invoice_lines(spark, data_dir))


def trim_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that pass all five cleaning rules, with their raw values unchanged."""
    return cleaning.trim_price_outliers(
        cleaning.valid_lines(invoice_lines(spark, data_dir))
    )


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from customer IDs and fill null invoice numbers in the raw lines."""
    return cleaning.normalize_ids(invoice_lines(spark, data_dir))


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the signed amount to each raw line."""
    return cleaning.with_raw_line_amount(invoice_lines(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add month, day-of-week and hour columns to the raw lines."""
    return cleaning.calendar_features(invoice_lines(spark, data_dir))
