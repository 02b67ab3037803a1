"""RFM segment reports. Customers without a segment are excluded unless noted otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.functions.money import MONEY, money_as_double
from tillwise.functions.numeric import percent, ratio, round_half_even, sum_or_zero
from tillwise.functions.times import month_label, month_start
from tillwise.operators import sales
from tillwise.operators.cleaning import drop_undated_lines
from tillwise.operators.rfm import (
    METRICS,
    SCORE_COLUMN_BY_METRIC,
    SCORE_COLUMNS,
    assign_segments,
)


def customer_count() -> Column:
    """Count the customers in a group, assuming one row per customer."""
    return F.count("*").alias("customers")


def mean_of(name: str, places: int | None = None) -> Column:
    """Compute ``avg_<name>`` as the exact sum divided by the customer count, optionally rounded."""
    mean = ratio(F.sum(name), F.count("*"))
    return (mean if places is None else round_half_even(mean, places)).alias(
        f"avg_{name}"
    )


def filter_segmented_customers(customers: DataFrame) -> DataFrame:
    """Filter to customers with a segment, i.e. those with a dated purchase."""
    return customers.filter(F.col("recency").isNotNull())


def with_buyer_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each line to its customer's ``segment``."""
    return join_dimension(
        lines,
        filter_segmented_customers(customers).select("customer_id", "segment"),
        "customer_id",
    )


def rfm_overview(scored: DataFrame) -> DataFrame:
    """Summarize scored ``rfm_metrics`` in one row: snapshot, total customers and score range."""
    return scored.agg(
        F.max("snapshot").alias("snapshot"),
        customer_count(),
        F.min("rfm_score").alias("min_score"),
        F.max("rfm_score").alias("max_score"),
    )


def segment_counts(customers: DataFrame) -> DataFrame:
    """Count customers per segment, largest first."""
    counts = (
        filter_segmented_customers(customers).groupBy("segment").agg(customer_count())
    )
    return counts.orderBy(F.desc("customers"), "segment")


def segment_profile(customers: DataFrame) -> DataFrame:
    """Return each segment's size and mean recency, frequency and spend, rounded to one decimal."""
    means = [mean_of(name, places=1) for name in METRICS]
    return (
        filter_segmented_customers(customers)
        .groupBy("segment")
        .agg(customer_count(), *means)
    )


def segment_positions(customers: DataFrame) -> DataFrame:
    """Return bubble chart data: each segment's unrounded means and size relative to the largest."""
    max_segment_size = F.max("customers").over(Window.partitionBy())
    return (
        filter_segmented_customers(customers)
        .groupBy("segment")
        .agg(customer_count(), *map(mean_of, METRICS))
        .withColumn("relative_size", ratio("customers", max_segment_size))
    )


def segment_revenue(customers: DataFrame) -> DataFrame:
    """Compare each segment's revenue share with its customer share, highest revenue first.

    Revenue shares use the rounded revenues, so they can be reconciled with the report.
    """
    total_revenue = F.sum(F.col("revenue").cast(MONEY)).over(Window.partitionBy())
    return (
        filter_segmented_customers(customers)
        .groupBy("segment")
        .agg(
            customer_count(),
            round_half_even(F.sum("monetary"), 2).alias("revenue"),
            *[mean_of(name, places=2) for name in ("monetary", "frequency", "recency")],
        )
        .withColumns(
            {
                "customer_pct": percent("customers", sales.grand_total("customers")),
                "revenue_pct": percent("revenue", total_revenue),
            }
        )
        .orderBy(F.desc("revenue"), "segment")
    )


def score_boundaries(customers: DataFrame) -> DataFrame:
    """Return the count and value range per metric and score, including unsegmented customers."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(score).alias("score"),
            F.col(metric).cast("double").alias("value"),
        )
        for metric, score in SCORE_COLUMN_BY_METRIC.items()
    ]
    return (
        customers.select(F.inline(F.array(*metric_structs)))
        .filter(F.col("score").isNotNull())
        .groupBy("metric", "score")
        .agg(
            customer_count(),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def rfm_score_grid(customers: DataFrame) -> DataFrame:
    """Return the segment, customer count and revenue for all 125 score combinations."""
    score_grid = customers.sparkSession.range(1, numPartitions=1).drop("id")
    for score in SCORE_COLUMNS:
        score_grid = score_grid.withColumn(
            score, F.explode(F.sequence(F.lit(1), F.lit(5)))
        )
    return (
        filter_segmented_customers(customers)
        .select(*SCORE_COLUMNS, "monetary")
        .unionByName(score_grid, allowMissingColumns=True)
        .groupBy(*SCORE_COLUMNS)
        .agg(
            F.count("monetary").alias("customers"),
            sum_or_zero("monetary").alias("revenue"),
        )
        .transform(assign_segments)
        .select(*SCORE_COLUMNS, "segment", "customers", F.col("revenue").cast("double"))
    )


def segment_monthly_sales(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly sales by each customer's current segment."""
    month_total = F.sum("revenue").over(Window.partitionBy("year_month"))
    month = month_start(F.col("invoice_date")).alias("year_month")
    return (
        drop_undated_lines(clean)
        .groupBy(month, "customer_id", "invoice_no")
        .agg(F.sum("total_amount").alias("total_amount"))
        .transform(with_buyer_segment, customers)
        .groupBy("year_month", "segment")
        .agg(sales.revenue(), sales.orders(), sales.customers())
        .withColumn("year_month", month_label(F.col("year_month")))
        .withColumn("revenue_share", ratio("revenue", month_total))
        .transform(money_as_double)
    )
