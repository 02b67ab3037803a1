"""Sensitivity of RFM segments to two cleaning choices: price trimming and excluding refunds."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.workspace import materialize, run_concurrently
from tillwise.functions.money import split_line_total
from tillwise.functions.numeric import sum_or_zero
from tillwise.operators import cleaning, rfm
from tillwise.operators.cleaning import PriceBounds
from tillwise.operators.refunds import refund_lines
from tillwise.operators.segments import customer_count

_ANY_FINITE_PRICE = PriceBounds(0.0, sys.float_info.max)


def _segment_with_bounds(
    raw: DataFrame, prefix: str, bounds: PriceBounds | None
) -> DataFrame:
    """Return each customer's segment, exact spend and overflow spend as ``<prefix>_*`` columns."""
    exact_amount, overflow_amount = split_line_total(
        F.col("quantity"), F.col("unit_price")
    )
    totals = (
        cleaning.filter_and_normalize_lines(raw, bounds)
        .withColumn("total_amount", exact_amount)
        .groupBy("customer_id")
        .agg(*rfm.purchase_aggregates(), F.sum(overflow_amount).alias("outsized"))
        .withColumn("exact", F.col("monetary"))
        .withColumn("monetary", F.expr("double(exact) + outsized"))
    )
    return rfm.score_and_segment(rfm.with_recency(totals)).select(
        "customer_id",
        F.coalesce("segment", F.lit(rfm.UNSCORED)).alias(f"{prefix}_segment"),
        *[F.col(name).alias(f"{prefix}_{name}") for name in ("exact", "outsized")],
    )


def price_trim_sensitivity(raw: DataFrame) -> DataFrame:
    """Return customer count and revenue for each (trimmed, untrimmed) segment pair."""

    def sum_revenue(prefix: str) -> Column:
        exact_sum = sum_or_zero(f"{prefix}_exact")
        overflow_sum = sum_or_zero(f"{prefix}_outsized")
        return (exact_sum.cast("double") + overflow_sum).alias(f"{prefix}_revenue")

    trimmed, untrimmed = run_concurrently(
        raw.sparkSession,
        lambda: _segment_with_bounds(raw, "trimmed", None),
        lambda: _segment_with_bounds(raw, "untrimmed", _ANY_FINITE_PRICE),
    )
    return (
        untrimmed.join(trimmed, "customer_id", "left")
        .fillna({"trimmed_segment": rfm.ABSENT})
        .groupBy("trimmed_segment", "untrimmed_segment")
        .agg(customer_count(), sum_revenue("trimmed"), sum_revenue("untrimmed"))
    )


def net_spend_segments(raw: DataFrame) -> DataFrame:
    """Compare each customer's segment based on gross spend and on spend net of cancellations.

    Cleaning drops cancellations but keeps the original sales, which overstates the value of
    customers with large returns. Refunds are not matched to sales, and net spend can be negative.
    """
    bounds = cleaning.price_bounds(raw)
    refunded = F.sum("total_amount").alias("refunded")
    customers = materialize(
        rfm.customer_segments(cleaning.clean_transactions(raw, bounds))
        .join(
            refund_lines(raw, bounds).groupBy("customer_id").agg(refunded),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "r_score",
            "f_score",
            "monetary AS gross_monetary",
            "segment AS gross_segment",
            "coalesce(refunded, 0) AS refunded",
            "monetary - coalesce(refunded, 0) AS monetary",
        )
    )
    return rfm.assign_segments(rfm.with_monetary_score(customers)).selectExpr(
        "customer_id",
        "double(gross_monetary) AS monetary",
        "gross_segment AS segment",
        "double(refunded) AS refunded",
        "double(monetary) AS net_monetary",
        "m_score AS net_m_score",
        "segment AS net_segment",
    )
