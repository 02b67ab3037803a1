"""Backtests that compare point-in-time customer metrics with subsequent purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.constants import constant
from tillwise.distributed.workspace import materialize
from tillwise.functions.numeric import ratio
from tillwise.functions.times import days, whole_days_between
from tillwise.operators import rfm
from tillwise.operators.cleaning import drop_undated_lines
from tillwise.operators.segments import customer_count

HORIZON_DAYS = 90


def customer_outcomes(
    clean: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    periods_back: Sequence[int] = (1,),
) -> DataFrame:
    """Compute RFM metrics as of past cutoffs, with purchase outcomes over the following horizon.

    Each cutoff is ``periods_back`` horizons before the snapshot date. Metrics use only the lines
    before the cutoff; ``repurchased`` and ``later_spend`` use only those in the next horizon. A
    single aggregation covers all cutoffs and avoids joining metrics to outcomes.
    """
    lines = drop_undated_lines(clean)
    cutoff = constant(rfm.snapshot_date(lines)) - days(
        F.col("periods_back") * horizon_days
    )
    outcomes = (
        lines.withColumn("periods_back", F.explode(F.lit(list(periods_back))))
        .filter(F.col("invoice_date") < cutoff + days(horizon_days))
        .withColumn("known", F.col("invoice_date") < cutoff)
        .groupBy("periods_back", "customer_id")
        .agg(
            F.expr("max(IF(known, invoice_date, NULL)) AS last_purchase"),
            F.expr("count(DISTINCT IF(known, invoice_no, NULL)) AS frequency"),
            F.expr("sum(IF(known, total_amount, NULL)) AS monetary"),
            F.expr("bool_or(NOT known) AS repurchased"),
            F.expr("coalesce(sum(IF(known, NULL, total_amount)), 0) AS later_spend"),
        )
        .filter("last_purchase IS NOT NULL")
        .withColumn("recency", whole_days_between(F.col("last_purchase"), cutoff))
    )
    return materialize(
        outcomes.select(
            "periods_back", "customer_id", *rfm.METRICS, "repurchased", "later_spend"
        )
    )


def backtest_segments(clean: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Segment customers as of one horizon ago and measure each segment's subsequent purchases."""
    return (
        rfm.score_and_segment(customer_outcomes(clean, horizon_days))
        .groupBy("segment")
        .agg(
            customer_count(),
            F.count_if("repurchased").alias("repeat_customers"),
            F.sum("later_spend").cast("double").alias("later_revenue"),
        )
        .withColumns(
            {
                "repeat_rate": ratio("repeat_customers", "customers"),
                "revenue_per_customer": ratio("later_revenue", "customers"),
            }
        )
    )
