"""Month-end RFM segment snapshots and month-over-month segment transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.constants import constant
from tillwise.distributed.workspace import materialize
from tillwise.functions.numeric import ratio
from tillwise.functions.times import month_label, month_start, whole_days_between
from tillwise.operators import rfm, sales
from tillwise.operators.cleaning import drop_undated_lines
from tillwise.operators.segments import customer_count


def _active_month_metrics(clean: DataFrame) -> DataFrame:
    """Return month-end RFM metrics and the next active month for each customer's active months.

    Invoices are pre-aggregated by month, so high-volume customers do not skew the window.
    """
    month = month_start(F.col("invoice_date")).alias("month")
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    return (
        drop_undated_lines(clean)
        .groupBy("customer_id", "invoice_no", month)
        .agg(F.max("invoice_date").alias("last_purchase"), sales.revenue())
        .withColumn("is_new_invoice", F.col("month") == first_month)
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.count_if("is_new_invoice").alias("invoices"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            "customer_id",
            "month",
            F.lead("month").over(customer_window).alias("next_month"),
            whole_days_between(F.col("last_purchase"), month_end).alias("recency"),
            F.sum("invoices").over(customer_window).alias("frequency"),
            F.sum("revenue").over(customer_window).alias("monetary"),
        )
    )


def month_end_metrics(clean: DataFrame) -> DataFrame:
    """Return month-end RFM metrics for every month with sales since a customer's first purchase.

    Running totals are computed over each customer's active months and then forward-filled into
    inactive months, so the input is scanned once regardless of the number of months.
    """
    active_months = materialize(_active_month_metrics(clean))
    month = F.col("month")
    month_struct = F.struct(
        month.alias("first_day"),
        F.last_day(month).alias("last_day"),
        month_label(month).alias("name"),
    )
    calendar = constant(
        active_months.select(month)
        .distinct()
        .agg(F.collect_list(month_struct).alias("all"))
    )

    def is_in_fill_range(period: Column) -> Column:
        return (period.first_day >= month) & ~(
            period.first_day >= F.col("next_month")
        ).eqNullSafe(True)

    return (
        active_months.withColumn("bought_by", F.last_day(month))
        .withColumn("ended", F.explode(F.filter(calendar, is_in_fill_range)))
        .selectExpr(
            "ended.name AS year_month",
            "customer_id",
            "recency + datediff(ended.last_day, bought_by) AS recency",
            "frequency",
            "monetary",
        )
    )


def segment_history(clean: DataFrame) -> DataFrame:
    """Return each customer's RFM scores and segment as of each month end."""
    return rfm.score_and_segment(month_end_metrics(clean), by="year_month")


def segment_migration(history: DataFrame) -> DataFrame:
    """Count customers per month-over-month segment transition, including unchanged segments."""
    customer_window = Window.partitionBy("customer_id").orderBy("year_month")
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("year_month", "from_segment")
    )
    return (
        history.withColumn(
            "from_segment", F.lag("segment", default=rfm.ABSENT).over(customer_window)
        )
        .groupBy("year_month", "from_segment", F.col("segment").alias("to_segment"))
        .agg(customer_count())
        .withColumn("share", ratio("customers", from_segment_total))
    )
