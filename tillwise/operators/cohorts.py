"""Cohort retention, repeat purchases and month-over-month revenue changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import money_as_double
from tillwise.functions.numeric import ratio, sum_or_zero
from tillwise.functions.times import month_label, month_start
from tillwise.operators import sales
from tillwise.operators.cleaning import drop_undated_lines
from tillwise.operators.segments import customer_count


def _monthly_spend(clean: DataFrame) -> DataFrame:
    month = month_start(F.col("invoice_date")).alias("month")
    spend = F.sum("total_amount").alias("total_amount")
    return drop_undated_lines(clean).groupBy("customer_id", month).agg(spend)


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Compute active customers, revenue and retention by acquisition cohort and month offset."""
    offset = F.expr("12 * (year(month) - year(cohort)) + month(month) - month(cohort)")
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        _monthly_spend(clean)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy(
            month_label(F.col("cohort")).alias("cohort_month"),
            offset.alias("month_offset"),
        )
        .agg(customer_count(), sales.revenue())
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", ratio("customers", "cohort_size"))
        .transform(money_as_double)
    )


def repeat_purchase_curve(clean: DataFrame) -> DataFrame:
    """Estimate the cumulative repeat rate by days since first purchase, to help time reminders.

    Returns one row per observed number of ``days`` between first and second purchase dates.
    Customers with no repeat purchase are right-censored at the last sales date (Kaplan and Meier
    1958). They count towards the risk set, ``waiting``, only while observed, so recent customers do
    not bias the later rates downwards.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    # This yields at most two rows per calendar day, regardless of the number of customers.
    repurchase_counts = (
        drop_undated_lines(clean)
        .selectExpr("customer_id", "date(invoice_date) AS day")
        .distinct()
        .withColumn("purchase", F.row_number().over(customer_window))
        .groupBy("customer_id")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("min(day) FILTER (WHERE purchase = 2) AS second_day"),
            F.expr("max(day) AS last_day"),
        )
        .groupBy(
            F.expr("datediff(second_day, first_day) AS back_after"),
            F.expr("IF(second_day IS NULL, first_day, NULL) AS away_since"),
        )
        .agg(customer_count(), F.max("last_day").alias("last_day"))
    )
    observed_days = F.expr(
        "coalesce(back_after, datediff(max(last_day) OVER (), away_since))"
    )
    survival_prob = F.product(1 - ratio("returned", "waiting")).over(
        Window.orderBy("days")
    )
    return (
        repurchase_counts.withColumn("days", observed_days)
        .groupBy("days")
        .agg(
            F.expr("sum(customers) AS leaving"),
            F.expr("sum(customers) FILTER (WHERE back_after IS NOT NULL) AS returned"),
        )
        .withColumn("waiting", F.sum("leaving").over(Window.orderBy(F.desc("days"))))
        .filter("returned > 0")
        .select(
            "days", "waiting", "returned", (1 - survival_prob).alias("returned_share")
        )
        .orderBy("days")
    )


def revenue_bridge(clean: DataFrame) -> DataFrame:
    """Break down the month-over-month change in revenue.

    ``previous_revenue`` and five signed components sum to ``revenue``: new customers, reactivated
    customers, expansion, contraction and lapsed customers.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    # Emit each month's total twice: as ``spend`` for that month and as ``before`` for the next.
    stacked_spend = F.expr(
        "stack(2, month, total_amount, NULL, add_months(month, 1), NULL, total_amount)"
    ).alias("month", "spend", "before")
    components = {
        "previous_revenue": "before",
        "new_revenue": "IF(is_first, spend, NULL)",
        "returned_revenue": "IF(NOT is_first AND before IS NULL, spend, NULL)",
        "expansion": "IF(spend > before, spend - before, NULL)",
        "contraction": "IF(spend < before, spend - before, NULL)",
        "lapsed_revenue": "IF(spend IS NULL, -before, NULL)",
        "revenue": "spend",
    }
    return (
        _monthly_spend(clean)
        .withColumn("first_month", F.first("month").over(customer_window))
        .select("customer_id", "first_month", stacked_spend)
        .groupBy("customer_id", "month", F.expr("month = first_month AS is_first"))
        .agg(F.sum("spend").alias("spend"), F.sum("before").alias("before"))
        .groupBy("month")
        .agg(
            *[
                sum_or_zero(F.expr(expr)).alias(name)
                for name, expr in components.items()
            ]
        )
        .withColumn(
            "is_future", F.col("month") == F.max("month").over(Window.partitionBy())
        )
        .filter("NOT is_future")
        .select(month_label(F.col("month")).alias("year_month"), *components)
        .transform(money_as_double)
        .orderBy("year_month")
    )
