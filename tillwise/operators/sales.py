"""Sales reports over clean lines.

Distinct counts are exact. Spark shuffles on the grouping key *and* the counted value, so a skewed
month or country is still spread across all tasks. Window functions run only on aggregated report
rows or one customer's active days, never on individual lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import money_as_double
from tillwise.functions.numeric import percent, ratio, round_half_even
from tillwise.functions.times import month_label, month_start, weekday_name
from tillwise.operators.cleaning import drop_undated_lines


def revenue() -> Column:
    """Sum the exact revenue of a group of lines."""
    return F.sum("total_amount").alias("revenue")


def units() -> Column:
    """Sum the units sold in a group of lines."""
    return F.sum("quantity").alias("units")


def orders() -> Column:
    """Count the distinct invoice numbers in a group of lines."""
    return F.count_distinct("invoice_no").alias("orders")


def customers() -> Column:
    """Count the distinct customers in a group of lines."""
    return F.count_distinct("customer_id").alias("customers")


def revenue_per_customer() -> Column:
    """Divide a report row's revenue by its customer count, rounded to two decimals."""
    return round_half_even(ratio("revenue", "customers"), 2).alias(
        "revenue_per_customer"
    )


def grand_total(column_name: str) -> Column:
    """Sum a column over all rows of an aggregated report."""
    return F.sum(column_name).over(Window.partitionBy())


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Aggregate clean lines by invoice, customer, country and timestamp.

    The result can replace line-level input in any report that does not use products or units, so
    a job with several such reports scans the lines once.
    """
    return clean.groupBy("invoice_no", "customer_id", "country", "invoice_date").agg(
        F.count("*").alias("line_count"), F.sum("total_amount").alias("total_amount")
    )


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Return revenue, orders, active customers and revenue per customer per month with sales."""
    return (
        drop_undated_lines(clean)
        .groupBy(month_start(F.col("invoice_date")).alias("year_month"))
        .agg(revenue(), orders(), customers())
        .select("*", revenue_per_customer())
        .withColumn("year_month", month_label(F.col("year_month")))
        .transform(money_as_double)
        .orderBy("year_month")
    )


def peak_months(monthly: DataFrame) -> DataFrame:
    """Flag every month of ``monthly_sales`` that is tied for the most active customers."""
    is_peak = F.col("customers") == F.max("customers").over(Window.partitionBy())
    return monthly.select(
        "year_month", "revenue", "customers", is_peak.alias("is_peak")
    ).orderBy("year_month")


def country_stats(clean: DataFrame) -> DataFrame:
    """Return revenue, customers, orders and revenue share per country, highest revenue first.

    Country names are not normalized. Null countries are excluded from both the rows and the total.
    """
    share = percent("revenue", grand_total("revenue"), 2).alias("revenue_pct")
    return (
        clean.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(revenue(), customers(), orders())
        .select("*", revenue_per_customer(), share)
        .orderBy(F.desc("revenue"), "country")
        .transform(money_as_double)
    )


def top_countries(clean: DataFrame, n: int = 8) -> DataFrame:
    """Return the top ``n`` countries by revenue, each with its share of their combined revenue."""
    sort_keys = [F.desc("revenue"), "country"]
    return (
        clean.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(revenue(), customers())
        .orderBy(*sort_keys)
        .limit(n)
        .select(
            "country",
            F.row_number().over(Window.orderBy(*sort_keys)).alias("position"),
            "revenue",
            "customers",
            percent("revenue", grand_total("revenue")).alias("share_pct"),
        )
        .transform(money_as_double)
    )


def weekday_hour_sales(clean: DataFrame) -> DataFrame:
    """Aggregate sales by day of week and hour of day."""
    return (
        drop_undated_lines(clean)
        .groupBy(F.weekday("invoice_date").alias("day_of_week"), "hour")
        .agg(revenue(), units(), orders(), customers())
        .withColumn("day_of_week", weekday_name(F.col("day_of_week")))
        .withColumn("revenue_share", ratio("revenue", grand_total("revenue")))
        .transform(money_as_double)
    )


def country_month_level() -> Column:
    """Label the grouping level in a ``country``/``year_month`` cube with non-null input keys."""
    by_country = F.col("country").isNotNull()
    by_month = F.col("year_month").isNotNull()
    return (
        F.when(by_country & by_month, "country_month")
        .when(by_country, "country")
        .when(by_month, "month")
        .otherwise("total")
        .alias("level")
    )


def country_month_sales(clean: DataFrame) -> DataFrame:
    """Aggregate sales by country and month, with both subtotals and a grand total.

    The cube expands each input row into twelve, so lines are pre-aggregated by invoice.
    """
    month = month_start(F.col("invoice_date")).alias("month")
    return (
        drop_undated_lines(clean)
        .filter(F.col("country").isNotNull())
        .groupBy("country", month, "invoice_no", "customer_id")
        .agg(F.sum("total_amount").alias("total_amount"))
        .withColumn("year_month", month_label(F.col("month")))
        .cube("country", "year_month")
        .agg(revenue(), orders(), customers())
        .select(country_month_level(), "*")
        .transform(money_as_double)
    )


def rolling_active_customers(clean: DataFrame, window_days: int = 30) -> DataFrame:
    """Return customers and revenue for each day with sales and over the trailing ``window_days``.

    Each purchase day starts an activity interval that ends at the customer's next purchase or when
    the window expires, whichever is first. A customer's intervals never overlap, so a running sum
    of starts minus ends gives the exact distinct count without exploding lines into every window.
    """
    day = F.col("day")
    next_purchase = F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    intervals = (
        drop_undated_lines(clean)
        .groupBy(
            "customer_id", F.unix_date(F.col("invoice_date").cast("date")).alias("day")
        )
        .agg(revenue())
        .withColumn("ends", F.least(next_purchase, day + window_days))
    )
    is_start = F.col("edge") == 0
    daily_totals = (
        intervals.select(
            "revenue", F.posexplode(F.array(day, "ends")).alias("edge", "day")
        )
        .groupBy(day)
        .agg(
            F.count_if(is_start).alias("customers"),
            F.count_if(~is_start).alias("ended"),
            F.sum(F.when(is_start, F.col("revenue"))).alias("revenue"),
        )
    )
    date_window = Window.orderBy(day)
    active_customers = F.sum(F.col("customers") - F.col("ended")).over(date_window)
    rolling_revenue = F.sum("revenue").over(
        date_window.rangeBetween(1 - window_days, 0)
    )
    return (
        daily_totals.select(
            F.date_from_unix_date(day).alias("sale_date"),
            "customers",
            "revenue",
            active_customers.alias(f"customers_{window_days}d"),
            rolling_revenue.alias(f"revenue_{window_days}d"),
        )
        .filter(F.col("customers") > 0)
        .transform(money_as_double)
    )
