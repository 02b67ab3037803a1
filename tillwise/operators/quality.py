"""Data quality reports: raw data profiling, cleaning audits and checks on the cleaned data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import materialize, spill
from tillwise.functions.money import money_as_double, split_line_total
from tillwise.functions.numeric import percent, ratio, sum_or_zero
from tillwise.functions.times import month_label, month_start
from tillwise.operators import cleaning
from tillwise.operators.cleaning import PriceBounds
from tillwise.schema import LINE_COLUMNS

KEPT = "kept"

# Distinct counts on three columns expand each row into four, so limit the input rows per task.
VARIANTS_PER_TASK = 250_000


def cleaning_outcome(bounds: PriceBounds) -> Column:
    """Return the first cleaning rule a raw line fails, or ``kept`` if it passes all of them."""
    return F.coalesce(cleaning.first_failed_rule(bounds), F.lit(KEPT))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and its null and non-null counts, treating NaN as null."""
    row_count = F.count("*")
    profiles = []
    for index, (name, data_type) in enumerate(df.dtypes):
        is_missing = df[index].isNull()
        if data_type in ("float", "double"):
            is_missing |= F.isnan(df[index])
        null_count = F.count_if(is_missing)
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(index + 1).alias("position"),
                F.lit(data_type).alias("data_type"),
                row_count.alias("row_count"),
                (row_count - null_count).alias("non_null_count"),
                null_count.alias("null_count"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def compute_bounds_and_audit(raw: DataFrame) -> tuple[PriceBounds, DataFrame]:
    """Compute the price bounds and the ``cleaning_audit`` report in a single scan.

    Lines that fail one of the first four rules are counted by rule, and the others by price.
    """
    price = F.col("unit_price")
    is_valid = F.col("rule").isNull()
    counts = materialize(
        raw.withColumn("rule", cleaning.first_failed_rule(PriceBounds()))
        .groupBy("rule", F.when(is_valid, price).alias("unit_price"))
        .count()
    )
    bounds = PriceBounds.from_counts(counts.filter(is_valid))
    failed_rule = F.coalesce("rule", F.when(~bounds.admit(price), cleaning.RULES[-1]))
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(rule).alias("rule"),
            sum_or_zero(F.when(failed_rule == rule, F.col("count"))).alias("removed"),
        )
        for step, rule in enumerate(cleaning.RULES, start=1)
    ]
    return bounds, counts.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count the lines removed by each of the five cleaning rules, by first failed rule."""
    _, audit = compute_bounds_and_audit(raw)
    return audit


def total_revenue() -> Column:
    """Sum the revenue of a group of clean lines, returning zero if there are none."""
    return sum_or_zero("total_amount").cast("double").alias("total_revenue")


def date_range() -> Column:
    """Format a group's invoice date range as a string, or null if all dates are null."""
    day = F.col("invoice_date").cast("date")
    return F.concat(F.min(day), F.lit(" ~ "), F.max(day)).alias("date_range")


def cleaning_summary(raw: DataFrame, bounds: PriceBounds | None = None) -> DataFrame:
    """Summarize before/after row counts and remaining customers, products, revenue and dates."""
    clean_stats = cleaning.clean_transactions(raw, bounds).agg(
        F.count("*").alias("clean_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("stock_code").alias("unique_products"),
        total_revenue(),
        date_range(),
    )
    removed_count = F.col("original_count") - F.col("clean_count")
    return clean_stats.withColumn(
        "original_count", raw.agg(F.count("*")).scalar()
    ).select(
        "original_count",
        "clean_count",
        removed_count.alias("removed_count"),
        F.concat(percent(removed_count, "original_count"), F.lit("%")).alias(
            "removal_rate"
        ),
        "unique_customers",
        "unique_products",
        "total_revenue",
        "date_range",
    )


def rejected_lines(raw: DataFrame, bounds: PriceBounds | None = None) -> DataFrame:
    """Return the lines rejected by cleaning, with their raw values and first failed ``rule``.

    NaN prices are converted to null for compatibility with downstream stores.
    """
    return (
        raw.withColumn(
            "rule", cleaning.first_failed_rule(bounds or cleaning.price_bounds(raw))
        )
        .filter(F.col("rule").isNotNull())
        .withColumn("unit_price", F.when(~F.isnan("unit_price"), F.col("unit_price")))
    )


def price_trim_bounds(raw: DataFrame) -> DataFrame:
    """Return one row with the cleaning price bounds and the count of valid lines outside each."""
    counts = cleaning.count_lines_by_price(cleaning.valid_lines(raw))
    lower, upper = (
        F.lit(bound).cast("double") for bound in PriceBounds.from_counts(counts)
    )
    price = F.col("unit_price")
    line_count = F.col("count")
    return counts.agg(
        sum_or_zero(line_count).alias("valid_lines"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        sum_or_zero(F.when(price < lower, line_count)).alias("lines_below"),
        sum_or_zero(F.when(price > upper, line_count)).alias("lines_above"),
    )


def cleaning_audit_by_month(
    raw: DataFrame, bounds: PriceBounds | None = None
) -> DataFrame:
    """Return the line count, monthly share and signed amount per month and cleaning outcome.

    Price bounds are global, not per month. Undated lines are grouped under a null month.
    """
    exact_amount, overflow_amount = split_line_total(
        F.col("quantity"), F.col("unit_price")
    )
    amount = sum_or_zero(exact_amount).cast("double") + sum_or_zero(overflow_amount)
    counts = (
        cleaning.parse_invoice_dates(raw)
        .groupBy(
            month_start(F.col("invoice_date")).alias("month"),
            cleaning_outcome(bounds or cleaning.price_bounds(raw)).alias("outcome"),
        )
        .agg(F.count("*").alias("line_count"), amount.alias("amount"))
    )
    return counts.select(
        month_label(F.col("month")).alias("year_month"),
        "outcome",
        "line_count",
        ratio(
            "line_count", F.sum("line_count").over(Window.partitionBy("month"))
        ).alias("share"),
        "amount",
    )


def duplicate_line_impact(clean: DataFrame) -> DataFrame:
    """Report the count, revenue and affected customers of exact duplicate lines per month."""
    occurrences = F.col("copies")
    duplicates = occurrences - 1
    distinct_lines = clean.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))
    return (
        cleaning.line_amount(distinct_lines)
        .groupBy(month_start(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(occurrences * F.col("total_amount")).alias("revenue"),
            F.sum(duplicates).alias("extra_lines"),
            sum_or_zero(
                F.when(duplicates > 0, duplicates * F.col("total_amount"))
            ).alias("extra_revenue"),
            F.count_distinct(F.when(duplicates > 0, F.col("customer_id"))).alias(
                "customers_affected"
            ),
        )
        .withColumn("year_month", month_label(F.col("year_month")))
        .transform(money_as_double)
    )


def inconsistent_invoices(clean: DataFrame) -> DataFrame:
    """Find invoices that span multiple customers, countries or days, causing double counting.

    Distinct counts are computed only for invoices with multiple combinations of those columns.
    """
    day = F.col("invoice_date").cast("date").alias("day")
    variants = spill(
        clean.groupBy("invoice_no", "customer_id", "country", day).agg(
            F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue")
        )
    ).withColumn("number_hash", F.xxhash64("invoice_no"))
    # Hash collisions can add false positives, which the final filter removes.
    candidates = materialize(
        variants.groupBy("number_hash").count().filter("count > 1")
    )
    num_partitions = (
        1 + (candidates.agg(F.sum("count")).first()[0] or 0) // VARIANTS_PER_TASK
    )
    return (
        join_dimension(
            variants, candidates.drop("count"), "number_hash", how="left_semi"
        )
        .repartition(num_partitions, "invoice_no", "customer_id", "day")
        .groupBy("invoice_no")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("day").alias("days"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .filter(F.greatest("customers", "countries", "days") > 1)
    )
