"""Refund extraction and matching. Cleaning drops cancellations but keeps the original sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import materialize
from tillwise.operators import cleaning
from tillwise.operators.cleaning import PriceBounds

_PURCHASE_KEYS = ("customer_id", "stock_code")


def refund_lines(raw: DataFrame, bounds: PriceBounds) -> DataFrame:
    """Return known customers' cancellations within ``bounds``, with absolute units and amounts."""
    return (
        raw.transform(cleaning.drop_missing_customers)
        .filter(F.col("invoice_no").startswith(cleaning.CANCELLATION_PREFIX))
        .filter(F.col("unit_price").between(*bounds) & F.col("quantity").isNotNull())
        .transform(cleaning.normalize_ids)
        .transform(cleaning.parse_invoice_dates)
        .transform(cleaning.line_amount)
        .withColumns({name: F.abs(name) for name in ("quantity", "total_amount")})
    )


def match_refunds(raw: DataFrame) -> DataFrame:
    """Return the last sale date and unmatched units per customer, stock code and refund date.

    ``unmatched_units`` are returns in excess of the customer's unreturned purchases to date, which
    suggests a booking error or refund abuse. Matching uses running totals of daily sales and
    refunds to avoid joining each refund to every earlier sale.
    """
    bounds = cleaning.price_bounds(raw)
    day = F.col("invoice_date").cast("date").alias("day")
    refunds = materialize(
        refund_lines(raw, bounds)
        .filter("invoice_date IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0")
        .groupBy(*_PURCHASE_KEYS, day)
        .agg(
            F.sum("quantity").alias("returned"), F.sum("total_amount").alias("refunded")
        )
    )
    refund_keys = materialize(refunds.select(*_PURCHASE_KEYS).distinct())
    sales = cleaning.drop_undated_lines(cleaning.clean_transactions(raw, bounds))
    daily_totals = (
        join_dimension(sales, refund_keys, *_PURCHASE_KEYS)
        .select(*_PURCHASE_KEYS, day, F.col("quantity").alias("sold"))
        .unionByName(refunds, allowMissingColumns=True)
        .groupBy(*_PURCHASE_KEYS, "day")
        .agg(*[F.sum(name).alias(name) for name in ("sold", "returned", "refunded")])
        .fillna(0, ["sold", "returned"])
    )
    window = Window.partitionBy(*_PURCHASE_KEYS).orderBy("day")
    # Cumulative unmatched units are the running maximum of cumulative returns minus sales.
    unmatched_units = F.col("unmatched_so_far") - F.lag(
        "unmatched_so_far", default=0
    ).over(window)
    return (
        daily_totals.withColumn(
            "last_sale", F.max(F.when(F.col("sold") > 0, F.col("day"))).over(window)
        )
        .withColumn("excess", F.sum(F.col("returned") - F.col("sold")).over(window))
        .withColumn(
            "unmatched_so_far", F.greatest(F.max("excess").over(window), F.lit(0))
        )
        .withColumn("unmatched_units", unmatched_units)
        .filter("returned > 0")
        .selectExpr(
            *_PURCHASE_KEYS,
            "day AS refund_date",
            "returned AS returned_units",
            "double(refunded) AS refunded",
            "last_sale AS last_sale_date",
            "datediff(day, last_sale) AS days_since_sale",
            "unmatched_units",
        )
    )
