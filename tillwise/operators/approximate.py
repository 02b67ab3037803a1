"""Sketch-based versions of exact operators that trade a small, known error for less shuffling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.constants import constant
from tillwise.functions.money import money_as_double
from tillwise.functions.times import month_label, month_start
from tillwise.operators import cleaning, rfm, sales
from tillwise.operators.segments import customer_count, filter_segmented_customers

# The relative rank error of a percentile sketch is at most 1 / ACCURACY.
ACCURACY = 10_000

# 2^14 registers take 8 KB and count distinct values with a standard error of 0.8%.
HLL_PRECISION = 14


def approx_price_bounds(raw: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Estimate the lower and upper price bounds, with exact ranks to verify their accuracy."""
    probabilities = {
        "lower": cleaning.LOWER_PERCENTILE,
        "upper": cleaning.UPPER_PERCENTILE,
    }
    valid_lines = cleaning.valid_lines(raw)
    sketch = F.percentile_approx("unit_price", list(probabilities.values()), accuracy)
    prices = constant(valid_lines.agg(sketch.alias("prices")))
    bounds = [
        F.struct(
            F.lit(name).alias("bound"),
            F.lit(probability).alias("probability"),
            F.count("*").alias("valid_lines"),
            prices[index].alias("price"),
            F.count_if(F.col("unit_price") < prices[index]).alias("lines_below"),
            F.count_if(F.col("unit_price") <= prices[index]).alias("lines_at_or_below"),
        )
        for index, (name, probability) in enumerate(probabilities.items())
    ]
    return valid_lines.agg(F.array(*bounds).alias("bounds")).select(F.inline("bounds"))


def country_month_sketches(
    clean: DataFrame, precision: int = HLL_PRECISION
) -> DataFrame:
    """Aggregate exact revenue and mergeable customer and invoice HLL sketches by country and month.

    IDs are hashed first because HLL sketches ignore empty strings.
    """
    return (
        cleaning.drop_undated_lines(clean)
        .filter("country IS NOT NULL")
        .groupBy("country", month_start(F.col("invoice_date")).alias("year_month"))
        .agg(
            sales.revenue(),
            F.hll_sketch_agg(F.xxhash64("customer_id"), precision).alias(
                "customer_sketch"
            ),
            F.hll_sketch_agg(F.xxhash64("invoice_no"), precision).alias("order_sketch"),
        )
        .withColumn("year_month", month_label(F.col("year_month")))
    )


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches into a country-month cube of revenue and estimated customers and orders."""
    return (
        sketches.cube("country", "year_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias(
                "approx_orders"
            ),
        )
        .select(sales.country_month_level(), "*")
        .transform(money_as_double)
    )


def approx_customer_segments(metrics: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Score and segment customers using approximate quintiles, without shuffling customer rows.

    Frequency ties are broken by a fraction hashed from the customer ID, so equal frequencies can
    fall in different quintiles. The sketch is queried at the same ranks as exact scoring, so the
    scores also match on very small inputs.
    """
    sort_keys = {
        "recency": "double(recency)",
        "frequency": "frequency + pmod(xxhash64(customer_id), 4294967296) / 4294967296D",
        "monetary": "double(monetary)",
    }
    sketches = []
    for (name, key), count in zip(
        sort_keys.items(), metrics.agg(*map(F.count, sort_keys)).first()
    ):
        size = max(count, 1)
        ranks = [
            quintile * (size - 1) // rfm.QUINTILES
            for quintile in range(1, rfm.QUINTILES)
        ]
        probabilities = [(rank + 0.5) / size for rank in ranks]
        sketches.append(
            F.percentile_approx(F.expr(key), probabilities, accuracy).alias(name)
        )
    cut_points = metrics.agg(*sketches).first()
    scores = {
        rfm.SCORE_COLUMN_BY_METRIC[name]: rfm.score_from_cuts(
            name, key, cut_points[name] or [None]
        )
        for name, key in sort_keys.items()
    }
    scored = rfm.with_rfm_total_score(metrics.withColumns(scores))
    return rfm.assign_segments(scored).select(*rfm.SEGMENT_COLUMNS)


def approx_segment_quartiles(
    customers: DataFrame, accuracy: int = ACCURACY
) -> DataFrame:
    """Estimate each metric's quartiles per segment. Unlike means, they are robust to outliers."""
    return (
        filter_segmented_customers(customers)
        .selectExpr("segment", *[f"double({name}) AS {name}" for name in rfm.METRICS])
        .unpivot("segment", list(rfm.METRICS), "metric", "value")
        .groupBy("segment", "metric")
        .agg(
            customer_count(),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        .selectExpr(
            "segment",
            "metric",
            "customers",
            "q[0] AS p25",
            "q[1] AS p50",
            "q[2] AS p75",
        )
    )
