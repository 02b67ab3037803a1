"""Distribution statistics for customer recency, frequency and spend."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.quantiles import exact_percentiles
from tillwise.distributed.ranking import with_global_row_number
from tillwise.distributed.workspace import materialize
from tillwise.functions.money import money_as_double
from tillwise.functions.numeric import ratio, round_half_even
from tillwise.operators.rfm import METRICS
from tillwise.operators.sales import grand_total

SERIES = ("recency", "frequency", "log_monetary")


def _chart_series(metrics: DataFrame) -> DataFrame:
    return metrics.selectExpr(
        "double(recency) AS recency",
        "double(frequency) AS frequency",
        "log1p(double(monetary)) AS log_monetary",
    )


def describe_rfm(metrics: DataFrame, columns: Sequence[str] = METRICS) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles, rounded to two decimals."""
    quartiles = exact_percentiles(metrics, columns, [0.25, 0.5, 0.75])
    summaries = [
        F.struct(
            F.lit(name).alias("metric"),
            F.expr(f"count({name}) AS value_count"),
            F.expr(f"try_divide(double(sum({name})), count({name})) AS mean"),
            F.expr(f"stddev_samp({name}) AS std"),
            F.expr(f"double(min({name})) AS min_value"),
            *[
                F.lit(value).cast("double").alias(label)
                for label, value in zip(("p25", "p50", "p75"), quartiles[name])
            ],
            F.expr(f"double(max({name})) AS max_value"),
        )
        for name in columns
    ]
    stats = metrics.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
    return stats.withColumns(
        {name: round_half_even(name, 2) for name in stats.columns[2:]}
    )


def rfm_medians(metrics: DataFrame) -> DataFrame:
    """Compute the exact medians of recency, frequency and ``ln(1 + monetary)``."""
    series = _chart_series(metrics)
    rows = [
        F.struct(
            F.lit(name).alias("series"),
            F.count(name).alias("value_count"),
            F.lit(median).cast("double").alias("median"),
        )
        for name, (median,) in exact_percentiles(series, SERIES, [0.5]).items()
    ]
    return series.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def rfm_histograms(metrics: DataFrame, bins: int = 40) -> DataFrame:
    """Count customers in equal-width bins of recency, frequency and log spend, keeping empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant series is given
    a range of one. Floating-point division can put a value on an edge in the adjacent bin, so the
    bin index is corrected against the reported edges.
    """
    if bins < 1:
        raise ValueError(f"bins must be positive, got {bins}")
    values = (
        _chart_series(metrics).unpivot([], list(SERIES), "series", "value").dropna()
    )
    series_ranges = materialize(
        values.groupBy("series").agg(
            F.expr("min(value) - IF(min(value) = max(value), 0.5D, 0D) AS low"),
            F.expr("max(value) + IF(min(value) = max(value), 0.5D, 0D) AS high"),
        )
    )

    def edge_sql(bin_index: str) -> str:
        return f"IF({bin_index} = {bins}, high, low + ({bin_index}) * ((high - low) / {bins}))"

    estimated_bin = f"least(int((value - low) / (high - low) * {bins}), {bins - 1})"
    corrected_bin = f"guess - int(value < {edge_sql('guess')}) + int(value >= {edge_sql('guess + 1')})"
    binned_values = (
        values.join(F.broadcast(series_ranges), "series")
        .withColumn("guess", F.expr(estimated_bin))
        .selectExpr(
            "series",
            "low",
            "high",
            f"least({corrected_bin}, {bins - 1}) AS bin_no",
            "value",
        )
    )
    all_bins = series_ranges.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no"
    )
    return (
        binned_values.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(
            "series",
            "bin_no",
            F.expr(f"{edge_sql('bin_no')} AS lower_edge"),
            F.expr(f"{edge_sql('bin_no + 1')} AS upper_edge"),
        )
        .agg(F.count("value").alias("customers"))
    )


def rfm_correlation(
    customers: DataFrame, columns: Sequence[str] = (*METRICS, "rfm_score")
) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, excluding nulls pairwise.

    The result is null if either column is constant, where Spark's ``corr`` would fail. Constants
    are detected with min and max, since merging partial moments can give them nonzero variance.
    """
    exprs_by_pair = {}
    for a, b in combinations_with_replacement(columns, 2):
        denominator = f"sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))"
        corr = (
            "1D"
            if a == b
            else f"greatest(-1D, least(1D, regr_sxy({a}, {b}) / {denominator}))"
        )
        non_null_filter = f"FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
        has_variance = " AND ".join(
            f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
            for name in (a, b)
        )
        agg_exprs = f"count({a}, {b}) AS customers, IF({has_variance}, {corr}, NULL) AS correlation"
        exprs_by_pair[a, b] = exprs_by_pair[b, a] = agg_exprs
    rows = [
        f"struct('{a}' AS metric_a, '{b}' AS metric_b, {exprs_by_pair[a, b]})"
        for a in columns
        for b in columns
    ]
    return (
        customers.selectExpr(*[f"double({name}) AS {name}" for name in columns])
        .selectExpr(f"array({', '.join(rows)}) AS matrix")
        .select(F.inline("matrix"))
    )


def revenue_concentration(metrics: DataFrame) -> DataFrame:
    """Compute revenue and minimum spend for the top 1% to 100% of customers, rounding counts up."""
    ranked = with_global_row_number(
        metrics.select("customer_id", "monetary"),
        [F.desc("monetary"), "customer_id"],
        "position",
        total="population",
    )
    bands = ranked.groupBy(
        F.expr("int((position - 1) * 100 DIV population + 1) AS band")
    ).agg(
        F.max("position").alias("customers"),
        F.sum("monetary").alias("band_revenue"),
        F.min("monetary").alias("min_monetary"),
    )
    band_window = Window.orderBy("band")
    cumulative_revenue = F.sum("band_revenue").over(band_window)
    # With fewer than 100 customers some bands are empty, so forward-fill them.
    percents = F.sequence("band", F.lead("band", default=101).over(band_window) - 1)
    return (
        bands.withColumns(
            {
                "percents": percents,
                "revenue": cumulative_revenue,
                "revenue_share": ratio(cumulative_revenue, grand_total("band_revenue")),
            }
        )
        .withColumn("top_percent", F.explode("percents"))
        .select("top_percent", "customers", "revenue", "min_monetary", "revenue_share")
        .transform(money_as_double)
    )
