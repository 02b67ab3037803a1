"""Customer recency, frequency and monetary (RFM) metrics, quintile scores and six value segments.

Rank r among n customers is in quintile ``max(1, ceil(5 (r - 1) / (n - 1)))``. Ties in recency and
spend share the minimum rank, so those two scores are derived from four cut points each without a
sort. Frequency ties are broken by customer ID, because one-time buyers alone can span several
quintiles.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.constants import constant
from tillwise.distributed.joins import join_dimension
from tillwise.distributed.quantiles import cut_points, cut_points_by_group
from tillwise.distributed.ranking import with_global_row_number
from tillwise.distributed.workspace import materialize, run_concurrently
from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.times import days, timestamp_ntz_literal, whole_days_between

SCORE_COLUMN_BY_METRIC = {
    "recency": "r_score",
    "frequency": "f_score",
    "monetary": "m_score",
}
METRICS = tuple(SCORE_COLUMN_BY_METRIC)
SCORE_COLUMNS = tuple(SCORE_COLUMN_BY_METRIC.values())
SEGMENT_COLUMNS = ("customer_id", *METRICS, *SCORE_COLUMNS, "rfm_score", "segment")
QUINTILES = 5

_CUT_POINT_METRICS = ("recency", "monetary")
_FREQUENCY_ORDER = ("frequency", "customer_id")
_TOTAL_SCORE_EXPR = "r_score + f_score + m_score"

# Score thresholds for each value segment, evaluated in order. The first match applies.
SEGMENT_RULES = {
    "Champion": f"{_TOTAL_SCORE_EXPR} >= 12 AND r_score >= 4",
    "Loyal": f"{_TOTAL_SCORE_EXPR} >= 10 OR (r_score >= 4 AND f_score >= 3)",
    "Potential": f"{_TOTAL_SCORE_EXPR} >= 8 OR (r_score >= 3 AND f_score >= 2 AND m_score >= 2)",
    "At Risk": "r_score <= 2 AND f_score >= 2",
    "Lost": "r_score <= 2 AND f_score = 1",
    "New": "true",
}

# Comparison labels for customers missing from a segmentation and those without a dated purchase.
ABSENT = "Absent"
UNSCORED = "Unscored"


def snapshot_date(df: DataFrame, timestamp_col: str = "invoice_date") -> DataFrame:
    """Return one row with the default snapshot timestamp: 24 hours after the latest sale."""
    return df.agg((F.max(timestamp_col) + days(1)).alias("snapshot"))


def with_recency(
    totals: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Add ``snapshot`` and ``recency`` to a table with each customer's ``last_purchase``.

    The table is materialized first, because scoring and clustering read it several times.
    """
    totals = materialize(totals)
    if snapshot is None:
        snapshot_ts = constant(snapshot_date(totals, "last_purchase"))
    else:
        snapshot_ts = timestamp_ntz_literal(snapshot)
    recency = whole_days_between(F.col("last_purchase"), snapshot_ts)
    return totals.withColumns({"snapshot": snapshot_ts, "recency": recency})


def purchase_aggregates() -> list[Column]:
    """Return aggregate expressions for ``last_purchase``, ``frequency`` and ``monetary``."""
    return [
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    ]


def rfm_metrics(
    clean: DataFrame, snapshot: datetime | str | None = None, by: str | None = None
) -> DataFrame:
    """Compute whole days since last purchase, distinct invoices and exact spend per customer.

    ``snapshot`` does not filter the input, so later purchases give a negative recency. Recency is
    null for a customer without a dated line. With ``by``, a customer gets one row for each value
    of that column, all measured against the same snapshot. The lines are shuffled by customer and
    invoice, which avoids skew from high-volume customers.
    """
    keys = [by, "customer_id"] if by else ["customer_id"]
    totals = clean.groupBy(*keys).agg(*purchase_aggregates())
    return with_recency(totals, snapshot).select(
        *keys, "snapshot", "last_purchase", *METRICS
    )


def frequency_rank(metrics: DataFrame) -> DataFrame:
    """Add ``frequency_rank`` from 1 to n, breaking frequency ties by customer ID as a string."""
    return with_global_row_number(metrics, _FREQUENCY_ORDER, "frequency_rank")


def score_from_cuts(
    metric: str, value_expr: str, cuts: Sequence[float | str | None]
) -> Column:
    """Score a metric from 1 to 5 by how many cut points the SQL expression ``value_expr`` exceeds.

    A cut point is a number, a SQL expression, or ``None`` if the metric has no values.
    """
    bounds = [f"{cut!r}D" if isinstance(cut, float) else cut or "NULL" for cut in cuts]
    num_exceeded = " + ".join(
        f"int(double({value_expr}) > {bound})" for bound in bounds
    )
    return F.expr(
        f"{QUINTILES} - ({num_exceeded})"
        if metric == "recency"
        else f"1 + {num_exceeded}"
    )


def _score_from_rank(rank: str, size: str) -> Column:
    """Convert a rank to its quintile using integer ceiling division."""
    divisor = f"greatest({size} - 1, 1)"
    return F.expr(
        f"int(greatest(1, ({QUINTILES} * ({rank} - 1) + {divisor} - 1) DIV {divisor}))"
    )


def _scores_by_cuts(metrics: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    cuts = cut_points(metrics, names, QUINTILES)
    return {
        SCORE_COLUMN_BY_METRIC[name]: score_from_cuts(name, name, cuts[name])
        for name in names
    }


def with_recency_score(metrics: DataFrame) -> DataFrame:
    """Add ``r_score``: 5 for the most recent quintile, and null if recency is null."""
    return metrics.withColumns(_scores_by_cuts(metrics, ["recency"]))


def frequency_score(metrics: DataFrame) -> DataFrame:
    """Add ``f_score``: 5 for the highest frequency quintile."""
    ranked = with_global_row_number(metrics, _FREQUENCY_ORDER, "_rank", total="_size")
    scored = with_pushdown_barrier(
        ranked, {"f_score": _score_from_rank("_rank", "_size")}
    )
    return scored.drop("_rank", "_size")


def with_monetary_score(metrics: DataFrame) -> DataFrame:
    """Add ``m_score``: 5 for the highest spend quintile."""
    return metrics.withColumns(_scores_by_cuts(metrics, ["monetary"]))


def with_quintile_scores(metrics: DataFrame) -> DataFrame:
    """Add all three scores, computing the cut points concurrently with the frequency sort."""
    ranked, cut_point_scores = run_concurrently(
        metrics.sparkSession,
        partial(frequency_score, metrics),
        partial(_scores_by_cuts, metrics, _CUT_POINT_METRICS),
    )
    return with_pushdown_barrier(ranked, cut_point_scores).select(
        *metrics.columns, *SCORE_COLUMNS
    )


def with_quintile_scores_by_group(metrics: DataFrame, by: str) -> DataFrame:
    """Add all three scores, ranking separately within each non-null ``by`` group.

    A single global sort covers all groups, so a skewed group is spread across tasks by its size.
    """
    ranked = with_global_row_number(metrics, [by, *_FREQUENCY_ORDER], "_position")
    group_ranges = ranked.groupBy(by).agg(
        F.min("_position").alias("_first"), F.count("*").alias("_size")
    )
    cuts = cut_points_by_group(ranked, by, _CUT_POINT_METRICS, QUINTILES)
    scores = {"f_score": _score_from_rank("_position - _first + 1", "_size")}
    for name in _CUT_POINT_METRICS:
        group_cuts = [f"get({name}_cuts, {index})" for index in range(QUINTILES - 1)]
        scores[SCORE_COLUMN_BY_METRIC[name]] = score_from_cuts(name, name, group_cuts)
    with_cuts = join_dimension(ranked, materialize(group_ranges.join(cuts, by)), by)
    return with_pushdown_barrier(with_cuts, scores).select(
        *metrics.columns, *SCORE_COLUMNS
    )


def with_rfm_total_score(scored: DataFrame) -> DataFrame:
    """Add ``rfm_score``, the sum of the three scores, from 3 to 15."""
    return scored.withColumn("rfm_score", F.expr(_TOTAL_SCORE_EXPR))


def assign_segments(
    scored: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``segment``, which is null if any score is null. ``labels`` overrides segment names."""
    labels = labels or {}
    if unknown := set(labels) - set(SEGMENT_RULES):
        raise ValueError(f"unknown segments: {sorted(unknown)}")
    segment = F.when(F.expr(f"{_TOTAL_SCORE_EXPR} IS NULL"), None)
    for name, rule in SEGMENT_RULES.items():
        segment = segment.when(F.expr(rule), labels.get(name, name))
    return scored.withColumn("segment", segment)


def score_and_segment(
    metrics: DataFrame, by: str | None = None, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the three scores, their total and the segment, globally or within each ``by`` group."""
    scored = (
        with_quintile_scores_by_group(metrics, by)
        if by
        else with_quintile_scores(metrics)
    )
    return assign_segments(with_rfm_total_score(scored), labels)


def customer_segments(
    clean: DataFrame,
    snapshot: datetime | str | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the RFM metrics, scores and value segment for every customer with a purchase."""
    metrics = rfm_metrics(clean, snapshot).select("customer_id", *METRICS)
    return score_and_segment(metrics, labels=labels)


def country_metrics(clean: DataFrame) -> DataFrame:
    """Compute RFM metrics per customer and non-null country, using a single global snapshot."""
    metrics = rfm_metrics(clean, by="country").filter(F.col("country").isNotNull())
    return metrics.select("country", "customer_id", *METRICS)


def segments_within_country(clean: DataFrame) -> DataFrame:
    """Score and segment customers per country, so the home market does not dominate the ranks."""
    return score_and_segment(country_metrics(clean), by="country")
