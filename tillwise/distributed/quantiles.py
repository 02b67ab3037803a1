"""Exact percentiles and cut points without a global sort or collecting all values.

Spark's ``percentile`` merges every distinct value in one task. This module instead builds a
distributed histogram with a bounded number of buckets, then refines only the buckets that contain
a target position. Duplicate values are aggregated before the shuffle, so ties add no cost.

Values are compared as doubles. Null and NaN are ignored, and a column with no values returns
``None`` for every quantile.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import materialize

# Initial buckets are 0.4% wide (590 per power of ten), regardless of row count. Each later pass
# splits a bucket into 256 parts, so seven passes exhaust the precision of a double.
_NUM_BUCKETS = 256
_LOG_LOWER_BOUND = -750
_LOG_BUCKET_EXPR = f"IF(value = 0, 0, floor(sign(value) * (ln(abs(value)) - ({_LOG_LOWER_BOUND})) * {_NUM_BUCKETS}))"

# Maximum number of distinct values for which each value gets its own bucket.
_FEW_VALUES = 50_000

_IS_NUMBER = "value IS NOT NULL AND NOT isnan(value)"


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


class _SearchRange(NamedTuple):
    """A value range from ``low`` to ``high``, with the target's zero-based ``position`` in it."""

    low: float
    high: float
    position: int


def exact_percentiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return percentiles per column, linearly interpolated at zero-based index ``(n - 1) * p``."""
    percentiles = _find_order_statistics(
        _unpivot(df, columns), _percentile_positions(probabilities)
    )
    return {
        name: percentiles.get(name, [None] * len(probabilities)) for name in columns
    }


def percentiles_from_counts(
    counts: DataFrame, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute ``exact_percentiles`` from a materialized frequency table of (value, count) rows.

    Pre-aggregating suits a large table with many repeated values, as it is scanned only once.
    """
    get_positions = _percentile_positions(probabilities)
    values_df = counts.toDF("value", "weight").filter(_IS_NUMBER)
    buckets = sorted(
        _Bucket(value, value, size) for value, size in values_df.take(_FEW_VALUES + 1)
    )
    if not buckets:
        return [None] * len(probabilities)
    histograms = {"all": buckets} if len(buckets) <= _FEW_VALUES else None
    return _find_order_statistics(
        values_df.withColumn("series", F.lit("all")), get_positions, histograms
    )["all"]


def cut_points(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float | None]]:
    """Return each column's values at zero-based index ``i * (n - 1) // num_bins``, 0 < i < num_bins."""
    values_df = _unpivot(df, columns)
    cuts = _find_order_statistics(
        values_df, lambda n: [i * (n - 1) // num_bins for i in range(1, num_bins)]
    )
    return {name: cuts.get(name, [None] * (num_bins - 1)) for name in columns}


def cut_points_by_group(
    df: DataFrame, group: str, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Return one row per non-null group, with its ``cut_points`` in ``<column>_cuts`` arrays.

    Scales to any number of groups. Each window partition holds a group's bucket counts or one
    bucket's distinct values, never the group's raw rows.
    """
    values_df = _unpivot(df, columns, [group])
    series_window = Window.partitionBy(group, "series")
    size = F.col("size")
    target_buckets_df = materialize(
        values_df.groupBy(group, "series", F.expr(_LOG_BUCKET_EXPR).alias("bucket"))
        .agg(F.count("*").alias("size"))
        .withColumn("before", F.sum(size).over(series_window.orderBy("bucket")) - size)
        .withColumn("n", F.sum(size).over(series_window))
        .selectExpr("*", f"explode(sequence(1, {num_bins - 1})) AS part")
        .withColumn("place", F.expr(f"part * (n - 1) DIV {num_bins} - before"))
        .filter("place >= 0 AND place < size")
        .select(group, "series", "bucket", "part", "place")
    )
    bucket_window = Window.partitionBy(group, "series", "part").orderBy("value")
    bucketed_df = values_df.withColumn("bucket", F.expr(_LOG_BUCKET_EXPR))
    agg_exprs = [
        f"sort_array(collect_list(value) FILTER (WHERE series = '{name}')) AS {name}_cuts"
        for name in columns
    ]
    return (
        join_dimension(bucketed_df, target_buckets_df, group, "series", "bucket")
        .groupBy(group, "series", "part", "place", "value")
        .agg(F.count("*").alias("size"))
        .withColumn("before", F.sum(size).over(bucket_window) - size)
        .filter("place >= before AND place < before + size")
        .groupBy(group)
        .agg(*map(F.expr, agg_exprs))
    )


def _unpivot(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per value, with ``weight`` 1 and the source column name in ``series``."""
    cast_exprs = [f"double({name}) AS {name}" for name in columns]
    return (
        df.selectExpr(*group_cols, "1 AS weight", *cast_exprs)
        .unpivot([*group_cols, "weight"], list(columns), "series", "value")
        .filter(_IS_NUMBER)
    )


def _percentile_positions(
    probabilities: Sequence[float],
) -> Callable[[int], list[float]]:
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"probabilities must lie between 0 and 1: {probabilities}")
    return lambda n: [(n - 1) * probability for probability in probabilities]


def _find_order_statistics(
    values_df: DataFrame,
    get_positions: Callable[[int], list[float]],
    histograms: dict[str, list[_Bucket]] | None = None,
) -> dict[str, list[float]]:
    """Return the values at ``get_positions(n)`` per series of size n, interpolating if needed."""
    histograms = histograms or _build_histograms(values_df, "series", _LOG_BUCKET_EXPR)
    positions = {
        name: get_positions(sum(bucket.size for bucket in buckets))
        for name, buckets in histograms.items()
    }
    searches = {
        (name, index): _locate_bucket(histograms[name], index)
        for name, targets in positions.items()
        for position in targets
        for index in (math.floor(position), math.ceil(position))
    }
    while unresolved := {
        key: search for key, search in searches.items() if search.low < search.high
    }:
        searches.update(_narrow_search_ranges(values_df, unresolved))

    def interpolate(name: str, position: float) -> float:
        lower = searches[name, math.floor(position)].low
        upper = searches[name, math.ceil(position)].low
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(name, pos) for pos in targets]
        for name, targets in positions.items()
    }


def _narrow_search_ranges(
    values_df: DataFrame, searches: dict[tuple[str, int], _SearchRange]
) -> dict[tuple[str, int], _SearchRange]:
    """Split all ranges into equal-width buckets in one pass and narrow each to its target bucket."""
    ranges = sorted(
        {(name, search.low, search.high) for (name, _), search in searches.items()}
    )
    scope_expr, fraction_expr = "CASE", "CASE scope"
    for range_id, (name, low, high) in enumerate(ranges):
        scope_expr += f" WHEN series = '{name}' AND value BETWEEN {low!r}D AND {high!r}D THEN {range_id}"
        fraction_expr += f" WHEN {range_id} THEN (value - {low!r}D) / {high - low!r}D"
    in_range_df = values_df.selectExpr("*", f"{scope_expr} END AS scope").filter(
        "scope IS NOT NULL"
    )
    histograms = _build_histograms(
        in_range_df, "scope", f"floor({fraction_expr} END * {_NUM_BUCKETS})"
    )
    return {
        key: _locate_bucket(
            histograms[ranges.index((key[0], search.low, search.high))], search.position
        )
        for key, search in searches.items()
    }


def _build_histograms(
    values_df: DataFrame, scope: str, bucket_expr: str
) -> dict[object, list[_Bucket]]:
    """Return sorted non-empty buckets per ``scope``. ``bucket_expr`` must be non-decreasing in value."""
    agg_exprs = ("min(value)", "max(value)", "sum(weight)")
    counts = values_df.groupBy(scope, F.expr(f"{bucket_expr} AS bucket")).agg(
        *map(F.expr, agg_exprs)
    )
    histograms = defaultdict(list)
    for name, _, low, high, size in counts.collect():
        histograms[name].append(_Bucket(low, high, size))
    return {name: sorted(buckets) for name, buckets in histograms.items()}


def _locate_bucket(buckets: list[_Bucket], position: int) -> _SearchRange:
    """Return the bucket range containing ``position``, collapsed to one value at either end."""
    for low, high, size in buckets:
        if position < size:
            is_first = position == 0
            is_last = position == size - 1
            return _SearchRange(
                high if is_last else low, low if is_first else high, position
            )
        position -= size
    raise RuntimeError("the input changed between two passes over it")
