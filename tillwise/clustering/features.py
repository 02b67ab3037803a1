"""Clustering features: log-transformed, standardized recency, frequency and monetary value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.constants import literal_array
from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import materialize
from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.operators.rfm import METRICS

LOG_FEATURES = tuple(f"log_{metric}" for metric in METRICS)
FEATURES = tuple(f"z_{metric}" for metric in METRICS)


def with_log_features(
    metrics_df: DataFrame, columns: Sequence[str] = METRICS
) -> DataFrame:
    """Add ``log_<column>`` as ``ln(1 + x)`` so that outliers do not dominate the scale."""
    return metrics_df.selectExpr(
        "*", *[f"log1p(double({name})) AS log_{name}" for name in columns]
    )


def valid_log_features(
    metrics_df: DataFrame, columns: Sequence[str] = METRICS
) -> DataFrame:
    """Apply ``with_log_features``, dropping rows with an undefined log (e.g. null recency)."""
    return with_log_features(
        metrics_df.filter(" AND ".join(f"{name} > -1" for name in columns)), columns
    )


def fit_scaling(
    log_features_df: DataFrame, columns: Sequence[str] = METRICS, *group_keys: str
) -> DataFrame:
    """Compute ``means`` and ``deviations`` arrays of the log features, overall or per group.

    Uses the population standard deviation. A constant feature gets its value as the mean and
    a deviation of 1, so that it standardizes to exactly zero.
    """
    means, stddevs = [], []
    for log_col in (f"log_{name}" for name in columns):
        has_variance = f"min({log_col}) < max({log_col})"
        means.append(
            F.expr(f"IF({has_variance}, avg({log_col}), coalesce(min({log_col}), 0D))")
        )
        stddevs.append(F.expr(f"IF({has_variance}, stddev_pop({log_col}), 1D)"))
    return log_features_df.groupBy(*group_keys).agg(
        F.array(*means).alias("means"), F.array(*stddevs).alias("deviations")
    )


def apply_scaling(
    log_features_df: DataFrame,
    means: Column | Sequence[float],
    stddevs: Column | Sequence[float],
    columns: Sequence[str] = METRICS,
) -> DataFrame:
    """Add ``z_<column>`` z-scores using the ``fit_scaling`` arrays, as columns or literals."""
    means, stddevs = (
        stats if isinstance(stats, Column) else literal_array(stats, "double")
        for stats in (means, stddevs)
    )
    z_scores = {
        f"z_{name}": (F.col(f"log_{name}") - means[index]) / stddevs[index]
        for index, name in enumerate(columns)
    }
    return with_pushdown_barrier(log_features_df, z_scores)


def standardize_features(
    log_features_df: DataFrame, columns: Sequence[str] = METRICS, by: str | None = None
) -> DataFrame:
    """Add ``z_<column>`` with mean 0 and variance 1, over all rows or within each ``by`` group."""
    if by is None:
        return apply_scaling(
            log_features_df, *fit_scaling(log_features_df, columns).first(), columns
        )
    joined_df = join_dimension(
        log_features_df, materialize(fit_scaling(log_features_df, columns, by)), by
    )
    scaled_df = apply_scaling(joined_df, F.col("means"), F.col("deviations"), columns)
    return scaled_df.drop("means", "deviations")


def build_cluster_features(metrics_df: DataFrame, by: str | None = None) -> DataFrame:
    """Filter to customers with valid metrics and add their log and standardized features."""
    return standardize_features(valid_log_features(metrics_df), by=by)
