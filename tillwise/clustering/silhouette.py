"""Silhouette scores (Rousseeuw 1987) for measuring the separation between customer groups.

A customer's score is ``(b - a) / max(a, b)``, where a is the mean intra-cluster distance and b is
the mean nearest-cluster distance. Distances are Euclidean. MLlib's evaluator uses squared Euclidean
distances, which give much higher scores than the usual 0.3 guideline assumes.

Each task sums distances to a bounded set of points, so pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.clustering import kernels
from tillwise.clustering.features import FEATURES
from tillwise.clustering.kmeans import SEED
from tillwise.distributed.workspace import materialize
from tillwise.session import SHUFFLE_PARTITIONS_KEY

SAMPLE_SIZE = 1000

# The error in a group's mean score exceeds ERROR_TOLERANCE with probability <= FAILURE_PROBABILITY,
# even if every score is -1 or 1. MAX_SCORED_POINTS caps the sample across all groups at 32 MB.
ERROR_TOLERANCE = 0.03
FAILURE_PROBABILITY = 0.01
MAX_SCORED_POINTS = 1_000_000

_SILHOUETTE_EXPR = """
    CASE WHEN other_distance IS NOT NULL THEN coalesce(
        try_divide(other_distance - own_distance, greatest(own_distance, other_distance)), 0D)
    END"""


def sample_customers(
    points: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` customers (all if fewer), independent of partitioning."""
    sort_key = F.md5(F.concat(F.lit(f"{seed}:"), "customer_id"))
    return points.orderBy(sort_key, "customer_id").limit(size)


def with_silhouette_scores(
    sample_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add exact distances and scores to ``sample_customers`` output, per ``group_cols`` if set."""
    features = list(FEATURES)

    def add_mean_distances(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("customer_id")
        intra, inter = kernels.mean_distances(
            pdf[features].to_numpy(), pdf[label_col].to_numpy()
        )
        return pdf.assign(own_distance=intra, other_distance=inter)

    distances_df = sample_df.groupBy(*group_cols).applyInPandas(
        add_mean_distances, _with_distance_fields(sample_df.schema)
    )
    return distances_df.withColumn("silhouette", F.expr(_SILHOUETTE_EXPR))


def silhouette(
    df: DataFrame,
    label_col: str = "cluster",
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Score each customer in a random sample, using only distances within that sample."""
    sample_df = sample_customers(
        df.select("customer_id", label_col, *FEATURES), sample_size, seed
    )
    return with_silhouette_scores(sample_df, label_col).drop(*FEATURES)


def group_silhouette(
    df: DataFrame,
    label_col: str = "segment",
    tolerance: float = ERROR_TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Return each group's exact size and its mean score, estimated to within ``tolerance``.

    The sample size per group comes from Hoeffding's bound, which holds for any data size or
    distribution. Each sampled customer is scored exactly against all customers. ``label_col``
    must have low cardinality.
    """
    spark, features = df.sparkSession, list(FEATURES)
    sample_size = 2 * math.log(2 / FAILURE_PROBABILITY) / tolerance**2
    points = df.select(
        F.col(label_col).alias("group"), "customer_id", *features
    ).dropna()
    sizes_df = materialize(points.groupBy("group").agg(F.count("*").alias("customers")))
    if (
        sizes_df.agg(F.sum(F.least("customers", F.lit(sample_size)))).first()[0] or 0
    ) > MAX_SCORED_POINTS:
        raise ValueError(f"too many values of {label_col} for an error of {tolerance}")
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("customer_id", F.lit(seed)), 11) / 2.0**53
    )
    sample_df = materialize(
        points.join(F.broadcast(sizes_df), "group")
        .where(uniform_hash * F.col("customers") < sample_size)
        .withColumn("number", F.monotonically_increasing_id())
    )
    sample_bc = spark.sparkContext.broadcast(
        sample_df.select("number", *features).toArrow().to_pandas()
    )

    def sum_distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sources = sample_bc.value[features].to_numpy()
        sums = {}
        counts = {}
        for batch in batches:
            for group, pdf in batch.groupby("group", sort=False):
                targets = pdf[features].to_numpy()
                sums[group] = sums.get(group, 0) + kernels.distance_sums(
                    sources, targets
                )
                counts[group] = counts.get(group, 0) + len(pdf)
        for group in sums:
            yield sample_bc.value[["number"]].assign(
                to=group, distance=sums[group], targets=counts[group]
            )

    schema = f"number bigint, to {points.dtypes[0][1]}, distance double, targets bigint"
    return (
        points.repartition(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), "customer_id")
        .mapInPandas(sum_distances, schema)
        .groupBy("number", "to")
        .agg(F.sum("distance").alias("distance"), F.sum("targets").alias("targets"))
        .join(F.broadcast(sample_df.select("number", "group", "customers")), "number")
        .groupBy("number", "group", "customers")
        .agg(
            F.expr(
                "min(IF(to = group, try_divide(distance, targets - 1), NULL)) AS own_distance"
            ),
            F.expr("min(IF(to = group, NULL, distance / targets)) AS other_distance"),
        )
        .groupBy(F.col("group").alias(label_col), "customers")
        .agg(F.expr(f"avg({_SILHOUETTE_EXPR}) AS silhouette"))
    )


def _with_distance_fields(schema: StructType) -> StructType:
    return (
        StructType(list(schema))
        .add("own_distance", "double")
        .add("other_distance", "double")
    )
