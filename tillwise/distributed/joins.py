"""Join helpers that broadcast based on measured size and otherwise salt hot keys to handle skew."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.constants import constant, literal_array
from tillwise.distributed.workspace import run_concurrently
from tillwise.session import SHUFFLE_PARTITIONS_KEY

BROADCAST_BYTES = 64 * 1024 * 1024

# Minimum fraction of rows for a hot key, so there are at most 1 / HOT_KEY_MIN_FRACTION hot keys.
HOT_KEY_MIN_FRACTION = 0.001

_MAX_TRACKED_KEYS = 20_000
_SALT_BUCKETS_PER_TASK = 2
_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def fits_in_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits in ``BROADCAST_BYTES``. Triggers a job, so materialize ``df`` first."""
    size_exprs = [f"{_FIELD_BYTES * len(df.columns)}L"] + [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name, data_type in df.dtypes
        if data_type.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    size_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if fits_in_broadcast(df) else df


def estimate_salt_buckets(fact_df: DataFrame, *keys: str) -> dict[int, int]:
    """Map each hot key's hash to a number of salt buckets proportional to its row count.

    Key frequencies are estimated in a single scan using a fixed-size sketch.
    """
    top_k_expr = F.expr(
        f"approx_top_k(key, {round(1 / HOT_KEY_MIN_FRACTION)}, {_MAX_TRACKED_KEYS})"
    )
    hashes_df = fact_df.select(F.xxhash64(*keys).alias("key"))
    key_counts, row_count = hashes_df.agg(top_k_expr, F.count("*")).first()
    total_buckets = _SALT_BUCKETS_PER_TASK * int(
        fact_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    threshold = row_count * max(HOT_KEY_MIN_FRACTION, 1 / total_buckets)
    return {
        key: math.ceil(total_buckets * count / row_count)
        for key, count in key_counts or ()
        if count > threshold
    }


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a fact table to a materialized dimension table with few rows per join key.

    A small dimension is broadcast to avoid shuffling the facts. A large one uses a shuffle join
    in which hot keys are salted, and only those keys' dimension rows are replicated across the
    salt buckets. Supports inner joins and all left join types.
    """
    if fits_in_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), list(keys), how)
    salt_buckets = estimate_salt_buckets(fact_df, *keys)
    if not salt_buckets:
        return fact_df.join(dim_df, list(keys), how)
    buckets_by_hash = F.map_from_arrays(
        literal_array(list(salt_buckets), "bigint"),
        literal_array(list(salt_buckets.values()), "int"),
    )
    num_buckets = F.coalesce(
        F.try_element_at(buckets_by_hash, F.xxhash64(*keys)), F.lit(1)
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return (
        fact_df.withColumn("_split", F.spark_partition_id() % num_buckets)
        .join(dim_df.withColumn("_split", exploded_salts), [*keys, "_split"], how)
        .drop("_split")
    )


def matching(lookup_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a stored table to ``lookup_df`` on their shared columns.

    A min/max filter on the first column is pushed down to the scan. ``lookup_df`` should be
    materialized. If it is small enough, it is broadcast to avoid shuffling the stored table.
    """
    range_col = lookup_df.columns[0]
    bounds, can_broadcast = run_concurrently(
        lookup_df.sparkSession,
        partial(
            constant,
            lookup_df.selectExpr(f"array(min({range_col}), max({range_col})) AS span"),
        ),
        partial(fits_in_broadcast, lookup_df),
    )

    def semi_join(stored_df: DataFrame) -> DataFrame:
        keys = lookup_df.select(
            [name for name in lookup_df.columns if name in stored_df.columns]
        )
        keys = F.broadcast(keys) if can_broadcast else keys.distinct()
        in_range_df = stored_df.filter(F.col(range_col).between(bounds[0], bounds[1]))
        return in_range_df.join(keys, keys.columns, "left_semi")

    return semi_join
