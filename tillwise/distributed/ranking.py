"""Exact row numbers and running sums that avoid the single partition of a global window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.constants import literal_array
from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import materialize

ROWS_PER_BLOCK = 100_000


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, total: str | None = None
) -> DataFrame:
    """Add a one-based row number as ``name`` and, optionally, the row count as ``total``.

    A row's number is its position within its range partition plus the sizes of all preceding
    partitions. ``order_by`` should end in a unique key, which makes the result deterministic and
    lets the sort split a skewed value across partitions. The sorted rows are checkpointed because
    sorting again would sample different range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets, row_count = [], 0
    for partition_id, first_row_id, partition_size in partition_stats:
        offsets += [row_count + 1 - first_row_id] * (partition_id + 1 - len(offsets))
        row_count += partition_size
    new_columns = {
        name: F.col("_row") + F.get(literal_array(offsets, "bigint"), "_range")
    }
    if total:
        new_columns[total] = F.lit(row_count).cast("bigint")
    return sorted_df.withColumns(new_columns).drop("_range", "_row")


def with_running_sum(
    ranked_df: DataFrame, row_number_col: str, value_col: str
) -> DataFrame:
    """Add the cumulative sum ``running_<value_col>`` and the grand total ``total_<value_col>``.

    ``ranked_df`` must come from ``with_global_row_number`` and have no nulls in ``value_col``.
    Rows are summed in consecutive blocks ordered by ``row_number_col``, so only the block totals
    are shuffled to a single partition.
    """
    bucketed_df = ranked_df.withColumn(
        "_block", F.expr(f"{row_number_col} DIV {ROWS_PER_BLOCK}")
    )
    block_offsets_df = materialize(
        bucketed_df.groupBy("_block")
        .agg(F.sum(value_col).alias("own"))
        .selectExpr(
            "_block",
            "sum(own) OVER (ORDER BY _block) - own AS _before",
            f"sum(own) OVER () AS total_{value_col}",
        )
    )
    block_running_sum = F.sum(value_col).over(
        Window.partitionBy("_block").orderBy(row_number_col)
    )
    return (
        join_dimension(bucketed_df, block_offsets_df, "_block")
        .withColumn(f"running_{value_col}", F.col("_before") + block_running_sum)
        .drop("_block", "_before")
    )
