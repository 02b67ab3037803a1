"""Parallel reader for Latin-1 CSV files of any size, with support for multiline fields.

A task that starts mid-file cannot tell whether it is inside a quoted field, so reading takes two
passes. The first computes each split's final quote state for both possible initial states, and
chaining these transitions gives each split's actual initial state. The second assembles lines into
records within each split. Only fragments of records that cross a split boundary are shuffled.
"""

import csv
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.distributed.constants import literal_table
from tillwise.distributed.workspace import spill
from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.functions.records import (
    closes_quotes,
    ends_inside_quotes,
    split_fields,
    unquote,
)
from tillwise.functions.text import null_if_missing
from tillwise.paths import require_input
from tillwise.schema import HEADER_TO_COLUMN, LINE_COLUMNS, SchemaError
from tillwise.session import temporary_settings

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_SPLIT_KEY_COLUMNS = ["file", "start", "length"]
_SPLIT_SCHEMA = "file string, start long, length long, place int, has_header boolean, inside boolean"


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both initial quote states."""
    line = F.col("line")
    stays_in_quotes = ~line.contains('"') | ends_inside_quotes(
        F.concat(F.lit('"'), line)
    )
    return (
        spark.read.text(require_input(spark, path), lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length AS length",
            "decode(binary(value), 'ISO-8859-1') AS line",
        )
        .withColumn("undecided", ~closes_quotes(line))
        .withColumn("from_outside", F.col("undecided") & ends_inside_quotes(line))
        .withColumn("from_inside", F.col("undecided") & stays_in_quotes)
        .drop("undecided")
    )


def _resolve_split_quote_states(lines_df: DataFrame) -> tuple[list[tuple], set[str]]:
    """Return one ``_SPLIT_SCHEMA`` row per split, and the distinct header lines.

    Each line sets, toggles or preserves the quote state. A split's transition therefore depends
    only on the last line that sets the state and the number of toggles after it.
    """
    transitions_df = (
        lines_df.withColumn("number", F.monotonically_increasing_id())
        .groupBy(_SPLIT_KEY_COLUMNS)
        .agg(
            F.expr(
                "min_by(line, number) FILTER (WHERE line NOT IN ('', '\\r')) AS first_line"
            ),
            F.expr(
                "max((number, from_inside)) FILTER (WHERE from_outside = from_inside) fixing"
            ),
            F.expr(
                "collect_list(number) FILTER (WHERE from_outside > from_inside) AS flips"
            ),
        )
        .selectExpr(
            *_SPLIT_KEY_COLUMNS,
            "first_line",
            "fixing.from_inside AS fixed",
            "size(filter(flips, flip -> flip > coalesce(fixing.number, -1))) % 2 = 1 AS flipped",
        )
    )
    splits, headers = [], set()
    for file, file_transitions in groupby(
        sorted(transitions_df.collect()), key=lambda row: row.file
    ):
        in_quotes, header = False, None
        for *split_key, first_line, fixed_state, toggled in file_transitions:
            splits.append((*split_key, len(splits), header is None, in_quotes))
            in_quotes = (in_quotes if fixed_state is None else fixed_state) != toggled
            header = header or first_line
        if in_quotes:
            raise SchemaError(
                f"unusable input: a quoted field in {file} is never closed"
            )
        headers.add(header)
    return splits, headers - {None}


def _build_record_fragments(lines_df: DataFrame, splits: list[tuple]) -> DataFrame:
    """Assemble each split's lines into record fragments.

    ``opens`` and ``closes`` flag whether a fragment starts and ends its record. The broadcast table
    has one row per split, so it scales like Spark's own task list.
    """

    def compute_quote_states(batch: pa.RecordBatch, initial_state: bool) -> np.ndarray:
        from_outside, from_inside = (
            np.append(initial_state, batch[name])
            for name in ("from_outside", "from_inside")
        )
        last_fixed_idx = np.maximum.accumulate(
            np.arange(len(from_inside)) * (from_outside == from_inside)
        )
        toggle_counts = np.cumsum(from_outside > from_inside)
        return from_inside[last_fixed_idx] ^ (
            (toggle_counts - toggle_counts[last_fixed_idx]) % 2 == 1
        )

    def assemble_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = next(batches)
        split_id, skip_header, initial_state = (
            buffer[key][0].as_py() for key in ("place", "has_header", "inside")
        )
        for next_batch in chain(batches, [buffer[:0]]):
            in_quotes = compute_quote_states(buffer, initial_state)
            offsets = np.union1d(np.flatnonzero(~in_quotes), [0, len(buffer)]).astype(
                np.int32
            )
            offsets = offsets[:-1] if len(next_batch) else offsets
            record_lines = pa.ListArray.from_arrays(
                offsets, buffer["line"].cast(pa.string())
            )
            records = pc.binary_join(record_lines, "\n")
            starts_record = ~in_quotes[offsets[:-1]]
            ends_record = ~in_quotes[offsets[1:]]
            is_blank = (
                starts_record
                & ends_record
                & np.array(pc.is_in(records, pa.array(["", "\r"])))
            )
            columns = [
                np.full(len(records), split_id),
                starts_record,
                ends_record,
                records,
            ]
            fragments = pa.record_batch(columns, ["place", "opens", "closes", "record"])
            yield fragments.take(np.flatnonzero(~is_blank)[int(skip_header) :])
            skip_header = skip_header and is_blank.all()
            initial_state = in_quotes[offsets[-1]]
            buffer = pa.concat_batches([buffer[offsets[-1] :], next_batch])

    def slice_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch["place"].null_count:
                raise OSError("the input changed while it was being read")
            boundaries = np.flatnonzero(
                np.diff(batch["place"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (
                batch[start:end] for start, end in zip(boundaries, boundaries[1:])
            )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, split_batches in groupby(
            slice_by_split(batches), key=lambda batch: batch["place"][0].as_py()
        ):
            yield from assemble_split(split_batches)

    return (
        lines_df.join(
            F.broadcast(literal_table(lines_df.sparkSession, splits, _SPLIT_SCHEMA)),
            _SPLIT_KEY_COLUMNS,
            "left",
        )
        .drop(*_SPLIT_KEY_COLUMNS)
        .mapInArrow(
            assemble_partition,
            "place bigint, opens boolean, closes boolean, record string",
        )
    )


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge partial records (at most two per split) and union them with the complete ones."""
    partial_df = fragments_df.filter("NOT (opens AND closes)")
    record_ids_df = partial_df.selectExpr(
        "place", "opens", "count_if(opens) OVER (ORDER BY place, opens) owner"
    )
    concat_expr = (
        "array_join(sort_array(collect_list((place, record))).record, '\\n') AS record"
    )
    merged_df = (
        partial_df.join(record_ids_df, ["place", "opens"])
        .groupBy("owner")
        .agg(F.expr(concat_expr))
    )
    return (
        fragments_df.filter("opens AND closes")
        .select("record")
        .union(merged_df.select("record"))
        .selectExpr(
            "IF(endswith(record, '\\r'), left(record, length(record) - 1), record) record"
        )
    )


def _parse_header_positions(headers: set[str]) -> tuple[dict[str, int], int]:
    """Validate the shared header and return the invoice line column indexes and the field count."""
    layouts = {
        tuple(HEADER_TO_COLUMN.get(name.strip(), name.strip()) for name in names)
        for names in csv.reader(header.replace("\r", "") for header in headers)
    }
    if len(layouts) > 1:
        raise SchemaError("unusable input: the files have different headers")
    names = next(iter(layouts), ())
    errors = [
        (
            f"{name} occurs {names.count(name)} times"
            if name in names
            else f"{name} is missing"
        )
        for name in LINE_COLUMNS
        if names.count(name) != 1
    ]
    if errors:
        raise SchemaError("unusable input: " + "; ".join(errors))
    return {name: names.index(name) for name in LINE_COLUMNS}, len(names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each data row as the raw ``record``, a ``too_long`` flag and eight string columns.

    Records end in LF or CRLF, empty lines are skipped, and short records are padded with nulls.
    Raises ``SchemaError`` if headers differ or lack a column, or if a file ends inside quotes.
    """
    lines_df = _read_lines_with_quote_state(spark, path)
    # Both passes must use identical file splits, even if executors are added or removed in between.
    min_partitions = spark.conf.get(
        _MIN_PARTITION_NUM_KEY, str(spark.sparkContext.defaultParallelism)
    )
    with temporary_settings(spark, {_MIN_PARTITION_NUM_KEY: min_partitions}):
        splits, headers = _resolve_split_quote_states(lines_df)
        positions, num_fields = _parse_header_positions(headers)
        fragments_df = spill(_build_record_fragments(lines_df, splits))
    fields_df = with_pushdown_barrier(
        _merge_record_fragments(fragments_df), {"fields": split_fields(F.col("record"))}
    )
    return (
        fields_df.withColumns(
            {name: unquote(F.get("fields", idx)) for name, idx in positions.items()}
        )
        .withColumns({name: null_if_missing(F.col(name)) for name in LINE_COLUMNS})
        .select(
            "record", (F.size("fields") > num_fields).alias("too_long"), *LINE_COLUMNS
        )
    )
