"""Exact substring deduplication: remove every long byte string that is repeated in a corpus.

A suffix array over the whole corpus would not fit in memory, and most suffixes need no sorting.
Windows are therefore bucketed by an anchor, a q-gram shared by identical windows. Single-entry
buckets cannot contain a repeat. The rest are shuffled with their bytes to tasks that sort their
suffixes by bucket-pointer refinement. Hashes only group candidates; matching compares exact bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import spill
from tillwise.llm.arrays import SLICE_BYTES, flat_bytes, slice_batches
from tillwise.llm.corpus import KEY_TYPE, document_key
from tillwise.llm.suffixes import (
    split_by_anchor,
    merge_consecutive_windows,
    bucket_windows,
)
from tillwise.session import temporary_settings

MIN_BYTES = 400
BLOCK_BYTES = 1 << 20

_GROUPS_PER_BLOCK = 8
_SEGMENT_SCHEMA = (
    f"key {KEY_TYPE}, start bigint, end bigint, anchor bigint, recurs boolean"
)

# By default an Arrow batch holds up to 10,000 texts. Its copies in the JVM's buffers and in the
# Python worker are all off-heap, where Spark can neither track nor spill them.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}


def _anchor_bytes(length: int, level: int) -> int:
    """Return the anchor size, which grows from a quarter to a full window to split hot buckets."""
    return length - length * 3 // 4 // 18**level


def _slice_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
    )


def _build_segment_batch(
    keys: pa.Array,
    base_offsets: np.ndarray | int,
    texts: pa.Array,
    length: int,
    level: int,
) -> pa.RecordBatch:
    """Segment texts that start at ``base_offsets`` in their documents. Level 0 omits ``data``."""
    data, offsets = flat_bytes(texts)
    segments = split_by_anchor(data, offsets, length, _anchor_bytes(length, level))
    shifts = (base_offsets - offsets[:-1])[segments.texts]
    columns = {
        "key": keys.take(segments.texts),
        "start": segments.starts + shifts,
        "end": segments.ends + shifts,
        "anchor": segments.anchors,
        "recurs": segments.recurs,
    }
    if level:
        columns["data"] = _slice_byte_ranges(data, segments.starts, segments.ends)
    return pa.record_batch(columns)


def _segment_documents(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        yield _build_segment_batch(batch["key"], 0, batch["data"], length, level=0)


def _extract_segment_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        data, offsets = flat_bytes(batch["data"])
        row_indices = batch["segments"].value_parent_indices().to_numpy()
        segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
        starts, ends = (
            offsets[row_indices] + segments[name].to_numpy()
            for name in ("start", "end")
        )
        keyed_segments = segments.append_column("key", batch["key"].take(row_indices))
        yield keyed_segments.append_column(
            "data", _slice_byte_ranges(data, starts, ends)
        )


def _find_repeats_in_group(group: pa.Table, length: int, level: int) -> pa.Table:
    """Return the repeated ranges in a group of segments, as rows with null ``data``.

    If the group is one of several blocks in its bucket, its windows may also repeat in another
    block. Each distinct window is then emitted once for the next level, in rows with ``data``.
    """
    keys = group["key"].combine_chunks()
    data, offsets = flat_bytes(group["data"].combine_chunks())
    shifts = group["start"].to_numpy() - offsets[:-1]
    window_starts, buckets = bucket_windows(data, offsets, length)

    starts, ends = merge_consecutive_windows(
        window_starts[np.bincount(buckets)[buckets] > 1], length
    )
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    repeats = pa.table(
        {
            "key": keys.take(row_indices),
            "start": starts + shifts[row_indices],
            "end": ends + shifts[row_indices],
        }
    )

    is_split_bucket = group["blocks"][0].as_py() > 1
    distinct_indices = (
        np.sort(np.unique(buckets, return_index=True)[1]) if is_split_bucket else []
    )
    starts, ends = merge_consecutive_windows(window_starts[distinct_indices], length)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    texts = _slice_byte_ranges(data, starts, ends)
    next_segments = _build_segment_batch(
        keys.take(row_indices), starts + shifts[row_indices], texts, length, level + 1
    )
    return pa.concat_tables(
        [pa.table(next_segments), repeats], promote_options="default"
    )


def _find_repeats_by_group(segments: DataFrame, length: int, level: int) -> DataFrame:
    groups = segments.groupBy("group")
    schema = f"{_SEGMENT_SCHEMA}, data binary"
    return spill(
        groups.applyInArrow(
            lambda group: _find_repeats_in_group(group, length, level), schema
        )
    )


def _assign_candidate_groups(
    segments: DataFrame, block_bytes: int, level: int
) -> DataFrame:
    """Keep segments that may contain a repeat, adding their bucket's ``blocks`` and a ``group``.

    Small buckets are packed into shared groups. Hot buckets are salted into one group per block.
    """
    buckets = spill(
        segments.groupBy("anchor")
        .agg(
            F.expr("sum(end - start) AS size"),
            F.expr("sum(1 + int(recurs)) AS entries"),
        )
        .filter("entries > 1")
        .drop("entries")
    )
    num_groups = (
        1
        + (buckets.agg(F.sum("size")).first()[0] or 0)
        * _GROUPS_PER_BLOCK
        // block_bytes
    )
    salted_key_expr = f"xxhash64(anchor, pmod(xxhash64(key, start, {level}), blocks))"
    return (
        join_dimension(segments, buckets, "anchor")
        .withColumn("blocks", F.ceil(F.col("size") / block_bytes))
        .withColumn(
            "group",
            F.expr(
                f"IF(blocks > 1, {salted_key_expr}, pmod(xxhash64(anchor), {num_groups}))"
            ),
        )
        .drop("anchor", "recurs", "size")
    )


def _deduplicate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one text per candidate key. Deduplication sorts and shuffles only duplicate rows."""
    unique_texts = join_dimension(
        texts, candidates.filter("copies <= 1").select("key"), "key", how="left_semi"
    )
    duplicate_keys = candidates.filter("copies > 1").select("key")
    if duplicate_keys.isEmpty():
        return unique_texts
    return unique_texts.union(
        join_dimension(texts, duplicate_keys, "key", how="left_semi").dropDuplicates(
            ["key"]
        )
    )


def _find_repeated_ranges(texts: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return ranges (``key``, ``start``, ``end``) that together cover all repeated windows."""
    anchor_segments = spill(
        texts.mapInArrow(partial(_segment_documents, length=length), _SEGMENT_SCHEMA)
    )
    candidates = spill(
        _assign_candidate_groups(anchor_segments, block_bytes, level=0)
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "end", "blocks", "group")).alias(
                "segments"
            ),
            F.count_if(F.col("start") == 0).alias("copies"),
            F.max("end").alias("end"),
        )
    )
    # Duplicate rows share a key, so extract segments from only one. Their whole text is a repeat.
    ranges = [candidates.filter("copies > 1").selectExpr("key", "0L AS start", "end")]
    extracted_schema = f"start bigint, end bigint, blocks bigint, group bigint, key {KEY_TYPE}, data binary"
    segments = (
        _deduplicate_texts(texts, candidates)
        .join(candidates.select("key", "segments"), "key")
        .mapInArrow(_extract_segment_bytes, extracted_schema)
    )
    level = 0
    while True:
        result = _find_repeats_by_group(segments, length, level)
        ranges.append(result.filter("anchor IS NULL").select("key", "start", "end"))
        next_segments = result.filter("anchor IS NOT NULL")
        level = level + 1
        if next_segments.isEmpty():
            return reduce(DataFrame.union, ranges)
        segments = _assign_candidate_groups(next_segments, block_bytes, level)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted array of spans per key."""
    key_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens").over(key_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data).cast("bigint"))

    def extract_gaps(text: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(text, start + 1, end - start).cast("string"),
        )

    # Pass the text as a lambda argument to avoid copying it out of the row for every gap.
    return F.array_join(F.transform(F.array(data), extract_gaps)[0], "").cast("binary")


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it falls in a window of ``min_bytes`` UTF-8 bytes that also occurs
    elsewhere, including in the same text. All occurrences are removed. Spans are maximal and
    ``end`` is exclusive. ``kept`` is binary, since a span can start inside a multi-byte character.
    Each task sorts about ``block_bytes`` at a time; this setting does not affect the result.

    Null text is treated as empty, and long texts are never truncated. Duplicate rows count as
    repeats of each other; rows that share only an id are separate documents, and null ids are
    preserved. Empty input gives empty output. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    if not 2 <= min_bytes <= block_bytes // 4:
        raise ValueError(
            "min_bytes must be at least 2 and at most a quarter of block_bytes"
        )
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")
    texts = docs.select(document_key(), data)
    with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        repeated_spans = spill(
            _merge_ranges(_find_repeated_ranges(texts, min_bytes, block_bytes))
        )
    data, spans = F.col("data"), F.col("spans")
    return join_dimension(texts, repeated_spans, "key", how="left").select(
        "key.doc_id",
        F.length(data).cast("bigint").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        F.when(spans.isNull(), data)
        .otherwise(_remove_spans(data, spans))
        .alias("kept"),
    )
