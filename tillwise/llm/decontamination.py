"""Detect documents that substantially overlap a benchmark item, even with reordered passages.

A seed is an n-gram of ``min_match`` words, and every tile (matched span) starts with one. The
corpus is scanned once, keeping only seeds that pass a Bloom filter built from the benchmark. These
are joined to the item seeds, and greedy string tiling runs on each candidate pair that could reach
the coverage threshold. No text is shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import spill
from tillwise.llm.arrays import list_array, mix64, slice_batches
from tillwise.llm.corpus import KEY_TYPE, document_key, sanitize_text, exclude_keys
from tillwise.llm.tiling import UnmarkedWords, find_greedy_tiles
from tillwise.llm.words import hash_ngrams, hash_words

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# Maximum Bloom filter size in 64-bit words (32 MB). Overfilling it only adds false positives.
_BLOOM_FILTER_WORDS = 1 << 22

_TILE_ARROW_TYPE = pa.struct(
    {"item_word": pa.int32(), "doc_word": pa.int32(), "length": pa.int32()}
)
_TILES_TYPE = "array<struct<item_word: int, doc_word: int, length: int>>"
_ITEM_TYPE = "struct<item_id: bigint, text_hash: bigint>"


def _extract_item_seeds(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        word_hashes, offsets = hash_words(batch["text"])
        seeds, seed_offsets = hash_ngrams(word_hashes, offsets, min_match)
        yield (
            batch.drop_columns("text")
            .append_column("words", list_array(word_hashes.view(np.int64), offsets))
            .append_column(
                "item_seeds", list_array(mix64(seeds).view(np.int64), seed_offsets)
            )
        )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of one 64-bit word."""
    num_blocks = min(1 << (4 * seeds.count()).bit_length(), _BLOOM_FILTER_WORDS)
    bitmask_expr = (
        "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(seed >> 6 & 63)))"
    )
    block_masks = (
        seeds.groupBy(F.expr(f"seed >> 12 & {num_blocks - 1}"))
        .agg(F.expr(bitmask_expr))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return blocks


def _extract_document_seeds(
    batches: Iterable[pa.RecordBatch], bloom: Broadcast, min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        seeds, offsets = hash_ngrams(*hash_words(batch["text"]), min_match)
        seeds = mix64(seeds).view(np.int64)
        blocks = bloom.value.take(seeds >> 12 & len(bloom.value) - 1)
        hit_indices = np.flatnonzero(
            blocks >> (seeds & 63) & blocks >> (seeds >> 6 & 63) & 1
        )
        hit_offsets = np.searchsorted(hit_indices, offsets)
        positions = hit_indices - np.repeat(offsets[:-1], np.diff(hit_offsets))
        yield (
            batch.drop_columns("text")
            .append_column("doc_seeds", list_array(seeds[hit_indices], hit_offsets))
            .append_column("places", list_array(positions, hit_offsets))
            .filter(np.diff(hit_offsets) > 0)
        )


def _select_probe_seeds(
    seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as they alone cannot reach ``min_coverage``.

    Every match must still contain a remaining seed. This prevents a boilerplate phrase shared by
    thousands of items from joining them all to every document that contains it.
    """
    seed_counts = spill(seeds.groupBy("seed").agg(F.count("*").alias("uses")))
    seeds_with_counts = join_dimension(seeds, seed_counts, "seed")
    frequency_window = Window.partitionBy("item").orderBy(F.desc("uses"))
    frequency_cutoffs = (
        seeds_with_counts.withColumn(
            "word", F.expr(f"explode(sequence(place, place + {min_match - 1}))")
        )
        .groupBy("item", "n_words", "word")
        .agg(F.max("uses").alias("uses"))
        .withColumn(
            "coverage", F.row_number().over(frequency_window) / F.col("n_words")
        )
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("item")
        .agg(F.max("uses").alias("most_uses"))
    )
    return (
        seeds_with_counts.join(frequency_cutoffs, "item")
        .filter("uses <= most_uses")
        .select("seed", "item")
        .distinct()
    )


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    """Run greedy string tiling on each candidate document-item pair.

    Tiles lie within shared seeds, so the document's words can be reconstructed from the item's.
    """
    input_cols = ["words", "item_seeds", "doc_seeds", "places"]
    for batch in batches:
        tilings = []
        for row in zip(*batch.select(input_cols).columns):
            words, item_seeds, doc_seeds, positions = (
                field.values.to_numpy() for field in row
            )
            is_shared = np.isin(doc_seeds, item_seeds)
            sort_order = np.argsort(item_seeds)
            item_positions = sort_order[
                np.searchsorted(item_seeds, doc_seeds[is_shared], sorter=sort_order)
            ]
            word_offsets = np.arange(min_match)
            words = words.view(np.uint64)
            positions, first_indices = np.unique(
                positions[is_shared, None] + word_offsets, return_index=True
            )
            doc_words = UnmarkedWords(
                words[(item_positions[:, None] + word_offsets).ravel()[first_indices]],
                positions,
            )
            tilings.append(
                find_greedy_tiles(
                    UnmarkedWords(words, np.arange(len(words))), doc_words, min_match
                )
            )
        yield batch.drop_columns(input_cols).append_column(
            "tiles", pa.array(tilings, pa.list_(_TILE_ARROW_TYPE))
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``key``, ``item_id``, ``coverage`` and ``tiles`` per overlapping document-item pair.

    A pair overlaps if tiles of at least ``min_match`` words cover at least ``min_coverage`` of the
    item's words. Matching ignores case and punctuation, and texts are never truncated. On either
    side, null text is treated as empty and text shorter than ``min_match`` words never matches.
    Rows are deduplicated, null ids are preserved, and other columns are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    item_key = F.struct(F.col("item_id").cast("bigint"), F.xxhash64("text")).cast(
        _ITEM_TYPE
    )
    items = spill(
        benchmark.select(item_key.alias("item"), sanitize_text())
        .distinct()
        .mapInArrow(
            partial(_extract_item_seeds, min_match=min_match),
            f"item {_ITEM_TYPE}, words array<bigint>, item_seeds array<bigint>",
        )
        .withColumn("n_words", F.size("words"))
    )
    seeds = items.selectExpr(
        "item", "n_words", "posexplode(item_seeds) AS (place, seed)"
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))
    hits = spill(
        docs.select(document_key(), sanitize_text())
        .mapInArrow(
            partial(_extract_document_seeds, bloom=bloom, min_match=min_match),
            f"key {KEY_TYPE}, doc_seeds array<bigint>, places array<bigint>",
        )
        .distinct()
    )
    probe_seeds = spill(_select_probe_seeds(seeds, min_match, min_coverage))
    hit_seeds = hits.selectExpr("key", "explode(array_distinct(doc_seeds)) AS seed")
    candidate_pairs = (
        join_dimension(hit_seeds, probe_seeds, "seed")
        .select("key", "item")
        .distinct()
        .join(hits, "key")
    )
    max_shared_seeds = F.size("item_seeds") - F.size(
        F.array_except("item_seeds", "doc_seeds")
    )
    return (
        join_dimension(candidate_pairs, items, "item")
        .filter(max_shared_seeds * min_match / F.col("n_words") >= min_coverage)
        .select(
            "key",
            "item.item_id",
            "n_words",
            "words",
            "item_seeds",
            "doc_seeds",
            "places",
        )
        .mapInArrow(
            partial(_tile_pairs, min_match=min_match),
            f"key {KEY_TYPE}, item_id bigint, n_words int, tiles {_TILES_TYPE}",
        )
        .withColumn(
            "coverage", F.expr("aggregate(tiles.length, 0, (a, b) -> a + b) / n_words")
        )
        .filter(F.col("coverage") >= min_coverage)
        .select("key", "item_id", "coverage", "tiles")
    )


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matched item count ``n_items`` per row.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, breaking
    ties by lowest id, and are null for clean documents. Duplicate rows get identical results,
    empty input yields empty output, and an empty benchmark flags no documents.
    """
    best_match_expr = "min_by(struct(item_id, coverage, size(tiles) AS n_tiles), (-coverage, item_id, tiles))"
    overlap_summary = spill(
        overlaps.groupBy("key").agg(
            F.count("*").alias("n_items"), F.expr(best_match_expr).alias("best")
        )
    )
    return join_dimension(
        docs.select(document_key()), overlap_summary, "key", how="left"
    ).selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop rows that overlap a benchmark item, preserving all columns regardless of name."""
    return exclude_keys(docs, spill(overlaps.select("key").distinct()))
