"""Cluster exact and near duplicates using ProbMinHash LSH and exact verification.

Exact duplicates are first collapsed into one node. Nodes with a matching band share a bucket, which
is verified within tasks in bounded-size tiles that emit a spanning forest instead of all pairs.
Oversized buckets skip pairs that are already connected or provably below the threshold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import spill
from tillwise.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
)
from tillwise.llm.components import connected_components
from tillwise.llm.corpus import (
    KEY_TYPE,
    document_key,
    row_struct,
    sanitize_text,
    exclude_keys,
)
from tillwise.llm.probminhash import (
    compute_signatures,
    compute_probability_jaccard,
    compute_similarity_upper_bounds,
    build_weighted_shingles,
)

_EPSILON = 1e-9

# Bit flags for a bucket member's kind. Members that share a flag do not need to be compared.
_FOLLOWER, _WEAK, _KINDS = 1, 2, 4


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection.

    The default bands find a pair at the threshold with probability 0.9993, and miss 1 in 80 million
    pairs at similarity 0.9. A block holds about ``block_texts`` texts or ``block_bytes`` bytes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_registers: int = 6
    block_texts: int = 256
    block_bytes: int = 2 << 20


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    num_registers = matching.bands * matching.band_registers
    for batch in slice_batches(batches, "text"):
        bags = build_weighted_shingles(batch["text"], matching.shingle_words)
        has_shingles = np.diff(bags.offsets) > 0
        signatures = compute_signatures(bags, num_registers)[has_shingles]
        register_hashes = mix64(signatures + np.arange(num_registers, dtype=np.uint64))
        band_hashes = (
            register_hashes.reshape(-1, matching.band_registers)
            .sum(axis=1)
            .view(np.int64)
        )
        buckets = list_array(
            band_hashes, lengths_to_offsets(has_shingles * matching.bands)
        )
        yield batch.drop_columns("text").append_column("buckets", buckets)


def _find_spanning_edges(tile: pa.Table, matching: MatchConfig) -> pa.Table:
    """Return the edges (``a``, ``b``) of a spanning forest over the tile's verified matches.

    Nodes not flagged as ``stray`` are already connected and start as a single component.
    """
    tile = tile.sort_by("node")
    bags = build_weighted_shingles(
        tile["text"].combine_chunks(), matching.shingle_words
    )
    min_similarity = matching.threshold - _EPSILON
    is_candidate = np.triu(compute_similarity_upper_bounds(bags) >= min_similarity, 1)
    indices = np.arange(tile.num_rows)
    is_unmatched = tile["stray"].to_numpy()
    roots = np.where(is_unmatched, indices, is_unmatched.argmin())
    was_root = roots == indices
    for a in np.flatnonzero(is_candidate.any(axis=1)):
        for b in np.flatnonzero(is_candidate[a] & (roots != roots[a])):
            if (
                roots[a] != roots[b]
                and compute_probability_jaccard(bags, a, b) >= min_similarity
            ):
                roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
    nodes = tile["node"].to_numpy()
    is_merged = was_root & (roots != indices)
    return pa.table({"a": nodes[is_merged], "b": nodes[roots[is_merged]]})


def _verify_candidates(
    tiles: DataFrame, node_texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    return spill(
        tiles.select("bucket", "tile", "node", "stray")
        .join(node_texts, "node")
        .groupBy("bucket", "tile")
        .applyInArrow(
            lambda tile: _find_spanning_edges(tile, matching), "a bigint, b bigint"
        )
        .distinct()
    )


def _block_count(matching: MatchConfig) -> Column:
    text_count = F.count("*")
    required_blocks = F.greatest(
        text_count / matching.block_texts, F.sum("n_bytes") / matching.block_bytes
    )
    return F.least(F.ceil(required_blocks), text_count).alias("blocks")


def _find_candidate_buckets(nodes: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the members of multi-node buckets, deduplicating buckets with identical members."""
    members = nodes.select("node", "n_bytes", F.explode("buckets").alias("band"))
    buckets = spill(
        members.groupBy("band")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("bucket"),
            F.min("node").alias("leader"),
            _block_count(matching),
        )
        .filter("size > 1")
        .drop("size")
    )
    return spill(join_dimension(members, buckets, "band").drop("band").distinct())


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, adding the bucket leader. Single-block buckets need no others."""
    tile_ids_expr = "IF(node = leader, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    return members.selectExpr(
        "bucket", "node", "true AS stray", f"explode({tile_ids_expr}) AS tile"
    )


def _compute_shingle_shares(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        bags = build_weighted_shingles(batch["text"], words)
        text_indices = offsets_to_parent_indices(bags.offsets)
        shares = bags.weights / np.bincount(text_indices, bags.weights)[text_indices]
        columns = [
            batch["node"].take(text_indices),
            bags.shingles.view(np.int64),
            shares,
        ]
        yield pa.record_batch(columns, ["node", "shingle", "share"])


def _compute_unique_shingle_shares(
    node_texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Compute the share of each text's weight that comes from shingles unique to that text."""
    compute_shares = partial(_compute_shingle_shares, words=matching.shingle_words)
    return (
        node_texts.mapInArrow(
            compute_shares, "node bigint, shingle bigint, share double"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("share").alias("own"),
        )
        .filter("texts = 1")
        .groupBy("node")
        .agg(F.sum("own").alias("private"))
    )


def _build_remaining_tiles(
    members: DataFrame,
    edges: DataFrame,
    unique_shares: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Build tiles for the pairs in oversized buckets that could still merge components.

    Pairs of followers are skipped, as the leader already connects them. Similarity is bounded by a
    text's non-unique weight share, which prunes texts that only share a passage. Pairs of weak
    texts, such as instances of one template, have too much unique weight combined to match.
    """
    min_similarity = matching.threshold - _EPSILON
    max_overlap = 1 - F.coalesce("private", F.lit(0.0))
    weak_flag = F.when(
        max_overlap < 2 * min_similarity / (1 + min_similarity), _WEAK
    ).otherwise(0)
    is_unmatched = F.expr("follows IS NULL AND node != leader")
    followers = edges.selectExpr("a AS node", "b AS leader", "true AS follows")
    members = spill(
        members.join(unique_shares, "node", "left")
        .filter(max_overlap >= min_similarity)
        .join(followers, ["node", "leader"], "left")
        .withColumn("kind", weak_flag + F.when(is_unmatched, 0).otherwise(_FOLLOWER))
        .select("bucket", "node", "n_bytes", "kind", is_unmatched.alias("stray"))
    )
    block_counts = spill(
        members.groupBy("bucket", "kind")
        .agg(_block_count(matching))
        .groupBy("bucket")
        .agg(F.expr("map_from_entries(collect_list((kind, blocks))) AS blocks"))
    )
    return (
        join_dimension(members, block_counts, "bucket")
        .selectExpr("*", "explode(blocks) AS (other, others)")
        .filter("kind & other = 0")
        .withColumn(
            "own", F.expr(f"{_KINDS} * pmod(xxhash64(node), blocks[kind]) + kind")
        )
        .withColumn(
            "met", F.expr(f"explode(sequence(other, {_KINDS} * others - 1, {_KINDS}))")
        )
        .withColumn("tile", F.struct(F.least("own", "met"), F.greatest("own", "met")))
    )


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return edges with the same connected components as all verified pairs that share a band."""
    members = _find_candidate_buckets(nodes, matching)
    candidate_nodes = spill(
        nodes.select("key", "node").join(members, "node", "left_semi")
    )
    candidate_docs = join_dimension(
        docs.select(document_key(), sanitize_text()), candidate_nodes, "key"
    )
    node_texts = spill(candidate_docs.select("node", "text").dropDuplicates(["node"]))
    edges = _verify_candidates(_build_leader_tiles(members), node_texts, matching)
    oversized_buckets = members.filter("blocks > 1")
    if oversized_buckets.isEmpty():
        return edges
    node_texts = spill(
        join_dimension(
            node_texts, oversized_buckets.select("node"), "node", how="left_semi"
        )
    )
    tiles = _build_remaining_tiles(
        oversized_buckets,
        edges,
        _compute_unique_shingle_shares(node_texts, matching),
        matching,
    )
    return edges.union(_verify_candidates(tiles, node_texts, matching))


def _classify(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each row's ``key`` with its cluster's ``representative`` key and ``class_size``."""
    hashed_docs = docs.select(document_key(), sanitize_text()).selectExpr(
        "*",
        "substr(unhex(sha2(text, 256)), 1, 16) AS digest",
        "octet_length(text) AS n_bytes",
    )
    sketch_schema = f"key {KEY_TYPE}, digest binary, n_bytes int, buckets array<bigint>"
    sketches = spill(
        hashed_docs.mapInArrow(
            partial(_compute_sketches, matching=matching), sketch_schema
        ).withColumn("node", F.monotonically_increasing_id())
    )
    min_key = F.expr("min_by(key, struct(key.doc_id IS NULL, key))")
    nodes = spill(
        sketches.groupBy("digest", "n_bytes").agg(
            F.min("node").alias("node"),
            min_key.alias("key"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    components = connected_components(_find_duplicate_edges(docs, nodes, matching))
    duplicate_nodes = (
        join_dimension(nodes, components, "node", how="left")
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = spill(
        duplicate_nodes.groupBy("component").agg(
            min_key.alias("representative"), F.sum("copies").alias("class_size")
        )
    )
    clusters_by_digest = join_dimension(duplicate_nodes, clusters, "component").select(
        "digest", "representative", "class_size"
    )
    return join_dimension(
        sketches, spill(clusters_by_digest), "digest", how="left"
    ).selectExpr(
        "key",
        "coalesce(representative, key) AS representative",
        "coalesce(class_size, 1) AS class_size",
    )


def cluster_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's lowest id) and ``class_size`` for each row.

    Texts share a cluster if they are identical or transitively connected by pairs at or above the
    threshold. Similarity ignores case and punctuation and uses all shingles regardless of text
    length. Null text is treated as empty, and a text too short for a shingle matches only exact
    duplicates. Identical rows are duplicates; rows that share only an id are separate documents.
    Null ids are preserved, but ``class_id`` is null only if the cluster has no other id. Empty
    input yields empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _classify(docs, matching).selectExpr(
        "key.doc_id", "representative.doc_id AS class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the lowest id and preserving all columns."""
    duplicates = spill(_classify(docs, matching).filter("class_size > 1").distinct())
    representative_keys = duplicates.filter("key = representative").select("key")
    representatives = join_dimension(
        docs.select(document_key(), row_struct()), representative_keys, "key"
    )
    return exclude_keys(docs, duplicates).union(
        representatives.dropDuplicates(["key"]).select("row.*")
    )
