"""Test near-duplicate clustering against brute force and connected components on known graphs."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm import brute_force
from tests.llm.corpora import documents, edited, make_edge_case_documents, generate_text
from tests.support import rows
from tillwise.distributed.constants import literal_table
from tillwise.llm import near_duplicates
from tillwise.llm.components import connected_components
from tillwise.llm.near_duplicates import MatchConfig


def make_corpus_with_duplicates() -> list[tuple]:
    """Build groups around the similarity threshold, an edit chain and term-frequency variants."""
    texts = [edited(generate_text(200, n % 3), n % 7, n) for n in range(60)]
    texts.append(generate_text(200, "chain"))
    for step in range(12):
        texts.append(edited(texts[-1], 3, step))
    texts += [
        generate_text(100, "w"),
        generate_text(100, "w").upper(),
        generate_text(100, "w") + f" {generate_text(8, 'w')}" * 40,
    ]
    texts += [generate_text(60, "hot")] * 50 + [
        generate_text(60, f"alone {n}") for n in range(20)
    ]
    doc_ids = random.Random(1).sample(range(1000), len(texts))
    return [*zip(doc_ids, texts), (None, texts[0]), *make_edge_case_documents()]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(block_texts=3)], ids=["whole", "split"]
)
def test_clusters_match_brute_force(spark, matching):
    records = make_corpus_with_duplicates()
    clusters_df = near_duplicates.cluster_near_duplicates(
        documents(spark, records), matching
    )
    assert Counter(rows(clusters_df)) == Counter(
        brute_force.near_duplicate_classes(records)
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    records = make_corpus_with_duplicates()
    docs_df = documents(spark, records)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    cluster_counts = Counter(
        row[1:] for row in brute_force.near_duplicate_classes(records)
    )
    expected = [
        cluster_id
        for (cluster_id, size), n in cluster_counts.items()
        for _ in range(n // size)
    ]
    actual = rows(deduplicated_df)
    assert Counter(row[0] for row in actual) == Counter(expected)
    assert deduplicated_df.columns == docs_df.columns and set(actual) <= set(
        rows(docs_df)
    )


def test_splits_hot_bucket_and_prunes_candidate_pairs(spark):
    config = MatchConfig(block_texts=50)
    members_df = spark.range(1000).selectExpr(
        "id AS node", "10 AS n_bytes", "7L AS bucket", "0L AS leader", "20L AS blocks"
    )
    leader_tile_sizes = Counter(
        row.tile for row in near_duplicates._build_leader_tiles(members_df).collect()
    )
    assert (
        sum(leader_tile_sizes.values()) == 1000 + 19
        and max(leader_tile_sizes.values()) < 100
    )

    linked, borderline, dissimilar, unmatched = (
        range(*bounds) for bounds in pairwise([0, 400, 700, 880, 1000])
    )
    edges_df = spark.range(1, len(linked)).selectExpr("id AS a", "0L AS b")
    private_fractions = [(node, 0.15) for node in borderline] + [
        (node, 0.25) for node in dissimilar
    ]
    private_fractions_df = literal_table(
        spark, private_fractions, "node long, private double"
    )
    tiles = {}
    for row in near_duplicates._build_remaining_tiles(
        members_df, edges_df, private_fractions_df, config
    ).collect():
        tiles.setdefault(row.tile, set()).add(row.node)

    def get_candidates(node):
        return set().union(*(tile for tile in tiles.values() if node in tile))

    assert max(map(len, tiles.values())) < 150
    assert all(
        get_candidates(node) == {*linked, *borderline, *unmatched} for node in unmatched
    )
    assert all(get_candidates(node) >= {*linked, *unmatched} for node in borderline)
    assert not any(
        tile <= {*borderline} or tile <= {*linked} for tile in tiles.values()
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, many_partitions
):
    path = random.Random(2).sample(range(60), 60)
    edges = [*pairwise(path), *((-1, leaf) for leaf in range(1000, 3000)), (7000, 7001)]
    edges_df = literal_table(spark, edges, "a long, b long")
    nodes_by_component = {}
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [[-1, *range(1000, 3000)], list(range(60)), [7000, 7001]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected
