"""Test benchmark overlap detection against brute-force tiling of all document-item pairs."""

from collections import Counter

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows
from tillwise.distributed.constants import literal_table
from tillwise.llm import decontamination

COMMON_PREFIX = "which of the following is most likely true"
BENCHMARK_ITEMS = [
    (n, f"{COMMON_PREFIX} {generate_text(32, f'item {n}')}") for n in range(4)
]


def benchmark(spark, records):
    return with_conflicting_columns(
        literal_table(spark, records, "item_id bigint, text string")
    )


def make_contaminated_texts() -> dict[int, str]:
    words = BENCHMARK_ITEMS[0][1].split()
    reordered_chunks = [" ".join(words[start : start + 14]) for start in (28, 0, 14)]
    return {
        1: f"{generate_text(50, 1)} {BENCHMARK_ITEMS[0][1]} {generate_text(50, 2)}",
        2: f" {generate_text(9, 3)} ".join(reordered_chunks),
        3: ",\n".join(words).upper(),
        4: edited(BENCHMARK_ITEMS[1][1], 2, 4),
        5: " ".join(words[20:]),
        6: " ".join(words[21:]),
        7: " ".join(words[25:] * 5),
        8: f"{COMMON_PREFIX} {generate_text(40, 5)}",
        9: f"{BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[2][1]}",
        10: " ".join(words[:20]),
    }


def test_overlaps_match_brute_force_tiling(spark):
    docs = documents(spark, make_contaminated_texts().items())
    overlaps = decontamination.find_overlaps(docs, benchmark(spark, BENCHMARK_ITEMS))
    expected = []
    for doc_id, text in make_contaminated_texts().items():
        for item_id, item in BENCHMARK_ITEMS:
            tiles = brute_force.greedy_tiles(item.split(), brute_force.words(text), 5)
            if (coverage := sum(tile[2] for tile in tiles) / 40) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    assert {overlap[0] for overlap in expected} == {1, 2, 3, 4, 5, 9, 10}
    assert expected == sorted(
        (row.key.doc_id, row.item_id, row.coverage, list(map(tuple, row.tiles)))
        for row in overlaps.collect()
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    null_id_text = generate_text(20, "item without an id")
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[2],
            (7, None),
            (8, ""),
            (9, "the of"),
            (None, null_id_text),
        ],
    )
    contaminated = [
        (9009, make_contaminated_texts()[9]),
        (None, make_contaminated_texts()[2]),
        (None, make_contaminated_texts()[2]),
    ]
    contaminated.append((5, f"{generate_text(40_000, 'long start')} {null_id_text}"))
    docs = documents(spark, make_edge_case_documents() + contaminated)
    overlaps = decontamination.find_overlaps(docs, items)
    assert Counter(rows(decontamination.flag_contaminated(docs, overlaps))) == Counter(
        [
            (doc_id, False, 0, None, None, None)
            for doc_id, _ in make_edge_case_documents()
        ]
        + [(9009, True, 2, 2, 1.0, 1), (5, True, 1, None, 1.0, 1)]
        + [(None, True, 1, 0, 1.0, 3)] * 2
    )
    clean_docs = decontamination.drop_contaminated(docs, overlaps)
    assert Counter(rows(clean_docs)) == Counter(
        rows(documents(spark, make_edge_case_documents()))
    )


def test_empty_benchmark_produces_no_overlaps(spark):
    docs = documents(spark, make_contaminated_texts().items())
    assert decontamination.find_overlaps(docs, benchmark(spark, [])).count() == 0
