"""Test template-based boilerplate line removal against hand-computed results."""

import random
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpora import documents, edited, make_edge_case_documents, generate_text
from tests.support import rows
from tillwise.llm.line_templates import TemplateTreeConfig, remove_boilerplate_lines

NAMES = "ana ben cleo dev eli fay".split()

# The names and bylines are synthetic test data.
MANY_NAMES = ["".join(letters) for letters in product("BDFGHKLMNP", "aeiou", "klmnrs")]
BYLINE = "Posted by {} {} in the general discussion forum of this site"


def make_bylines(template, count, names=MANY_NAMES):
    rng = random.Random(template)
    return [template.format(*rng.choices(names, k=2)) for _ in range(count)]


def run_line_removal(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return remove_boilerplate_lines(docs, **options)


def test_removes_only_lines_matching_recurring_templates(spark):
    records, expected = [], []
    for n, name in enumerate(NAMES):
        body = [f"It was {generate_text(5, n)}", "", f"{n} {n * 7}"] + [
            "Only four have this"
        ] * (n < 4)
        body += ["One text repeats this"] * 9 * (n == 0)
        footer = [
            f"Posted  by {name} in the forum\r",
            f"We wish you well {name}",
            "1 2 3",
        ]
        records.append((n, "\n".join([f"Page {n} of 12", *body, *footer])))
        expected.append((n, "\n".join(body), len(body) + 4, 4))
    result = remove_boilerplate_lines(documents(spark, records))
    assert sorted(rows(result.documents)) == expected
    assert sorted(rows(result.templates)) == [
        ("1 2 3", 6, 6),
        ("Page <*> of <*>", 6, 6),
        ("Posted by <*> in the forum", 6, 6),
        ("We wish you well <*>", 6, 6),
    ]


def test_handles_edge_cases_and_trailing_footer(spark):
    long_text = "\n".join(generate_text(9, f"line {n}") for n in range(3000))
    footer_records = [
        (None, "The end"),
        (None, "The end"),
        (9009, f"{long_text}\nThe end"),
    ]
    docs = documents(spark, make_edge_case_documents() + footer_records)
    result = remove_boilerplate_lines(
        docs, TemplateTreeConfig(min_documents=2)
    ).documents
    assert Counter(rows(result)) == Counter(
        [
            (n, text or "", len(text.split("\n")) if text else 0, 0)
            for n, text in make_edge_case_documents()
        ]
        + [(None, "", 1, 1), (None, "", 1, 1), (9009, long_text, 3001, 1)]
    )


@pytest.mark.parametrize("count", [100, 10_000])
def test_masks_fields_with_repeated_values_regardless_of_corpus_size(spark, count):
    result = run_line_removal(spark, make_bylines(BYLINE, count))
    assert result.documents.filter("text = ''").count() == count
    assert rows(result.templates) == [(BYLINE.format("<*>", "<*>"), count, count)]


def test_detects_rare_templates_sharing_values_with_frequent_template(spark):
    rare_template = "Posted by {} {} on a small board that few people read"
    guest_template = "Posted by {} {} as guest without signing up for anything"
    unique_lines = [f"Posted by {generate_text(10, n)}" for n in range(20)]
    guest_bylines = [
        guest_template.format(name, name) for name in NAMES
    ] + make_bylines(guest_template, 1)
    result = run_line_removal(
        spark,
        make_bylines(BYLINE, 6000)
        + make_bylines(rare_template, 6)
        + guest_bylines
        + unique_lines,
    )
    assert sorted(text for _, text, *_ in rows(result.documents) if text) == sorted(
        unique_lines
    )
    assert sorted(rows(result.templates)) == [
        (template.format("<*>", "<*>"), count, count)
        for template, count in [(guest_template, 7), (BYLINE, 6000), (rare_template, 6)]
    ]


def test_detects_templates_less_frequent_than_their_field_values(spark):
    templates = ["Posted by {} {} " + " ".join([name] * 8) for name in MANY_NAMES]
    texts = [
        line
        for template in templates
        for line in make_bylines(template, 6, MANY_NAMES[:100])
    ]
    assert sorted(rows(run_line_removal(spark, texts).templates)) == [
        (template.format("<*>", "<*>"), 6, 6) for template in templates
    ]


def test_removes_long_lines_shared_by_two_or_more_non_duplicate_documents(spark):
    footers = {count: f"{generate_text(8, count)} {{}}" for count in (2, 3, 4)}
    bodies = {
        (count, n): generate_text(6, (count, n))
        for count in footers
        for n in range(count)
    }
    long_footer_texts = [
        f"{body}\n{footers[count].format(n)}" for (count, n), body in bodies.items()
    ]
    short_footer_texts = [
        f"{generate_text(30, f'short {n}')}\n{generate_text(7, 'short')}"
        for n in range(4)
    ]
    first_line = generate_text(20, "first")
    second_line = generate_text(80, "second")
    near_duplicates = [f"{first_line}\n{edited(second_line, 3, n)}" for n in range(3)]
    unchanged_texts = (
        short_footer_texts + near_duplicates + [generate_text(40, "copied")] * 4
    )
    result = run_line_removal(spark, long_footer_texts + unchanged_texts)
    assert [text for _, text, *_ in sorted(rows(result.documents))] == [
        *bodies.values(),
        *unchanged_texts,
    ]
    assert set(rows(result.templates)) == {
        (footer.format("<*>"), count, count) for count, footer in footers.items()
    }


def make_multi_pass_bylines():
    templates = ["Posted by {} {} " + " ".join([name] * 8) for name in MANY_NAMES[:40]]
    texts = [
        line
        for template in templates
        for line in make_bylines(template, 6, MANY_NAMES[:12])
    ]
    return texts + make_bylines(BYLINE, 600, MANY_NAMES[:12])


def test_recounting_small_leaf_triggers_no_extra_jobs(spark):
    def count_jobs(job_group, texts):
        spark.sparkContext.setJobGroup(job_group, "remove template lines")
        try:
            assert {
                text for _, text, *_ in rows(run_line_removal(spark, texts).documents)
            } == {""}
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    # Adaptive execution can add or skip a few jobs, whereas one distributed recount adds dozens.
    assert (
        count_jobs("recounted", make_multi_pass_bylines())
        < count_jobs("once", make_bylines(BYLINE, 50)) + 10
    )


def test_oversized_leaf_matches_single_task_result(spark):
    texts = make_multi_pass_bylines() + [
        f"Posted by {generate_text(10, n)}" for n in range(20)
    ]
    texts += [f"Page\t{n} of 12\n{generate_text(9, n)}" for n in range(6)]
    single_task, distributed = (
        run_line_removal(spark, texts, task_bytes=size) for size in (1 << 20, 2000)
    )
    assert sorted(rows(distributed.documents)) == sorted(rows(single_task.documents))
    assert sorted(rows(distributed.templates)) == sorted(rows(single_task.templates))


def test_large_ids_and_null_id_count_as_distinct_documents(spark):
    ids = [None, *range(2**62, 2**62 + 4)]
    result = remove_boilerplate_lines(
        documents(spark, [(doc_id, "The end") for doc_id in ids])
    )
    assert Counter(rows(result.documents)) == Counter(
        (doc_id, "", 1, 1) for doc_id in ids
    )
