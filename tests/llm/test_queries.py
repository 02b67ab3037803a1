"""Tests for the corpus queries and pipeline on sample, edge-case and empty inputs."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support import parametrize_queries
from tillwise.distributed.workspace import spill
from tillwise.llm import corpus, queries, queries_sql
from tillwise.llm.token_files import default_tokenizer

CORPORA = ("sample", "odd_corpus", "no_corpus")
STANDARD_CORPORA = ("sample", "no_corpus")


def read_input_rows(answer, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{answer.data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_leading_columns_match_sql(answer, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{answer.data_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(sql)
        types = [
            str(dtype).lower().replace("varchar", "string") for dtype in result.types
        ]
        num_columns = len(types)
        assert answer.columns[:num_columns] == list(zip(result.columns, types))
        assert Counter(row[:num_columns] for row in answer.rows) == Counter(
            result.fetchall()
        )


def token_digests(records: list[tuple]) -> list[tuple]:
    tokenizer, records = Tokenizer.from_file(default_tokenizer()), sorted(records)
    encoded_docs = [
        tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for _, text in records
    ]
    return [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(
                b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
            ),
        )
        for (doc_id, _), start, token_ids in zip(
            records, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


@parametrize_queries(corpus_pipeline.run, STANDARD_CORPORA)
def test_pipeline_writes_deduplicated_decontaminated_sample(answer):
    texts = dict(read_input_rows(answer, "documents", "doc_id", "text"))
    output_docs = [(row[0], texts[row[0]]) for row in answer.rows]
    assert sorted(answer.rows) == token_digests(output_docs)
    assert (
        0.2 * len(texts)
        <= len({text for _, text in output_docs})
        == len(output_docs)
        <= 0.6 * len(texts)
    )
    for [item] in read_input_rows(answer, "benchmark", "text"):
        assert not any(item in text for _, text in output_docs)


@parametrize_queries(queries.token_ids, STANDARD_CORPORA)
def test_token_ids(answer):
    names = ("doc_id", "start", "n_tokens", "ids_crc32")
    assert answer.columns == [(name, "bigint") for name in names]
    assert sorted(answer.rows) == token_digests(
        read_input_rows(answer, "documents", "doc_id", "text")
    )


@parametrize_queries(queries.near_duplicate_classes, STANDARD_CORPORA)
def test_near_duplicate_classes(answer):
    expected = brute_force.near_duplicate_classes(
        read_input_rows(answer, "documents", "doc_id", "text")
    )
    assert sorted(answer.rows) == sorted(expected)


@parametrize_queries(queries.raked_mixture, ("larger_sample", "no_corpus"))
def test_mixture_matches_all_three_target_marginals(answer):
    sampling_plan = answer.table("doc_id").eval("expected = n_tokens * probability")
    assert len(sampling_plan) == len(read_input_rows(answer, "documents", "doc_id"))
    for dimension in ("source", "lang", "topic"):
        marginals = sampling_plan.groupby(dimension, dropna=False)[
            ["n_tokens", "expected"]
        ].sum()
        weights = marginals["n_tokens"] ** 0.7
        targets = marginals["n_tokens"] * 0.0
        for _ in range(len(marginals)):
            active_weights = weights * (targets < marginals["n_tokens"])
            targets += (
                active_weights
                / active_weights.sum()
                * (sampling_plan["n_tokens"].sum() / 2 - targets.sum())
            )
            targets = targets.clip(upper=marginals["n_tokens"])
        assert marginals["expected"].tolist() == pytest.approx(
            targets.tolist(), rel=0.002
        )


@parametrize_queries(queries.predicted_languages, ("larger_sample", "no_corpus"))
def test_language_prediction_accuracy_on_held_out_documents(answer):
    labels = dict(read_input_rows(answer, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sorted(row[:2] for row in answer.rows) == [
        (doc_id, doc_id in held_out_ids) for doc_id in sorted(labels)
    ]
    num_correct = sum(
        is_held_out and lang == labels[doc_id]
        for doc_id, is_held_out, lang, _ in answer.rows
    )
    assert num_correct >= 0.98 * len(held_out_ids)


@parametrize_queries(queries.template_line_removal, STANDARD_CORPORA)
def test_removes_frequent_lines_and_keeps_nearly_all_rare_lines(answer):
    def count_documents_per_line(texts):
        return Counter(
            line for text in texts for line in set(text.split("\n")) if line.strip()
        )

    before = count_documents_per_line(
        text for [text] in read_input_rows(answer, "documents", "text")
    )
    after = count_documents_per_line(row[1] for row in answer.rows)
    rare_lines = {line for line, count in before.items() if count < 5}
    assert after.keys() <= rare_lines and len(after) >= 0.99 * len(rare_lines)


@parametrize_queries(queries.quality_verdicts, ("larger_sample", *CORPORA[1:]))
def test_quality_counts(answer):
    assert_leading_columns_match_sql(answer, queries_sql.QUALITY_COUNTS)
    assert not any(base_failed and kept for *_, base_failed, kept, _ in answer.rows)


@parametrize_queries(queries.quality_verdicts, ["larger_sample"])
def test_quality_verdicts_match_labels(answer):
    predictions = answer.table("doc_id")
    labels = dict(read_input_rows(answer, "labels", "doc_id", "quality"))
    labelled = (
        predictions.loc[list(labels)]
        .assign(good=list(labels.values()))
        .query("n_words >= 50")
    )
    assert (labelled["kept"] == labelled["good"]).mean() > 0.99


@parametrize_queries(queries.page_texts, CORPORA)
def test_page_texts_match_article_content(answer):
    expected = []
    for page_id, url, page in read_input_rows(
        answer, "pages", "page_id", "url", "html"
    ):
        article = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert Counter(answer.rows) == Counter(expected)


@parametrize_queries(queries.repeated_span_removal, STANDARD_CORPORA)
def test_repeated_span_removal(answer):
    expected = brute_force.without_repeats(
        read_input_rows(answer, "documents", "doc_id", "text"), 400
    )
    assert sorted(answer.rows) == sorted(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )


@parametrize_queries(queries.license_labels, ("larger_sample", *CORPORA[1:]))
def test_anchor_phrases(answer):
    assert_leading_columns_match_sql(answer, queries_sql.ANCHOR_PHRASES)
    for *_, base_labels, labels, _ in answer.rows:
        assert {*base_labels.split(",")} <= {"", *labels.split(",")}


@parametrize_queries(queries.benchmark_contamination, ("larger_sample", "no_corpus"))
def test_flags_exactly_the_documents_containing_benchmark_items(answer):
    items = [
        " ".join(brute_force.words(item))
        for [item] in read_input_rows(answer, "benchmark", "text")
    ]
    records = read_input_rows(answer, "documents", "doc_id", "text")
    texts = {doc_id: " ".join(brute_force.words(text)) for doc_id, text in records}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert sorted(row[:2] for row in answer.rows) == sorted(expected.items())


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.license_labels])
def test_rules_run_in_the_jvm_without_a_shuffle(spark, data_dirs, capsys, query):
    query(spark, data_dirs["odd_corpus"]).explain("formatted")
    plan_operators = re.findall(
        r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE
    )
    assert set(plan_operators) <= {"Scan", "ColumnarToRow", "Project", "Generate"}


def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark, data_dirs):
    docs_df = with_conflicting_columns(corpus.documents(spark, data_dirs["odd_corpus"]))
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = spill(stage(spark, docs_df, data_dirs["odd_corpus"]))
        ids_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, sampled, tokenized = ids_by_stage
    assert filtered == Counter(
        [1, 2, 3, 4, 9006, 9008, 9008, 9009, 9009, None, None, None, -(2**63)]
    )
    assert filtered - deduplicated == Counter([2, 3, 9008, None])
    assert deduplicated - decontaminated == Counter([4])
    assert Counter() < sampled <= decontaminated and tokenized == sampled
