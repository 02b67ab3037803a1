"""Test repeated span removal against a brute-force count of every window."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import documents, edited, make_edge_case_documents, generate_text
from tillwise.distributed import joins
from tillwise.llm.repeated_spans import remove_repeated_spans


def make_corpus_with_repeats() -> list[tuple]:
    passage = generate_text(150, "shared", "es")
    texts = [
        f"{generate_text(n, n)} {passage[n : 380 + 9 * n]} {generate_text(30, -n)}"
        for n in range(40)
    ]
    texts += [
        f"{delimiter}{generate_text(99, size)[:size]}{delimiter}"
        for size in (399, 400, 401)
        for delimiter in "<>"
    ]
    texts += [edited(generate_text(900, "copied", "de"), n, n) for n in range(6)]
    texts += [
        f"{generate_text(90, 'own')} | {generate_text(90, 'own')}",
        "q" * 400,
        "r" * 401,
        "abc" * 135,
    ]
    full_text = generate_text(100, "across")[:600]
    texts += [
        full_text[:300],
        full_text[300:],
        full_text,
        "é" + "ü" * 200,
        "©" + "ü" * 200,
    ]
    return [*enumerate(texts), *make_edge_case_documents()]


def assert_matches_brute_force(spark, records, **options):
    actual = remove_repeated_spans(documents(spark, records), **options).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ) == Counter(brute_force.without_repeats(records, options.get("min_bytes", 400)))


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 4000}], ids=["whole", "hot buckets split"]
)
def test_removes_exactly_the_bytes_in_repeated_windows(spark, options):
    assert_matches_brute_force(spark, make_corpus_with_repeats(), **options)


def test_short_windows_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_brute_force(
        spark, [(n, generate_text(40, n)) for n in range(30)], min_bytes=11
    )


def test_limits_arrow_batch_size_for_long_texts(spark, monkeypatch):
    # Each synthetic document has 256 kB of digests, a distinguishing character and a shared passage.
    digests_expr = "array_join(transform(sequence(1, 4096), n -> sha2(concat(id, '/', n), 256)), '')"
    text = F.concat(
        F.expr(digests_expr),
        F.expr("chr(48 + id)"),
        F.lit(generate_text(150, "shared")[:500]),
    )
    docs_df = spark.range(64, numPartitions=1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    total_bytes = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs_df).mapInArrow

    def record_batch_size(batch):
        total_bytes.add(batch.nbytes)
        oversized_batches.add(int(batch.nbytes > 5 << 20))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    actual = remove_repeated_spans(docs_df).select("spans").collect()
    assert [list(map(tuple, row.spans)) for row in actual] == [
        [(262_145, 262_645)]
    ] * 64
    assert total_bytes.value > 32 << 20
    assert oversized_batches.value == 0
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_unique_rows_are_shuffled_once_for_segmentation(
    spark, many_partitions, monkeypatch, capsys
):
    records = [
        (n, f"{generate_text(30, n)} {generate_text(90, 'shared')}") for n in range(4)
    ]
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if "segments" in df.columns:
            df.explain()
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    assert_matches_brute_force(spark, records)
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning") == 2
    ), "one for the texts, one for their segments"
    assert "SortAggregate" not in plan


def test_rejects_block_size_too_small_for_window_size(spark):
    with pytest.raises(ValueError, match="quarter"):
        remove_repeated_spans(documents(spark, []), block_bytes=1000)
