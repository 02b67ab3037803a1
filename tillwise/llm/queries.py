"""Queries that apply each corpus operator to a full table and return compact per-row results.

Each takes a SparkSession and the directory containing ``documents``, ``pages`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.distributed.workspace import new_scratch_dir
from tillwise.llm import (
    corpus,
    decontamination,
    language,
    licenses,
    line_templates,
    main_text,
    mixing,
    near_duplicates,
    quality,
    repeated_spans,
    token_files,
)


def round_trip_token_files(docs: DataFrame) -> DataFrame:
    """Write token files to shared storage, read them back and return a checksum per document."""
    spark = docs.sparkSession
    output_dir = new_scratch_dir(spark, "tokens")
    token_files.write_token_files(docs, output_dir)
    checksums = token_files.read_token_files(spark, output_dir).selectExpr(
        "file",
        "row",
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
    offsets = token_files.read_token_index(spark, output_dir).select(
        "file", "row", "start"
    )
    return checksums.join(offsets, ["file", "row"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's start offset in the token files, token count and checksum."""
    return round_trip_token_files(corpus.documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(corpus.documents(spark, data_dir))


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling probabilities, downweighting large sources, languages and topics."""
    plan = mixing.build_sampling_plan(
        corpus.documents(spark, data_dir), mixing.build_balanced_mixture()
    )
    return plan.select("doc_id", "cell.*", "n_tokens", "probability", "selected")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a neural network trained with a 25% holdout."""
    docs = corpus.documents(spark, data_dir)
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train_language_model(docs.filter(~is_holdout))
    return language.identify_language(docs, model).select(
        "doc_id", is_holdout.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return line_templates.remove_boilerplate_lines(
        corpus.documents(spark, data_dir)
    ).documents


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metrics and rule results. ``base_failed`` covers only length and repetition."""
    base_rules = F.array(F.lit("too_short"), F.lit("repeated_phrases"))
    return quality.assess_quality(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with ``article`` markup."""
    pages = corpus.pages(spark, data_dir)
    model = main_text.train_content_model(main_text.sample_landmark_examples(pages))
    texts = main_text.extract_main_text(pages, model)
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated 400-byte spans and a hash of the remainder."""
    return repeated_spans.remove_repeated_spans(
        corpus.documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. ``base`` columns cover the three anchor phrases."""
    anchors = F.col("anchors")
    return (
        licenses.scan_licenses(corpus.documents(spark, data_dir))
        .withColumn("anchors", F.filter("detections", lambda match: match["anchor"]))
        .select(
            "doc_id",
            "n_words",
            F.size(anchors).cast("bigint").alias("n_base"),
            F.array_min(anchors["start"]).alias("first_word"),
            F.array_max(anchors["start"]).alias("last_word"),
            F.array_join(licenses.sorted_labels(anchors), ",").alias("base_labels"),
            F.array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item and report the best match."""
    docs = corpus.documents(spark, data_dir)
    overlaps = decontamination.find_overlaps(docs, corpus.benchmark(spark, data_dir))
    return decontamination.flag_contaminated(docs, overlaps)
