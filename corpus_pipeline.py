"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages but the last return the filtered documents with the schema unchanged. See each operator
for its handling of null, empty, long and duplicate rows. Empty input produces empty output.

    spark-submit corpus_pipeline.py --data FOLDER --output NEW_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.distributed.workspace import spill
from tillwise.llm import (
    corpus,
    decontamination,
    mixing,
    near_duplicates,
    quality,
    queries,
)
from tillwise.llm.token_files import write_token_files
from tillwise.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts always fail."""
    return quality.drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest id."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Keep null and empty texts."""
    overlaps = decontamination.find_overlaps(docs, corpus.benchmark(spark, sf_dir))
    return decontamination.drop_contaminated(docs, overlaps)


def keep_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, languages and topics. Null is treated as its own category."""
    return mixing.sample_mixture(docs, mixing.build_balanced_mixture())


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token ids, then read back and return its position and checksum."""
    return queries.round_trip_token_files(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("mixing", keep_mixture),
    ("token_files", write_tokens),
]


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = corpus.documents(spark, sf_dir)
    for _, stage in stages:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    return _apply_stages(STAGES, spark, sf_dir)


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Like ``run``, but write token files to a new ``output_dir`` without reading them back."""
    write_token_files(_apply_stages(STAGES[:-1], spark, sf_dir), output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    arguments = parser.parse_args()
    export(build_session(), arguments.data, arguments.output)
