"""Test the Python xxhash64 used in tasks against Spark's built-in implementation."""

import struct

from pyspark.sql import functions as F

from tillwise.llm.hashing import xxhash64


def test_xxhash64_matches_spark_for_integers_and_variable_length_strings(spark):
    records = [((-3) ** (size % 40), size, ("abé€" * 20)[:size]) for size in range(80)]
    df = spark.createDataFrame(records, "wide bigint, narrow int, text string")
    for long_value, int_value, text, expected in df.select(
        "*", F.xxhash64(*df.columns)
    ).collect():
        assert (
            xxhash64(
                struct.pack("<q", long_value),
                struct.pack("<i", int_value),
                text.encode(),
            )
            == expected
        )
