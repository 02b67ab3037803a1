"""Round-trip, rerun and crash recovery tests for CSV, Parquet and versioned tables."""

import csv
import io
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.shops import HEADER
from tests.support import rows
from tillwise.functions.records import closes_quotes, ends_inside_quotes
from tillwise.schema import INVOICE_LINES_SCHEMA
from tillwise.session import temporary_settings
from tillwise.sources import large_csv, tables


def test_table_is_rewritten_only_if_incomplete(spark, tmp_path):
    table_path = str(tmp_path / "table")
    tables.write_table(spark.range(1), table_path)
    with pytest.raises(FileNotFoundError):
        tables.read_completed_table(spark, table_path)
    tables.write_table_if_incomplete(spark, table_path, lambda: spark.range(2))
    tables.write_table_if_incomplete(spark, table_path, lambda: spark.range(3))
    assert tables.read_completed_table(spark, table_path).count() == 2


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        tables.read_table(spark, str(tmp_path / "nowhere"), INVOICE_LINES_SCHEMA)


@pytest.mark.parametrize("split_bytes", ["200", "1m"])
def test_records_match_python_csv_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    # Synthetic edge-case fields. The longest one spans several input splits.
    fields = [
        "x",
        "é",
        '7" x',
        '"a,b"',
        '"""x"""',
        '"a\nb"',
        '"\r\n,"',
        '",\n"",\n\n"',
        '"\n"',
    ]
    rng, expected = random.Random(4), []
    for file_name in ("a.csv", "b.csv"):
        field_counts = rng.choices([0, 3, 8, 8], k=40)
        records = [",".join(rng.choices(fields, k=count)) for count in field_counts]
        records.insert(20, '"' + "long\n" * 150 + '"')
        text = "".join(
            record + rng.choice(["\n", "\r\n"]) for record in ["", HEADER, *records]
        )
        (tmp_path / file_name).write_bytes(text.encode("latin-1"))
        parsed = list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]
        expected += [(False, *record, *[None] * (8 - len(record))) for record in parsed]
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with temporary_settings(spark, conf_overrides):
        actual = rows(large_csv.read_records(spark, str(tmp_path)).drop("record"))
    assert Counter(actual) == Counter(expected)


def test_lines_matching_closes_quotes_never_end_inside_quotes(spark):
    text_rows = [
        ("".join(chars),)
        for length in range(7)
        for chars in product('",é\r', repeat=length)
    ]
    text_col = F.col("text")
    closing_df = spark.createDataFrame(text_rows, "text string").filter(
        closes_quotes(text_col)
    )
    assert set(rows(closing_df)) == {
        row for row in text_rows if re.search(r'[^",]"[^"]*\Z', *row)
    }
    has_open_quote = ends_inside_quotes(text_col) | ends_inside_quotes(
        F.concat(F.lit('"'), text_col)
    )
    assert closing_df.filter(has_open_quote).isEmpty()
