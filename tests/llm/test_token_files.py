"""Tests for token file round trips, ordering and corruption detection."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tillwise.llm import token_files


def test_round_trip_preserves_token_ids_and_sorts_by_doc_id(
    spark, tmp_path, many_partitions
):
    records = make_edge_case_documents() + [
        (n * 37 % 101, generate_text(n, n, "de")) for n in range(101)
    ]
    token_files.write_token_files(
        documents(spark, records), str(tmp_path), end_id=70_000
    )
    index_df = token_files.read_token_index(spark, str(tmp_path))
    decoded_df = token_files.read_token_files(spark, str(tmp_path)).drop(
        "doc_id", "n_tokens"
    )
    stored_rows = (
        decoded_df.join(index_df, ["file", "row"]).orderBy("file", "row").collect()
    )

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in stored_rows
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000)
        for doc_id, text in records
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert len({row.file for row in stored_rows}) > 3
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    token_counts = [len(row.ids) // 4 for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *accumulate(token_counts[:-1])]


def test_read_detects_corruption_and_write_refuses_to_overwrite(spark, tmp_path):
    docs_df = documents(spark, [(1, generate_text(300, 1))])
    token_files.write_token_files(docs_df, str(tmp_path))
    stored_table = pq.read_table(tmp_path / "blocks")
    [row] = stored_table.to_pylist()
    row["blocks"] = [
        block[:60] + bytes([block[60] ^ 0xFF]) + block[61:] for block in row["blocks"]
    ]
    corrupted_table = pa.Table.from_pylist([row], stored_table.schema)
    pq.write_table(corrupted_table, tmp_path / "blocks" / "damaged.parquet")
    with pytest.raises(PySparkException, match="checksum"):
        token_files.read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(PySparkException, match="already exists"):
        token_files.write_token_files(docs_df, str(tmp_path))
