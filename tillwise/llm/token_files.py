"""Read and write a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

The output directory holds three Parquet tables, so Spark can commit them on any file system:

``frequencies``  ``token`` and ``frequency``: the frequency table shared by all blocks.
``blocks``       ``doc_id``, ``n_tokens`` and the document's blocks, in the ``rans`` block format.
``index``        ``file``, ``row``, ``doc_id``, ``n_tokens`` and ``start``, the document's global
                 token offset. It is written last, so it also serves as a completion marker.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import materialize, spill
from tillwise.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
)
from tillwise.llm.corpus import sanitize_text
from tillwise.llm.rans import BLOCK_TOKENS, RansCodec, scale_counts
from tillwise.llm.tokenizing import TextEncoder
from tillwise.paths import join_path

# Batch sizes that limit per-task memory during tokenization, encoding and decoding.
_SLICES_PER_BATCH = 16
_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_TOKENS = 2 << 20

_ROW_LOCATION_EXPRS = ("_metadata.file_name AS file", "_metadata.row_index AS row")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _id_type(vocabulary: int) -> np.dtype:
    return np.min_scalar_type(vocabulary - 1)


def _tokenize(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, vocabulary: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row of ``ids`` per document, then a final row with the task's token ``counts``.

    The encoder is cached in the broadcast value, which each worker reuses across tasks.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if "encoder" not in shared.value:
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    counts = np.zeros(vocabulary, np.int64)
    encoded = None
    slice_iter = slice_batches(batches, "text")
    while slices := list(islice(slice_iter, _SLICES_PER_BATCH)):
        for batch, (ids, offsets) in zip(
            slices, encoder.encode([chunk["text"] for chunk in slices])
        ):
            ids = np.insert(ids.astype(_id_type(vocabulary)), offsets[1:], end_id)
            counts += np.bincount(ids, minlength=vocabulary)
            encoded = (
                batch.drop_columns("text")
                .append_column(
                    "ids", binary_array(ids, offsets + np.arange(len(offsets)))
                )
                .append_column("counts", pa.nulls(batch.num_rows, pa.list_(pa.int64())))
            )
            yield encoded
    if encoded is not None:
        yield pa.RecordBatch.from_pylist([{"tie": 0, "counts": counts}], encoded.schema)


def _encode(
    batches: Iterable[pa.RecordBatch], frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    codec = RansCodec(frequencies)
    id_type = _id_type(len(frequencies))
    for batch in slice_batches(batches, "ids", _ENCODE_BATCH_BYTES):
        data, offsets = flat_bytes(batch["ids"])
        offsets //= id_type.itemsize
        block_offsets = lengths_to_offsets(-(-np.diff(offsets) // BLOCK_TOKENS))
        doc_indices = offsets_to_parent_indices(block_offsets)
        starts = offsets[doc_indices] + BLOCK_TOKENS * (
            np.arange(len(doc_indices)) - block_offsets[doc_indices]
        )
        blocks = codec.encode(data.view(id_type), np.append(starts, offsets[-1]))
        yield (
            batch.drop_columns("ids")
            .append_column("n_tokens", pa.array(np.diff(offsets)))
            .append_column(
                "blocks", list_array(pa.array(blocks, pa.binary()), block_offsets)
            )
        )


def _decode(
    batches: Iterable[pa.RecordBatch], frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    codec = RansCodec(frequencies)
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
            // _DECODE_BATCH_TOKENS
        )
        boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        for chunk in (
            batch[start:end] for start, end in zip(boundaries, boundaries[1:])
        ):
            ids, offsets = codec.decode(*flat_bytes(chunk["blocks"].flatten()))
            doc_offsets = offsets[
                lengths_to_offsets(chunk["blocks"].value_lengths().to_numpy())
            ]
            yield chunk.drop_columns("blocks").append_column(
                "ids", binary_array(ids, doc_offsets)
            )


def _collect_token_array(df: DataFrame, min_size: int = 0) -> np.ndarray:
    """Collect (token, value) rows into a dense array. The vocabulary size bounds the row count."""
    tokens, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(max(min_size, tokens.max(initial=0) + 1), np.int64)
    dense[tokens] = values
    return dense


def _build_index(blocks: DataFrame) -> DataFrame:
    """Compute token offsets from per-file running sums. Only file totals go to a single task."""
    doc_locations = blocks.selectExpr(*_ROW_LOCATION_EXPRS, "doc_id", "n_tokens")
    file_order = r"bigint(regexp_extract(file, r'^part-(\d+)')), length(file), file"
    file_offsets = materialize(
        doc_locations.groupBy("file")
        .agg(F.sum("n_tokens").alias("own"))
        .selectExpr("file", f"sum(own) OVER (ORDER BY {file_order}) - own AS before")
    )
    running_total = "sum(n_tokens) OVER (PARTITION BY file ORDER BY row)"
    return join_dimension(doc_locations, file_offsets, "file").selectExpr(
        *doc_locations.columns, f"before + {running_total} - n_tokens AS start"
    )


def write_token_files(
    docs: DataFrame, location: str, tokenizer_file: str | None = None, end_id: int = 0
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to the new directory ``location``.

    Frequencies are computed over all ids, and only the encoded blocks are shuffled for sorting.
    Null or empty text yields just the end id, and long texts span multiple blocks. Every row is
    written, including duplicates: null ``doc_id`` values sort first, and ties are broken by a hash
    of the text. Empty input gives empty files. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file or default_tokenizer()).read_text("utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})
    tokenized = spill(
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("tie"),
            sanitize_text(),
        )
        .mapInArrow(
            partial(
                _tokenize,
                shared=tokenizer_broadcast,
                vocabulary=vocab_size,
                end_id=end_id,
            ),
            "doc_id bigint, tie bigint, ids binary, counts array<bigint>",
        )
        .withColumn("copy", F.monotonically_increasing_id())
    )
    counts = (
        tokenized.select(F.posexplode("counts"))
        .filter("col > 0")
        .groupBy("pos")
        .sum("col")
    )
    frequencies = scale_counts(_collect_token_array(counts, vocab_size))
    used_ids = np.flatnonzero(frequencies)
    frequency_table = spark.createDataFrame(
        pa.table({"token": used_ids, "frequency": frequencies[used_ids]})
    )
    frequency_table.coalesce(1).write.parquet(join_path(location, "frequencies"))

    # Sorting on the unique copy id lets range partitioning split large groups of duplicate rows.
    encoded_schema = (
        "doc_id bigint, tie bigint, copy bigint, n_tokens bigint, blocks array<binary>"
    )
    (
        tokenized.filter("ids IS NOT NULL")
        .drop("counts")
        .mapInArrow(partial(_encode, frequencies=frequencies), encoded_schema)
        .orderBy("doc_id", "tie", "copy")
        .drop("tie", "copy")
        .write.parquet(join_path(location, "blocks"), compression="none")
    )
    _build_index(spark.read.parquet(join_path(location, "blocks"))).write.parquet(
        join_path(location, "index")
    )


def read_token_index(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's storage location and global token offset without decoding it."""
    return spark.read.parquet(join_path(location, "index"))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read ``file``, ``row``, ``doc_id``, ``n_tokens`` and ``ids`` for each stored document.

    ``ids`` holds packed little-endian unsigned 32-bit integers. Decoding requires no shuffle, and
    a checksum mismatch in any block fails the job.
    """
    frequencies = _collect_token_array(
        spark.read.parquet(join_path(location, "frequencies"))
    )
    blocks = spark.read.parquet(join_path(location, "blocks"))
    return blocks.selectExpr(
        *_ROW_LOCATION_EXPRS, "doc_id", "n_tokens", "blocks"
    ).mapInArrow(
        partial(_decode, frequencies=frequencies),
        "file string, row bigint, doc_id bigint, n_tokens bigint, ids binary",
    )
