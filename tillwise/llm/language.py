"""Language identification using a byte-level CNN trained on labelled documents."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
)
from tillwise.llm.byte_network import ByteNetwork, extract_windows, train_network
from tillwise.llm.corpus import balanced_sample, sanitize_text

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 1024


class LanguageModel(NamedTuple):
    """Language labels and their classifier. ``network`` is None if there are no languages."""

    languages: list[str]
    network: ByteNetwork | None


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 8000,
    example_chars: int = 1024,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null label or no letters.

    Training uses a sample balanced across languages: at most ``max_examples`` distinct excerpts of
    ``example_chars`` characters, each taken from a pseudorandom offset in its text.
    """
    max_start = F.greatest(F.length("text") - example_chars + 1, F.lit(1))
    excerpt = F.substring("text", 1 + F.pmod(F.hash("text"), max_start), example_chars)
    valid_docs = labelled_docs.select("lang", sanitize_text()).filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    sample = balanced_sample(
        valid_docs.withColumn("text", excerpt), "lang", "text", max_examples, seed
    )
    excerpts_by_lang = {}
    for lang, text in sorted(sample.collect()):
        excerpts_by_lang.setdefault(lang, []).append(text)
    if not excerpts_by_lang:
        return LanguageModel([], None)
    examples = ["\n".join(texts).encode() for texts in excerpts_by_lang.values()]
    network = train_network(examples, WINDOW_BYTES, filters_per_width, steps, seed)
    return LanguageModel(list(excerpts_by_lang), network)


def _mean_probabilities(texts: pa.Array, network: ByteNetwork) -> np.ndarray:
    """Average class probabilities over each text's consecutive windows, weighted by byte count."""
    data, offsets = flat_bytes(texts)
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    text_indices = offsets_to_parent_indices(window_offsets)
    starts = offsets[text_indices] + WINDOW_BYTES * (
        np.arange(len(text_indices)) - window_offsets[text_indices]
    )
    ends = offsets[text_indices + 1]
    weighted_sums = np.zeros((len(texts), len(network.output_bias)))
    weights = np.minimum(ends - starts, WINDOW_BYTES) / np.diff(offsets)[text_indices]
    for chunk_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_BATCH)
        probs = network.probabilities(
            extract_windows(data, starts[chunk], ends[chunk], WINDOW_BYTES)
        )
        np.add.at(weighted_sums, text_indices[chunk], probs * weights[chunk, None])
    return weighted_sums


def _predict(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *model.languages])
    for batch in slice_batches(batches, "text"):
        scores = np.pad(
            _mean_probabilities(batch["text"], model.network), ((0, 0), (1, 0))
        )
        yield (
            batch.drop_columns("text")
            .append_column("lang_pred", labels.take(scores.argmax(axis=1)))
            .append_column("score", pa.array(np.minimum(scores.max(axis=1), 1)))
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` per row, without a shuffle.

    Predictions depend only on the text, which is never truncated. The result is ``und`` with score
    0 if the text is null or has no letters, or if the model has no languages. Ties go to the
    language that sorts first. Null and duplicate ids are preserved, empty input yields empty
    output, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    if model.network is None:
        return texts.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    classifiable_text = F.when(
        F.col("text").rlike(_LETTER_PATTERN), F.col("text")
    ).otherwise("")
    return texts.withColumn("text", classifiable_text).mapInArrow(
        partial(_predict, model=model), "doc_id bigint, lang_pred string, score double"
    )
