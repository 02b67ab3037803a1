"""Tests for the helpers shared by the corpus operators."""

import re
from itertools import product

from pyspark.sql import functions as F

from tests.llm.corpora import documents
from tillwise.llm import corpus


def test_splits_words_only_on_ascii_whitespace(spark):
    alphabet = " \t\n\v\f\ra\x00\x1c\x85\xa0\u2003😀"
    texts = [
        "".join(chars) for size in range(4) for chars in product(alphabet, repeat=size)
    ]
    words = corpus.split_words(F.col("text"))
    result = documents(spark, enumerate([*texts, None])).select("text", words).collect()
    assert dict(result) == {None: None} | {
        text: re.findall(corpus.WORD_PATTERN, text) for text in texts
    }
