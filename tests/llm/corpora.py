"""Small synthetic test corpora, including some deliberately malformed texts."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.distributed.constants import literal_table

# Syllables and stop words for three synthetic languages.
LANGUAGES = {
    "en": ("th er on an ing st wh ed ly ea sh ou", "the of and to"),
    "de": ("sch ung keit ver ein ö ü ach ber tz pf ge", "der die und zu"),
    "es": ("ción os ar ñ que rr mente ez ja ado ll í", "el la los y"),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """key row words lines windows n_words kept failed_rules cell draw probability selected
    n_tokens topic digest node bucket data spans start ids tie counts score labels line leaf rules
    item_id coverage class_id marked blocks _split _rank""".split()


def generate_text(words: int, seed: object, lang: str = "en") -> str:
    """Generate synthetic text with no long repeated passages."""
    rng = random.Random(f"{seed}")
    syllables, stop_words = (entry.split() for entry in LANGUAGES[lang])
    return " ".join(
        rng.choice(stop_words) if i % 4 == 3 else "".join(rng.choices(syllables, k=3))
        for i in range(words)
    )


def edited(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(f"{seed}").sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return records covering null, empty and very long texts, duplicate rows, and null or duplicate IDs."""
    duplicate_text = generate_text(120, "twice")
    null_id_text = generate_text(120, "unnamed")
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (9004, "12 345 ... !!!"),
        (9005, "naïve İstanbul K 日本語 😀 \x00\x1c end"),
        (9006, generate_text(40_000, "long")),
        (9007, "z" * 20_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, generate_text(70, "first of one id")),
        (9009, generate_text(70, "second of one id")),
        (None, null_id_text),
        (None, null_id_text),
        (None, generate_text(80, "also unnamed")),
        (None, None),
        (-(2**63), generate_text(60, "lowest id")),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, records: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of IDs, texts and any ``extra_schema`` columns, plus columns with conflicting names."""
    return with_conflicting_columns(
        literal_table(spark, records, f"doc_id bigint, text string{extra_schema}")
    )
