"""Quality rules: a table of thresholds on text statistics, compiled into Spark expressions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import WORD_PATTERN, split_words, row_struct, sanitize_text


class QualityRule(NamedTuple):
    """A rule requiring ``count``, divided by ``per`` if given, to be within inclusive bounds.

    A ratio with a zero denominator passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("no_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("repeated_line_text", "dup_line_chars", per="line_chars", at_most=0.3),
    QualityRule("short_lines", "n_words", per="n_lines", at_least=3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to in a is that for it as was with be by on not this are or from at have an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par plus pas au sur ne avec
    de la que el en y a los del se las por un para con no una su al es lo como
""".split()

_POSITION_BITS = 31
_SYMBOL = "[#*$%&|<>]"
_BULLET_START = r"\A\s*[-*•‣◦▪]\s"


def _duplicate_key_positions(
    sorted_items: Column,
    key: Callable[[Column], Column],
    place: Callable[[Column], Column],
) -> Column:
    """Return the position (``place``) of each duplicate-key item in an array sorted by ``key``."""

    def get_positions_if_equal(item: Column, next_item: Column) -> Column:
        positions = F.array(place(item), place(next_item))
        return F.when(key(item) == key(next_item), positions).otherwise(F.array())

    def find_adjacent_duplicates(items: Column) -> Column:
        return F.flatten(
            F.zip_with(items, F.slice(items, 2, F.size(items)), get_positions_if_equal)
        )

    # Bind the array to a lambda argument so it is sorted once rather than on every reference.
    return F.array_distinct(
        F.transform(F.array(sorted_items), find_adjacent_duplicates)[0]
    )


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return sorted word trigrams, packed as hash (high bits) and position for fast sorting."""

    def encode_trigram(word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(word, words[pos + 1], words[pos + 2]), _POSITION_BITS
            )
            + pos
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, encode_trigram))


def _count_repeated_words(words: Column, trigram_hashes: Column) -> Column:
    """Count the words in repeated trigrams, comparing their text to rule out hash collisions."""

    def build_trigram(pos: Column) -> Column:
        phrase = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(phrase.alias("phrase"), pos.alias("at"))

    candidate_positions = _duplicate_key_positions(
        trigram_hashes,
        key=lambda packed: F.shiftright(packed, _POSITION_BITS),
        place=lambda packed: packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
    )
    trigrams = F.sort_array(F.transform(candidate_positions, build_trigram))
    duplicate_positions = _duplicate_key_positions(
        trigrams, key=lambda x: x.phrase, place=lambda x: x.at
    )
    word_positions = F.transform(
        duplicate_positions, lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _compute_quality_metrics(docs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each document as a ``row`` struct, along with every metric a rule can reference."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_chars(strings: Column) -> Column:
        return F.length(F.array_join(strings, ""))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")

    metrics = {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_START))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    metric_columns = [
        metric.cast("bigint").alias(name) for name, metric in metrics.items()
    ]
    # The inline generator blocks predicate pushdown, which would re-split the text per reference.
    return (
        docs.select(row_struct(), sanitize_text())
        .withColumn("words", split_words(text))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("windows", _sorted_trigram_hashes(words))
        .select("row", F.inline(F.array(F.struct(*metric_columns))))
    )


def compile_rules(rules: Sequence[QualityRule]) -> Column:
    """Build an expression over the metric columns that lists failed rule names in rule order."""

    def name_if_failed(rule: QualityRule) -> Column:
        value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
        return F.when(
            (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most)), rule.name
        )

    return F.array_compact(F.array(*map(name_if_failed, rules)).cast("array<string>"))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, metrics, ``failed_rules`` and ``kept`` for each row, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are not counted. Null text is treated as
    empty: its metrics are zero and it fails ``too_short``. There is no limit on text length. Rows
    are evaluated independently, so null and duplicate ids are preserved and empty input yields
    empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return (
        _compute_quality_metrics(docs.select("doc_id", "text"), stop_words)
        .select("row.doc_id", "*", compile_rules(rules).alias("failed_rules"))
        .withColumn("kept", F.size("failed_rules") == 0)
        .drop("row")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, keeping all columns regardless of name."""
    return (
        _compute_quality_metrics(docs, stop_words)
        .filter(F.size(compile_rules(rules)) == 0)
        .select("row.*")
    )
