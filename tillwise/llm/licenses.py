"""Detect license statements with an ordered table of signatures, using native Spark expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.constants import literal_array
from tillwise.llm.corpus import sanitize_text
from tillwise.llm.license_rules import SIGNATURES, Signature

# A sequence of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_REPORTED_FIELDS = ("number", "label", "priority", "confidence", "anchor")
_RULE_TYPE = (
    "struct<number: int, label: string, keyword: string, pattern: string, priority: int,"
    " confidence: double, anchor: boolean>"
)


def _build_rule_array(signatures: Sequence[Signature]) -> Column:
    rules = [
        signature._asdict()
        | {"number": index, "pattern": f" ({signature.pattern})(?= )"}
        for index, signature in enumerate(signatures)
    ]
    return literal_array(rules, _RULE_TYPE)


def _find_matches(text: Column, rule: Column) -> Column:
    """Return a rule's matches with their word offsets.

    The start of each match is marked with a caret, which cannot occur in a word.
    """
    marked_words = F.split(F.regexp_replace(text, rule["pattern"], F.lit(" ^$1")), " ")
    starts = F.array_compact(
        F.transform(marked_words, lambda word, pos: F.when(word.startswith("^"), pos))
    )
    return F.zip_with(
        starts,
        F.regexp_extract_all(text, rule["pattern"], 1),
        lambda start, matched_text: F.struct(
            (start - 1).cast("bigint").alias("start"),
            (start - 1 + F.size(F.split(matched_text, " ")))
            .cast("bigint")
            .alias("end"),
            *[rule[name].alias(name) for name in _REPORTED_FIELDS],
        ),
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    return F.when(
        other["priority"] == match["priority"],
        contains & (is_longer | (other["number"] < match["number"])),
    ).otherwise(overlaps & (other["priority"] > match["priority"]))


def _resolve_overlaps(matches: Column, radius: Column) -> Column:
    """Flag each sorted match that is suppressed by another within ``radius`` array positions."""

    def flag_suppressed(match: Column, index: Column) -> Column:
        neighbors = F.slice(
            matches, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
        )
        return match.withField(
            "suppressed", F.exists(neighbors, lambda other: _suppresses(other, match))
        )

    return F.transform(matches, flag_suppressed)


def sorted_labels(detections: Column) -> Column:
    """Return the distinct non-null labels of the detections, sorted."""
    return F.sort_array(F.array_distinct(F.array_compact(detections["label"])))


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each document for license statements, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each row.

    A rule is only evaluated on texts that contain its keyword. Each detection has zero-based
    ``start`` and ``end`` word offsets, plus its rule's ``number`` and metadata. It is
    ``suppressed`` if it overlaps a higher-priority detection or is contained in one of equal
    priority; for identical spans, the earlier rule takes precedence. ``labels`` covers unsuppressed
    detections and all anchors, and ``score`` is their maximum confidence, or 0 if there are none.

    Null text is treated as empty, and text is never truncated. Rows are scanned independently, so
    null and duplicate ids pass through and empty input gives empty output. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    words, normalized_text, found_keywords, sorted_matches = map(
        F.col, ("words", "line", "present", "found")
    )
    keywords = literal_array(
        sorted({signature.keyword for signature in signatures}), "string"
    )
    padded_text = F.concat_ws(" ", F.lit(""), words, F.lit(""))
    matching_rules = F.filter(
        _build_rule_array(signatures),
        lambda rule: F.array_contains(found_keywords, rule["keyword"])
        & F.rlike(normalized_text, rule["pattern"]),
    )
    matches = F.flatten(
        F.transform("rules", lambda rule: _find_matches(normalized_text, rule))
    )
    # A rule starts at most one match per word, which bounds how far apart overlapping matches sort.
    max_match_length = F.array_max(
        F.transform(sorted_matches, lambda match: match["end"] - match["start"])
    )
    result = F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        _resolve_overlaps(sorted_matches, F.col("reach")).alias("detections"),
    )
    reported = F.filter(
        "detections", lambda match: match["anchor"] | ~match["suppressed"]
    )
    # The inline generator blocks predicate pushdown, which would rescan the text per reference.
    return (
        docs.select("doc_id", sanitize_text())
        .withColumn(
            "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
        )
        .withColumn("present", F.array_intersect(words, keywords))
        .withColumn("line", F.when(F.size(found_keywords) > 0, padded_text))
        .withColumn(
            "rules",
            F.when(normalized_text.isNotNull(), matching_rules).otherwise(F.array()),
        )
        .withColumn("found", F.sort_array(matches))
        .withColumn("reach", (max_match_length * F.size("rules")).cast("int"))
        .select("doc_id", F.inline(F.array(result)))
        .withColumn("labels", sorted_labels(reported))
        .withColumn(
            "score", F.coalesce(F.array_max(reported["confidence"]), F.lit(0.0))
        )
    )
