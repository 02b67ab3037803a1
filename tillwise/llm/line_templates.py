"""Drop lines whose template recurs across documents, such as footers, counters and log lines.

Templates are mined with a fixed-depth parse tree, as in Drain (He et al. 2017). Lines are assigned
to leaves by token count and leading tokens, with every token that contains a digit masked. Within a
leaf, tokens are counted per position. A line's most frequent tokens are its constants; the rest are
variable fields and are masked too, however often their values occur in a large corpus. Using counts
makes the tree independent of line order, and lets a skewed leaf, even one with a third of all
lines, be distributed across all tasks.

Templates in the same leaf share token counts, so a variable's value can be more frequent than the
constants of a rarer template. Unmatched lines are therefore recounted in progressively smaller
groups, until no group could contain a template.

Lines always stay under their initial leaf, called their ``root``. A root too large for one task is
mined with distributed aggregations. Any other root is shuffled to a single task that runs all its
passes, so the number of Spark jobs does not grow with the longest chain of passes in the corpus.
"""

import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.distributed.joins import join_dimension
from tillwise.distributed.workspace import spill
from tillwise.functions.evaluation import with_pushdown_barrier
from tillwise.llm.corpus import (
    KEY_TYPE,
    WORD_PATTERN,
    document_key,
    split_words,
    sanitize_text,
)
from tillwise.llm.hashing import xxhash64

WILDCARD = "<*>"
TASK_BYTES = 8 << 20

_BYTES_PER_ROW = 100
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree depth and thresholds for generalizing and dropping lines.

    A line is generalized if the fraction of its tokens that are frequent in its leaf is at least
    ``min_agreement``, and not all of those are masked. Its template keeps the most frequent tokens
    needed to reach that fraction and include an unmasked token, plus any ties. Any other line is
    its own template. A token is frequent if it occurs in at least ``min_documents`` lines, and a
    template is recurring if it occurs in at least that many documents.

    A line with at least ``long_line_words`` unmasked tokens is unlikely to repeat by chance, so it
    only needs ``min_long_line_documents`` documents, unless those are all near-duplicates. Two
    texts are near-duplicates if, excluding that line, at least ``copy_share`` of the shorter text's
    bigrams also occur in the other.
    """

    leading_tokens: int = 2
    min_agreement: float = 0.7
    min_documents: int = 5
    long_line_words: int = 8
    min_long_line_documents: int = 2
    copy_share: float = 0.5


class LineRemovalResult(NamedTuple):
    """The ``documents`` without their recurring lines, and the ``templates`` of those lines."""

    documents: DataFrame
    templates: DataFrame


class _Line(NamedTuple):
    """A distinct line, its masked tokens, and its occurrences as (document key, line number)."""

    text: str
    masked: list[str]
    places: list[tuple[str, int]]


def _mask_token(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _tokenize_line() -> Column:
    return split_words(F.col("line"))


def _digest(col_name: str) -> Column:
    return F.unhex(F.md5(col_name))


def _explode_lines(texts: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return ``key``, ``number``, ``line`` and ``leaf`` for each non-blank line."""
    prefix = F.transform(F.slice("tokens", 1, tree.leading_tokens), _mask_token)
    return (
        texts.select("key", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .where(F.col("line").rlike(WORD_PATTERN))
        .withColumn("tokens", _tokenize_line())
        .select(
            "key", "number", "line", F.xxhash64(F.size("tokens"), prefix).alias("leaf")
        )
    )


def _filter_by_leaf_size(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the distinct rows whose leaf has at least ``min_lines`` lines."""
    eligible_leaves = spill(
        lines.groupBy("leaf").count().where(F.col("count") >= min_lines)
    )
    return spill(
        join_dimension(lines, eligible_leaves.select("leaf"), "leaf").distinct()
    )


def _extract_line_templates(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return ``digest``, ``template`` and ``branch`` for each line that can be generalized.

    ``branch`` is the field hash of the line's least frequent constant.
    """
    fields = (
        spill(lines.groupBy("leaf", "digest", "line").count())
        .withColumn("tokens", _tokenize_line())
        .withColumn("size", F.size("tokens"))
        .select(
            "leaf",
            "digest",
            "count",
            "size",
            F.posexplode("tokens").alias("place", "token"),
        )
        .withColumn("token", _mask_token(F.col("token")))
        .withColumn("field", F.xxhash64("leaf", "place", "token"))
    )
    field_counts = fields.groupBy("field").agg(F.sum("count").alias("uses"))
    frequent_fields = spill(field_counts.where(F.col("uses") >= tree.min_documents))
    generalized = (
        join_dimension(fields, frequent_fields, "field")
        .groupBy("digest", "size")
        .agg(F.expr("sort_array(collect_list((place, token, uses, field))) AS common"))
        .where(F.size("common") / F.col("size") >= tree.min_agreement)
        .where(F.exists("common.token", lambda token: token != WILDCARD))
    )
    candidate_thresholds = F.filter(
        F.sort_array("common.uses", asc=False),
        lambda _, index: (index + 1) / F.col("size") >= tree.min_agreement,
    )
    unmasked_tokens = F.filter("common", lambda token: token.token != WILDCARD)
    support = F.least(
        F.array_max(candidate_thresholds), F.array_max(unmasked_tokens.uses)
    )
    # Prefix each constant with one wildcard per position skipped since the previous constant.
    gap_sql = "token.place - coalesce(get(common, index - 1).place, -1) - 1"
    segments_sql = f"transform(common, (token, index) -> repeat('{WILDCARD} ', {gap_sql}) || token.token)"
    suffix_sql = f"repeat(' {WILDCARD}', size - 1 - element_at(common, -1).place)"
    return (
        with_pushdown_barrier(generalized, {"support": support})
        .withColumn(
            "common", F.filter("common", lambda token: token.uses >= F.col("support"))
        )
        .selectExpr(
            "digest",
            f"array_join({segments_sql}, ' ') || {suffix_sql} AS template",
            "array_min(transform(common, each -> (each.uses, each.field))).field AS branch",
        )
    )


def _find_recurring_templates(parsed: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return each recurring template's ``leaf``, digest (``kind``) and ``variable`` mask."""
    variable_mask = F.transform(
        F.split("template", " "), lambda token: token == WILDCARD
    )
    return (
        parsed.groupBy("leaf", "kind", "template")
        .agg(F.count_distinct("key").alias("n_documents"))
        .where(F.col("n_documents") >= tree.min_documents)
        .select("leaf", "kind", variable_mask.alias("variable"))
    )


def _with_matching_template(lines: DataFrame, recurring: DataFrame) -> DataFrame:
    """Add the first recurring ``template`` that matches each line, or null if there is none."""
    masks = spill(
        recurring.where(F.array_contains("variable", True)).drop("kind").distinct()
    )
    masked = F.zip_with(
        _tokenize_line(),
        "variable",
        lambda token, is_variable: F.when(is_variable, WILDCARD).otherwise(token),
    )
    candidates = (
        join_dimension(lines, masks, "leaf")
        .select("digest", F.array_join(masked, " ").alias("template"))
        .withColumn("kind", _digest("template"))
    )
    matches = join_dimension(candidates, recurring.select("kind"), "kind")
    first_matches = spill(
        matches.groupBy("digest").agg(F.min("template").alias("template"))
    )
    return join_dimension(lines, first_matches, "digest", how="left")


def _run_mining_pass(
    lines: DataFrame, tree: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Run one mining pass and return the matched lines and the lines for the next pass.

    Matched lines are removed from their leaf. A leaf with no matches is split by each line's least
    frequent constant instead. A leaf is finished once neither step makes it smaller.
    """
    lines = lines.withColumn("digest", _digest("line"))
    parsed = (
        join_dimension(
            lines, spill(_extract_line_templates(lines, tree)), "digest", how="left"
        )
        .withColumn("template", F.coalesce("template", "line"))
        .withColumn("kind", _digest("template"))
    )
    recurring = spill(_find_recurring_templates(parsed, tree))
    recurring_digests = recurring.selectExpr("kind", "true AS recurs").distinct()
    flagged = spill(
        join_dimension(parsed, recurring_digests, "kind", how="left").where(
            "recurs OR branch IS NOT NULL"
        )
    )
    candidates = _with_matching_template(
        flagged.where("recurs IS NULL").drop("template"), recurring
    )
    matched = flagged.where("recurs").unionByName(
        candidates.where("template IS NOT NULL")
    )
    active_leaves = spill(
        flagged.groupBy("leaf")
        .agg(
            F.expr("any(recurs) AS thinned"),
            F.expr("min(branch) < max(branch) AS splits"),
        )
        .where("thinned OR splits")
    )
    unmatched = join_dimension(
        candidates.where("template IS NULL"), active_leaves, "leaf"
    ).selectExpr("key", "number", "line", "root", "IF(thinned, leaf, branch) AS leaf")
    return matched.select("key", "number", "template"), _filter_by_leaf_size(
        unmatched, tree.min_documents
    )


def _with_masked_tokens(df: DataFrame, col_name: str) -> DataFrame:
    text = F.col(col_name)
    tokens = split_words(text)
    masked = F.when(text.rlike("[0-9]"), F.transform(tokens, _mask_token)).otherwise(
        tokens
    )
    return with_pushdown_barrier(df, {"tokens": masked})


def _generalize_line(
    line: _Line, field_counts: Counter, tree: TemplateTreeConfig
) -> tuple[str, list[int]]:
    """Return a line's template and the positions of its least frequent constants.

    This is the in-memory counterpart of ``_extract_line_templates``.
    """
    counts = list(map(field_counts.get, enumerate(line.masked)))
    ranked = enumerate(sorted(counts, reverse=True), 1)
    candidate_thresholds = (
        count for rank, count in ranked if rank / len(counts) >= tree.min_agreement
    )
    unmasked_counts = (
        count for count, token in zip(counts, line.masked) if token != WILDCARD
    )
    support = min(next(candidate_thresholds, 0), max(unmasked_counts, default=0))
    if support < tree.min_documents:
        return line.text, []
    tokens = [
        token if count >= support else WILDCARD
        for count, token in zip(counts, line.masked)
    ]
    return " ".join(tokens), [
        pos for pos, count in enumerate(counts) if count == support
    ]


@lru_cache(maxsize=1 << 14)
def _hash_field(leaf: int, position: int, token: str) -> int:
    return xxhash64(
        struct.pack("<q", leaf), struct.pack("<i", position), token.encode()
    )


def _find_matching_template(
    line: _Line, masks: set[frozenset], recurring: set[str]
) -> str | None:
    tokens = line.text.encode().split()
    candidates = (
        " ".join(
            WILDCARD if pos in mask else token.decode()
            for pos, token in enumerate(tokens)
        )
        for mask in masks
    )
    return min(recurring.intersection(candidates), default=None)


def _count_leaf_templates(
    lines: list[_Line], tree: TemplateTreeConfig
) -> tuple[list[tuple], set[str]]:
    """Return a leaf's (line, template, rarest positions) tuples and its recurring templates."""
    field_counts = Counter(
        chain.from_iterable(
            enumerate(line.masked) for line in lines for _ in line.places
        )
    )
    parsed = [(line, *_generalize_line(line, field_counts, tree)) for line in lines]
    keys_by_template = defaultdict(set)
    for line, template, _ in parsed:
        keys_by_template[template].update(key for key, _ in line.places)
    return parsed, {
        template
        for template, keys in keys_by_template.items()
        if len(keys) >= tree.min_documents
    }


def _mine_root(
    leaves: dict[int, list[_Line]], tree: TemplateTreeConfig
) -> Iterator[tuple]:
    """Mine one root in memory, repeating the ``_run_mining_pass`` logic until no leaves remain."""
    while leaves:
        leaf_results = {
            leaf: _count_leaf_templates(lines, tree) for leaf, lines in leaves.items()
        }
        recurring, leaves = (
            set().union(
                *(leaf_templates for _, leaf_templates in leaf_results.values())
            ),
            {},
        )
        for leaf, (parsed, leaf_templates) in leaf_results.items():
            masks = {
                frozenset(
                    pos
                    for pos, token in enumerate(template.split(" "))
                    if token == WILDCARD
                )
                for template in leaf_templates
            } - {frozenset()}
            has_matches = any(template in recurring for _, template, _ in parsed)
            unmatched = defaultdict(list)
            for line, template, rarest_positions in parsed:
                if rarest_positions and template not in recurring:
                    template = _find_matching_template(line, masks, recurring)
                if template in recurring:
                    yield from (
                        (key, line_number, template) for key, line_number in line.places
                    )
                elif rarest_positions:
                    branches = (
                        _hash_field(leaf, pos, line.masked[pos])
                        for pos in rarest_positions
                    )
                    unmatched[leaf if has_matches else min(branches)].append(line)
            if has_matches or len(unmatched) > 1:
                for branch, lines in unmatched.items():
                    if sum(len(line.places) for line in lines) >= tree.min_documents:
                        leaves[branch] = lines


def _group_by_leaf(rows: Iterable[tuple]) -> dict[int, list[_Line]]:
    leaves = defaultdict(dict)
    for row in rows:
        lines = leaves[row.leaf]
        if row.line not in lines:
            lines[row.line] = _Line(row.line, row.masked.split(" "), [])
        lines[row.line].places.append((row.key, row.number))
    return {leaf: list(lines.values()) for leaf, lines in leaves.items()}


def _mine_roots(
    batches: Iterable[pd.DataFrame], tree: TemplateTreeConfig
) -> Iterator[pd.DataFrame]:
    rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
    roots = groupby(rows, attrgetter("root"))
    matches = chain.from_iterable(
        _mine_root(_group_by_leaf(root_rows), tree) for _, root_rows in roots
    )
    while batch := list(islice(matches, _ROWS_PER_BATCH)):
        yield pd.DataFrame(batch, columns=["key", "number", "template"])


def _mine_in_tasks(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Return lines with recurring templates, for roots that each fit in a single task."""
    # Serialize keys as JSON, because pandas would round large ids in a column that contains nulls.
    return (
        _with_masked_tokens(
            lines.repartition("root").sortWithinPartitions("root"), "line"
        )
        .withColumn("masked", F.array_join("tokens", " "))
        .select(
            "root", "leaf", F.to_json("key").alias("key"), "number", "line", "masked"
        )
        .mapInPandas(
            partial(_mine_roots, tree=tree), "key string, number int, template string"
        )
        .withColumn("key", F.from_json("key", KEY_TYPE))
    )


def _find_frequent_lines(
    lines: DataFrame, tree: TemplateTreeConfig, task_bytes: int
) -> DataFrame:
    """Return lines whose template occurs in at least ``min_documents`` documents."""
    estimated_bytes = F.sum(F.octet_length("line") + _BYTES_PER_ROW)
    lines = lines.withColumn("root", F.col("leaf"))
    matched_dfs = []
    small_root_dfs = []
    while True:
        roots = spill(
            lines.groupBy("root")
            .agg(
                F.count("*").alias("count"),
                (estimated_bytes > task_bytes).alias("large"),
            )
            .where(F.col("count") >= tree.min_documents)
            .drop("count")
        )
        flagged = join_dimension(lines, roots, "root")
        small_root_dfs.append(flagged.where("NOT large").drop("large"))
        if roots.where("large").isEmpty():
            matched_dfs.append(
                _mine_in_tasks(reduce(DataFrame.unionByName, small_root_dfs), tree)
            )
            return spill(reduce(DataFrame.unionByName, matched_dfs))
        matched, lines = _run_mining_pass(
            spill(flagged.where("large").drop("large")), tree
        )
        matched_dfs.append(spill(matched))


def _bigram_hashes() -> Column:
    left_tokens, right_tokens = (
        F.slice("tokens", start, F.size("tokens") - 1) for start in (1, 2)
    )
    return F.array_distinct(
        F.zip_with(
            left_tokens, right_tokens, lambda left, right: F.xxhash64(left, right)
        )
    )


def _compute_bigram_overlap(text_pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compute the bigram overlap for each pair of text hashes, ``one`` and ``other``.

    ``shared`` is the size of the intersection and ``shorter`` the size of the smaller bigram set.
    """
    text_hashes = spill(
        text_pairs.selectExpr("explode(array(one, other)) AS text_hash").distinct()
    )
    candidate_texts = join_dimension(
        texts.select("key.text_hash", "text"), text_hashes, "text_hash"
    ).distinct()
    tokenized = _with_masked_tokens(candidate_texts, "text")
    bigrams = spill(tokenized.select("text_hash", _bigram_hashes().alias("pairs")))
    with_left_bigrams = join_dimension(
        text_pairs.distinct(), bigrams.toDF("one", "of_one"), "one"
    )
    return join_dimension(
        with_left_bigrams, bigrams.toDF("other", "of_other"), "other"
    ).selectExpr(
        "one",
        "other",
        "size(array_intersect(of_one, of_other)) AS shared",
        "least(size(of_one), size(of_other)) AS shorter",
    )


def _find_infrequent_long_lines(
    lines: DataFrame, texts: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Return long lines that recur in fewer than ``min_documents`` documents.

    This limit bounds the number of text pairs compared per line.
    """
    long_lines = spill(
        _with_masked_tokens(lines, "line")
        .where(F.size(F.array_remove("tokens", WILDCARD)) >= tree.long_line_words)
        .select("key", "number", F.array_join("tokens", " ").alias("template"))
        .withColumn("kind", _digest("template"))
    )
    infrequent_digests = spill(
        long_lines.groupBy("kind")
        .agg(
            F.count_distinct("key").alias("n_documents"),
            F.expr("min(key.text_hash) < max(key.text_hash) AS texts_differ"),
        )
        .where(
            F.col("n_documents").between(
                tree.min_long_line_documents, tree.min_documents - 1
            )
        )
        .where("texts_differ")
        .select("kind")
    )
    text_pairs = spill(
        join_dimension(long_lines, infrequent_digests, "kind")
        .withColumn("tokens", F.split("template", " "))
        .groupBy("kind", F.size(_bigram_hashes()).alias("own"))
        .agg(F.collect_set("key.text_hash").alias("texts"))
        .withColumn("one", F.explode("texts"))
        .select("kind", "own", "one", F.explode("texts").alias("other"))
        .where("one < other")
    )
    boilerplate_digests = spill(
        text_pairs.join(
            spill(_compute_bigram_overlap(text_pairs.select("one", "other"), texts)),
            ["one", "other"],
        )
        .where(F.expr("shared - own") < tree.copy_share * F.expr("shorter - own"))
        .select("kind")
        .distinct()
    )
    return join_dimension(long_lines, boilerplate_digests, "kind").drop("kind")


def _find_recurring_lines(
    texts: DataFrame, tree: TemplateTreeConfig, task_bytes: int
) -> DataFrame:
    """Return ``key``, ``number`` and ``template`` for every line with a recurring template."""
    min_lines = min(tree.min_documents, tree.min_long_line_documents)
    candidates = _filter_by_leaf_size(_explode_lines(texts, tree), min_lines)
    frequent = _find_frequent_lines(candidates, tree, task_bytes)
    infrequent = _find_infrequent_long_lines(candidates, texts, tree)
    return frequent.unionByName(
        infrequent.join(frequent, ["key", "number"], "left_anti")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.transform(retained_indices, lambda index: lines[index])

    # Bind the lines to a lambda argument so the text is split once, not once per retained line.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), filter_lines)[0], "\n"
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    task_bytes: int = TASK_BYTES,
) -> LineRemovalResult:
    """Remove lines that match a recurring template from all documents.

    ``documents`` has each row's ``doc_id``, remaining ``text``, ``n_lines`` and ``n_dropped``.
    ``templates`` has each recurring ``template`` with its ``n_documents`` and ``n_lines``.
    ``task_bytes`` caps the size of a root mined in a single task and does not affect the result.

    Lines are split on line feeds, and blank lines are always kept. Null text is treated as empty
    and has no lines; texts and lines are never truncated. Duplicate rows count as one document and
    get the same result, while identical texts with different ids count separately. Null ids pass
    through, empty input gives empty output, and columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    texts = docs.select(document_key(), sanitize_text())
    recurring_lines = _find_recurring_lines(texts, tree, task_bytes)
    templates = recurring_lines.groupBy("template").agg(
        F.count_distinct("key").alias("n_documents"), F.count("*").alias("n_lines")
    )
    lines_to_drop = spill(
        recurring_lines.groupBy("key").agg(F.collect_list("number").alias("dropped"))
    )
    text = F.col("text")
    line_numbers = F.col("dropped")
    documents = join_dimension(texts, lines_to_drop, "key", how="left").select(
        "key.doc_id",
        F.when(line_numbers.isNull(), text)
        .otherwise(_remove_lines(text, line_numbers))
        .alias("text"),
        F.expr("bigint(IF(text = '', 0, size(split(text, '\\n')))) AS n_lines"),
        F.expr("bigint(coalesce(array_size(dropped), 0)) AS n_dropped"),
    )
    return LineRemovalResult(documents, templates)
