"""Sample a corpus to target token proportions using iterative proportional fitting.

Documents are aggregated into cells, one per combination of source, language and topic. Raking
(Deming and Stephan 1940) scales the cells' sampling rates to each marginal in turn until all are
met. A cell is capped at its available tokens; other cells in the same levels cover the shortfall.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillwise.distributed.joins import fits_in_broadcast, join_dimension
from tillwise.distributed.workspace import materialize, spill
from tillwise.llm.corpus import (
    WORD_PATTERN,
    deterministic_uniform,
    row_struct,
    sanitize_text,
)

TOPICS = 8

_CONTENT_WORD_CHARS = 7


@dataclass(frozen=True)
class Marginal:
    """Target token distribution over the levels of one dimension.

    Levels are the values of column ``name``, or of ``expression`` if given, including null.
    ``weights`` sets their relative shares, and omitted levels are not sampled. By default, shares
    are proportional to token count raised to ``exponent``: 1 preserves them, 0 makes them uniform.
    """

    name: str
    weights: Mapping[object, float] | None = None
    exponent: float = 0.7
    expression: Column | None = None

    def __post_init__(self) -> None:
        if self.weights is not None and not all(
            weight >= 0 for weight in self.weights.values()
        ):
            raise ValueError(f"the weights of {self.name} must not be negative")

    def level(self) -> Column:
        return (F.col(self.name) if self.expression is None else self.expression).alias(
            self.name
        )

    def weight(self, level: Column, token_count: Column) -> Column:
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        cases = [
            F.when(level.eqNullSafe(value), float(weight))
            for value, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Config for sampling ``token_share`` of the tokens, matching marginals within ``tolerance``.

    Sampling is without replacement, so a level with too few tokens is included in full and its
    shortfall is redistributed. Conflicting marginals stop after ``max_sweeps`` with a warning.
    """

    marginals: Sequence[Marginal]
    token_share: float = 0.5
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 30


def hash_topic_bucket(num_topics: int = TOPICS) -> Column:
    """Assign a pseudo-topic to unlabelled text by bucketing the MinHash of its long words.

    Texts with more long words in common are more likely to share a bucket. Null if there are none.
    """
    long_words = F.regexp_extract_all(
        sanitize_text(), F.lit(rf"\p{{L}}{{{_CONTENT_WORD_CHARS},}}"), 0
    )
    return F.pmod(
        F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))), num_topics
    )


def build_balanced_mixture() -> Mixture:
    """Build a mixture that downweights large sources, languages and topics, but is not uniform."""
    topic = Marginal("topic", expression=hash_topic_bucket())
    return Mixture([Marginal("source"), Marginal("lang"), topic])


def _assign_cells(docs: DataFrame, mixture: Mixture) -> DataFrame:
    return docs.select(
        row_struct(),
        F.struct(*[marginal.level() for marginal in mixture.marginals]).alias("cell"),
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("n_tokens"),
        deterministic_uniform(mixture.seed, "doc_id", "text").alias("draw"),
    )


def _solve_tokens_per_weight(levels: DataFrame, token_budget: float) -> float:
    """Find the weight multiplier that fills the budget, capping each level at its token count."""
    factor, prev_capped_count = 0.0, None
    while True:
        has_capacity = F.col("weight") * factor < F.col("held")
        remaining_budget = token_budget - F.sum(
            F.when(has_capacity, 0).otherwise(F.col("held"))
        )
        next_factor = remaining_budget / F.sum(F.when(has_capacity, F.col("weight")))
        next_factor, capped_count = levels.agg(
            next_factor, F.count_if(~has_capacity)
        ).first()
        if next_factor is None or capped_count == prev_capped_count:
            return factor
        factor = max(factor, next_factor)
        prev_capped_count = capped_count


def _with_targets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Drop zero-weight cells and add ``target_i``, the token target of their level in marginal i.

    ``rate`` is the initial sampling rate for raking. It is infinite for levels included in full.
    """
    token_budget = mixture.token_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for marginal in mixture.marginals:
        cells = cells.filter(
            marginal.weight(F.col("cell")[marginal.name], F.col("tokens")) > 0
        )
    cells_with_targets = cells.withColumn("rate", F.lit(float(mixture.token_share)))
    for index, marginal in enumerate(mixture.marginals):
        level = F.struct(F.col("cell")[marginal.name].alias("value")).alias(
            f"level_{index}"
        )
        weight = marginal.weight(F.col(f"level_{index}.value"), F.col("held"))
        levels = cells.groupBy(level).agg(F.sum("tokens").alias("held"))
        levels = spill(levels.withColumn("weight", weight))
        allocated_tokens = F.col("weight") * _solve_tokens_per_weight(
            levels, token_budget
        )
        targets = levels.select(
            f"level_{index}",
            F.least(allocated_tokens, "held").alias(f"target_{index}"),
            F.when(allocated_tokens >= F.col("held"), math.inf).alias("least_rate"),
        )
        cells_with_targets = (
            join_dimension(
                cells_with_targets.select("*", level), targets, f"level_{index}"
            )
            .withColumn("rate", F.greatest("rate", "least_rate"))
            .drop("least_rate")
        )
    return cells_with_targets


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit a sampling ``probability`` per ``cell`` from a materialized table of cell ``tokens``."""
    cells = spill(_with_targets(cells, mixture))
    marginal_indices = range(len(mixture.marginals))
    can_broadcast = [
        fits_in_broadcast(cells.groupBy(f"level_{index}").count())
        for index in marginal_indices
    ]
    probability = F.least("rate", F.lit(1.0))

    def scale_to_marginal(df: DataFrame, index: int) -> DataFrame:
        expected_tokens = F.sum(F.col("tokens") * probability).alias("reached")
        totals = df.groupBy(f"level_{index}").agg(expected_tokens)
        factor = F.coalesce(F.try_divide(f"target_{index}", "reached"), F.lit(1.0))
        relative_error = F.when((factor < 1) | (probability < 1), F.abs(factor - 1))
        return (
            df.join(
                F.broadcast(totals) if can_broadcast[index] else totals,
                f"level_{index}",
            )
            .withColumns(
                {
                    "gap": F.greatest("gap", relative_error),
                    "rate": F.col("rate") * factor,
                }
            )
            .drop("reached")
        )

    for _ in range(mixture.max_sweeps):
        scaled_cells = reduce(
            scale_to_marginal, marginal_indices, cells.withColumn("gap", F.lit(0))
        )
        observation = Observation()
        cells = materialize(
            scaled_cells.observe(observation, F.max("gap").alias("gap"))
        )
        if (observation.get.get("gap") or 0) <= mixture.tolerance:
            break
    else:
        warnings.warn(
            f"the marginals are not met after {mixture.max_sweeps} sweeps", stacklevel=2
        )
    return cells.select("cell", probability.alias("probability"))


def _with_sampling_decision(docs: DataFrame, mixture: Mixture) -> DataFrame:
    docs_with_cells = _assign_cells(docs, mixture)
    cells = spill(
        docs_with_cells.groupBy("cell")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    return (
        join_dimension(docs_with_cells, rake(cells, mixture), "cell", how="left")
        .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
        .withColumn("selected", F.col("draw") < F.col("probability"))
    )


def build_sampling_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, ``cell``, ``n_tokens``, ``probability`` and ``selected`` for each row.

    Tokens are split on ASCII whitespace, with no limit on text length. Only the cells are shuffled.
    Null text is treated as empty: it has no tokens and gets its cell's probability, which is 0 if
    the whole cell has no tokens. Sampling uses a hash of id and text, so duplicate rows get the
    same decision. Null ids are preserved and empty input yields empty output. Columns not used by
    any marginal are ignored.
    """
    return _with_sampling_decision(docs, mixture).select(
        "row.doc_id", "cell", "n_tokens", "probability", "selected"
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows ``build_sampling_plan`` selects, keeping all columns regardless of name."""
    return _with_sampling_decision(docs, mixture).filter("selected").select("row.*")
