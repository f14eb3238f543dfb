"""Corpus sampling to match target token proportions by source, language and topic at once.

Tokens are counted per cell, which is one combination of the three. Iterative proportional fitting
(raking) then scales the cells' sampling rates to each margin in turn until all margins converge
(Deming and Stephan, 1940). Sampling is without replacement, so a cell with a rate of 1 or more is
saturated: all of its documents are selected.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.functions.draws import RowRandom
from tillhouse.llm.expressions import (
    WORD_PATTERN,
    find_all_matches,
    with_columns_evaluated_once,
)
from tillhouse.operators.joins import materialize_with_stats, prepare_skew_join
from tillhouse.operators.windows import running_sum, range_partitioned_window
from tillhouse.workspace import Workspace

Target = Mapping[str, float] | float

_ITERATIONS_PER_CHECK = 4
_CELLS_PER_TASK = 200_000
# Without a cap, conflicting margins would make the rates of saturated cells diverge.
_MAX_RATE = 1e9


@dataclass(frozen=True)
class Mixture:
    """Target distribution and token budget for a sample.

    ``targets`` has an entry for each column to balance. An entry is either a mapping of values to
    weights, where unlisted values and null get zero weight, or an exponent. With an exponent, each
    value is weighted by its token count to that power, so 1 preserves the proportions and 0 makes
    them uniform. ``budget`` is the fraction of all tokens to sample. A value with too few tokens
    is sampled in full, and its shortfall is redistributed to the other values.
    """

    targets: Mapping[str, Target]
    budget: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 40

    def __post_init__(self) -> None:
        if not self.targets or not 0 < self.budget <= 1:
            raise ValueError(
                "A mixture needs a target, and a budget above 0 and up to 1."
            )


FLATTENED_MIXTURE = Mixture({"source": 0.5, "lang": 0.5, "topic": 0.5})


def vocabulary_topic(text: Column | str, n_topics: int = 8) -> Column:
    """Return a MinHash bucket of the text's long words as a proxy topic for unlabelled corpora.

    Texts that share more long words are more likely to share a topic. Returns null if the text
    has no long words.
    """
    hashes = F.transform(
        find_all_matches(text, r"\p{L}{7,}"), lambda word: F.xxhash64(word)
    )
    return F.pmod(F.array_min(hashes), F.lit(n_topics)).cast("int")


def mix(
    docs: DataFrame, mixture: Mixture = FLATTENED_MIXTURE, seed: int = 0
) -> DataFrame:
    """Add ``n_tokens``, the calibrated ``probability`` and a ``sampled`` flag to every row.

    Tokens are whitespace-separated words. The random draw depends only on the seed, ``doc_id`` and
    ``text``, so duplicate rows get the same result. Null is treated as a regular value in the
    balanced columns. Null or empty text has probability 0. Existing columns with the output names
    are overwritten.
    """
    docs_with_counts = with_columns_evaluated_once(
        docs.drop("probability", "sampled"),
        n_tokens=F.size(find_all_matches("text", WORD_PATTERN)).cast("long"),
    )
    # An array join key is null-safe because null elements compare as equal.
    cell_key = F.array(
        *(docs_with_counts[name].cast("string") for name in mixture.targets)
    )
    cells = docs_with_counts.groupBy(cell_key.alias("cell")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    rates = rake(cells, mixture)
    probability = F.when(docs_with_counts["n_tokens"] > 0, rates["rate"]).otherwise(0.0)
    is_sampled = (
        RowRandom(seed, docs_with_counts["doc_id"], docs_with_counts["text"]).fraction(
            "mix"
        )
        < probability
    )
    return docs_with_counts.join(rates, cell_key == rates["cell"], "left").select(
        docs_with_counts["*"],
        probability.alias("probability"),
        is_sampled.alias("sampled"),
    )


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit a sampling ``rate`` for each ``cell`` with a positive ``tokens`` count.

    A cell is an array with a value for each of the mixture's columns. If the margins cannot all be
    met, warn and return the rates after ``max_sweeps``. Fitting runs in a single task only if the
    cell count is small, which affects the query plan but not the rates.
    """
    margins = [*range(len(mixture.targets))] * _ITERATIONS_PER_CHECK
    with Workspace(cells.sparkSession) as workspace:
        cells = workspace.store(cells.filter("tokens > 0"))
        n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        budget = mixture.budget * (total_tokens or 0)
        fitted = workspace.store(_with_targets(cells, mixture, budget))
        if n_cells <= _CELLS_PER_TASK:
            scaling_steps = [partial(_scale_in_one_task, margins=margins)]
        else:
            scaling_steps = [
                partial(_scale_by_join, margin=margin) for margin in margins
            ]
        for _ in range(0, mixture.max_sweeps, _ITERATIONS_PER_CHECK):
            for scale in scaling_steps:
                previous, fitted = fitted, workspace.store(scale(fitted))
                workspace.discard(previous)
            max_error = _max_margin_error(fitted)
            if max_error <= mixture.tolerance * budget:
                break
        else:
            warnings.warn(
                f"A margin is off by {max_error / budget:.2%} of the sample.",
                stacklevel=2,
            )
        return materialize_with_stats(
            fitted.select("cell", F.least("rate", F.lit(1.0)).alias("rate"))
        )


def _with_targets(cells: DataFrame, mixture: Mixture, budget: float) -> DataFrame:
    """Add an initial ``rate`` and the token ``targets`` for each of the cell's values."""
    cell_values = cells.select("*", F.posexplode("cell").alias("margin", "value"))
    cell_values = cell_values.withColumn("value", F.array("value"))
    weights = F.array(*map(_target_weight, mixture.targets.values()))
    marginals = (
        cell_values.groupBy("margin", "value")
        .agg(F.sum("tokens").alias("available"))
        .withColumn("weight", weights[F.col("margin")])
        .filter("weight > 0")
    )
    target = F.struct("margin", F.coalesce("target", F.lit(0.0)).alias("target"))
    return (
        cell_values.join(
            _allocate_budget(marginals, budget), ["margin", "value"], "left"
        )
        .groupBy("cell", "tokens")
        .agg(F.sort_array(F.collect_list(target))["target"].alias("targets"))
        .withColumn("rate", F.lit(float(mixture.budget)))
    )


def _target_weight(target: Target) -> Column:
    if isinstance(target, Mapping):
        return F.try_element_at(
            typed_literal(dict(target), "map<string,double>"), F.col("value")[0]
        )
    return F.pow("available", F.lit(target))


def _allocate_budget(marginals: DataFrame, budget: float) -> DataFrame:
    """Allocate the budget by weight within each margin, capped at each value's available tokens.

    This is water-filling. Each cutoff assumes that the values with the fewest tokens per unit of
    weight are saturated, which determines the allocation per unit of weight for the rest. Incorrect
    cutoffs underestimate that allocation, so the maximum is the correct one.
    """
    ranked = range_partitioned_window(
        marginals,
        by=["margin"],
        order=[(F.col("available") / F.col("weight")).desc(), "value"],
        ample_tokens=running_sum(F.col("available")),
        ample_weight=running_sum(F.col("weight")),
    )
    totals = marginals.groupBy("margin").agg(F.sum("available").alias("total"))
    tokens_per_weight = (budget - F.col("total") + F.col("ample_tokens")) / F.col(
        "ample_weight"
    )
    # Both broadcast tables have only one row per margin.
    cutoffs = ranked.join(F.broadcast(totals), "margin")
    unit_allocations = cutoffs.groupBy("margin").agg(
        F.max(tokens_per_weight).alias("unit")
    )
    target = F.least("available", F.col("unit") * F.col("weight")).alias("target")
    return marginals.join(F.broadcast(unit_allocations), "margin").select(
        "margin", "value", target
    )


def _scale_in_one_task(fitted: DataFrame, margins: list[int]) -> DataFrame:
    """Scale a small set of cells to each margin in turn, without a shuffle."""
    fitted = fitted.coalesce(1)
    for margin in margins:
        value_window = Window.partitionBy(F.col("cell")[margin])
        totals = (total.over(value_window) for total in _expected_token_aggregates())
        fitted = fitted.withColumn("rate", _scaled_rate(margin, *totals))
    return fitted


def _scale_by_join(fitted: DataFrame, margin: int) -> DataFrame:
    """Scale any number of cells to one margin, without sending all a value's cells to one task."""
    keyed = fitted.withColumn("value", F.slice("cell", margin + 1, 1))
    expected_tokens, unsaturated_tokens = _expected_token_aggregates()
    totals = keyed.groupBy("value").agg(
        expected_tokens.alias("drawn"), unsaturated_tokens.alias("unfilled")
    )
    rate = _scaled_rate(margin, F.col("drawn"), F.col("unfilled"))
    joined = keyed.join(prepare_skew_join(totals, "value"), "value")
    return joined.withColumn("rate", rate).select(*fitted.columns)


def _expected_token_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the expected tokens from all cells and from unsaturated cells."""
    expected_tokens = F.col("tokens") * F.least("rate", F.lit(1.0))
    return F.sum(expected_tokens), F.sum(F.when(F.col("rate") < 1, expected_tokens))


def _scaled_rate(
    margin: int, expected_tokens: Column, unsaturated_tokens: Column
) -> Column:
    """Scale the rate towards the margin's target. Only unsaturated cells can cover a shortfall."""
    residual = F.col("targets")[margin] - expected_tokens
    adjustable_tokens = F.when(residual > 0, unsaturated_tokens).otherwise(
        expected_tokens
    )
    factor = 1 + F.coalesce(F.try_divide(residual, adjustable_tokens), F.lit(0.0))
    return F.least(F.col("rate") * factor, F.lit(_MAX_RATE))


def _max_margin_error(fitted: DataFrame) -> float:
    """Return the maximum absolute error, in tokens, across all values of all margins."""
    cell_values = fitted.select("*", F.posexplode("cell").alias("margin", "value"))
    expected_tokens, _ = _expected_token_aggregates()
    abs_error = F.abs(F.max(F.col("targets")[F.col("margin")]) - expected_tokens).alias(
        "gap"
    )
    return (
        cell_values.groupBy("margin", "value")
        .agg(abs_error)
        .agg(F.max("gap"))
        .first()[0]
        or 0.0
    )
