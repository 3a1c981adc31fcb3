"""Iterative proportional fitting of sampling probabilities to three marginals (Deming and Stephan, 1940).

A cell's probability is the product of its source, language and topic factors, capped at 1. Sources can have very high
cardinality (e.g. web domains), so their cells stay distributed: in each iteration the executors fit the source factors
and aggregate tokens by language and topic, and only those two small sets of factors are fitted on the driver.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, least, sort_array, struct, when

from airtally.folders import ScratchFolder
from airtally.llm.arrays import to_numpy
from airtally.llm.batches import Columns, map_batches

DIMENSIONS = ("source", "lang", "topic")
MAX_LEVELS = 1000
MAX_ITERATIONS = 100
TOLERANCE = 1e-4

# Keeps factors from growing without bound when targets conflict.
_MAX_FACTOR = 1e9


@dataclass(frozen=True)
class Mixture:
    """The target data mixture: the ``fraction`` of tokens to sample and the weight of each source, language and topic.

    Weights need not sum to 1, and omitted levels get zero weight. If a dimension has no weights, each level is weighted
    by its token count to the power ``flattening``: 1 preserves the corpus proportions and 0 weights levels uniformly.
    """

    source: Mapping[str, float] | None = None
    lang: Mapping[str, float] | None = None
    topic: Mapping[str, float] | None = None
    fraction: float = 0.5
    flattening: float = 0.5

    def __post_init__(self) -> None:
        weights = [
            weight
            for dimension in DIMENSIONS
            for weight in (getattr(self, dimension) or {}).values()
        ]
        if not 0 < self.fraction <= 1 or min(weights, default=0) < 0:
            raise ValueError(
                "expected a fraction above 0 and up to 1, and no negative weight"
            )


def rake(cells: DataFrame, mixture: Mixture, scratch: ScratchFolder) -> DataFrame:
    """Fit a document sampling ``probability`` for each cell, given its ``DIMENSIONS`` and a positive ``tokens`` count.

    A level with too few tokens to meet its target is kept in full, and the shortfall is redistributed within its
    dimension. Conflicting targets emit a warning and are met as closely as the corpus allows, prioritizing sources.
    """
    source_cells = sort_array(collect_list(struct("lang", "topic", "tokens"))).alias(
        "cells"
    )
    sources = cells.groupBy("source").agg(F.sum("tokens").alias("tokens"), source_cells)
    sources, budget = _with_targets(
        scratch.keep(_with_weights(sources, "source", mixture)), mixture.fraction
    )
    languages, topics = (
        _Marginal(cells, dimension, mixture, budget) for dimension in ("lang", "topic")
    )

    error = np.inf
    for _ in range(MAX_ITERATIONS):
        compute_weights = partial(
            _compute_cell_weights, languages=languages, topics=topics
        )
        cell_weights = map_batches(
            sources, compute_weights, "lang int, topic int, tokens long, weight double"
        )
        totals = (
            cell_weights.groupBy("lang", "topic", col("weight") < col("tokens"))
            .sum("tokens", "weight")
            .toArrow()
        )
        lang, topic, _, tokens, weight = (
            column.to_numpy() for column in totals.columns
        )
        expected_tokens = np.minimum(weight, tokens)
        prev_error = error
        error = languages.miss(lang, expected_tokens) + topics.miss(
            topic, expected_tokens
        )
        if error <= TOLERANCE * budget or abs(prev_error - error) <= error / 1000:
            break
        topics.refit(topic, tokens, weight * languages.refit(lang, tokens, weight))
    if error > budget / 100:
        warnings.warn(
            "the corpus cannot meet all targets at once; a smaller fraction may help",
            stacklevel=2,
        )

    compute_probabilities = partial(
        _compute_probabilities, languages=languages, topics=topics
    )
    return map_batches(
        sources,
        compute_probabilities,
        "source string, lang string, topic string, probability double",
    )


def solve_capped_factors(
    levels: np.ndarray, tokens: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve for each level's factor so that ``min(factor * weights, tokens)`` over its cells sums to its target.

    Each iteration caps the saturated cells and redistributes the remaining target, until no more cells saturate.
    """
    factors = np.zeros(len(targets))
    is_capped = np.zeros(len(levels), bool)
    while True:
        remaining = targets - np.bincount(
            levels[is_capped], tokens[is_capped], len(targets)
        )
        uncapped_weight = np.bincount(
            levels[~is_capped], weights[~is_capped], len(targets)
        )
        factors = np.maximum(
            factors,
            np.divide(
                remaining,
                uncapped_weight,
                out=np.zeros(len(targets)),
                where=uncapped_weight > 0,
            ),
        )
        is_now_capped = factors[levels] * weights >= tokens
        if np.array_equal(is_now_capped, is_capped):
            return factors
        is_capped = is_now_capped


class _Marginal:
    """The language or topic marginal: its levels, target token counts and current scaling factors."""

    def __init__(
        self, cells: DataFrame, dimension: str, mixture: Mixture, budget: float
    ) -> None:
        totals = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
        rows = sorted(
            _with_weights(totals, dimension, mixture)
            .select(dimension, "tokens", "weight")
            .take(MAX_LEVELS + 1)
        )
        if len(rows) > MAX_LEVELS:
            raise ValueError(
                f"{dimension} has more than {MAX_LEVELS} values; only sources may be that many"
            )
        tokens = np.array([row.tokens for row in rows])
        weights = np.array([row.weight for row in rows])
        self.names = [row[dimension] for row in rows]
        scale = solve_capped_factors(
            np.zeros(len(rows), int), tokens, weights, np.array([budget])
        )
        self.targets = np.minimum(scale * weights, tokens)
        self.factors = np.sign(self.targets)

    def levels_of(self, names: pa.Array) -> np.ndarray:
        return to_numpy(pc.index_in(names, pa.array(self.names, names.type)))

    def refit(
        self, levels: np.ndarray, tokens: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Update the factors to match the targets and return the multiplier for each cell's weight."""
        scales = solve_capped_factors(levels, tokens, weights, self.targets)
        scales = np.minimum(scales, _MAX_FACTOR / np.maximum(self.factors, 1))
        self.factors = self.factors * scales
        return scales[levels]

    def miss(self, levels: np.ndarray, expected_tokens: np.ndarray) -> float:
        return np.abs(
            np.bincount(levels, expected_tokens, len(self.targets)) - self.targets
        ).sum()


def _with_weights(totals: DataFrame, dimension: str, mixture: Mixture) -> DataFrame:
    weights = getattr(mixture, dimension)
    if weights is None:
        return totals.withColumn("weight", F.pow("tokens", mixture.flattening))
    weight_lookup = [(name, float(weight)) for name, weight in weights.items()]
    weight_lookup = totals.sparkSession.createDataFrame(
        weight_lookup, f"{dimension} string, weight double"
    )
    return totals.join(weight_lookup, dimension, "left").fillna({"weight": 0.0})


def _with_targets(sources: DataFrame, fraction: float) -> tuple[DataFrame, float]:
    """Return ``sources`` with a ``target`` token count, and the sum of the targets.

    This is the distributed equivalent of ``solve_capped_factors`` for a single, very large level.
    """
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= col("tokens")
        sums = sources.agg(
            F.sum("tokens"),
            F.sum(when(is_capped, col("tokens"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        tokens, capped_tokens, uncapped_weight = (value or 0 for value in sums.first())
        if not uncapped_weight or (
            fraction * tokens - capped_tokens
        ) / uncapped_weight <= scale * (1 + 1e-9):
            return (
                sources.withColumn("target", least(col("weight") * scale, "tokens")),
                capped_tokens + uncapped_weight * scale,
            )
        scale = (fraction * tokens - capped_tokens) / uncapped_weight


def _fit_sources(
    sources: pa.RecordBatch, languages: _Marginal, topics: _Marginal
) -> tuple[np.ndarray, ...]:
    """Fit the source factors and return each cell's source, language and topic indices, token count and weight."""
    lang, topic, tokens = sources["cells"].flatten().flatten()
    source = to_numpy(pc.list_parent_indices(sources["cells"]))
    tokens = to_numpy(tokens)
    lang = languages.levels_of(lang)
    topic = topics.levels_of(topic)
    weights = tokens * languages.factors[lang] * topics.factors[topic]
    factors = solve_capped_factors(source, tokens, weights, to_numpy(sources["target"]))
    return source, lang, topic, tokens, weights * factors[source]


def _compute_cell_weights(
    sources: pa.RecordBatch, languages: _Marginal, topics: _Marginal
) -> Columns:
    _, lang, topic, tokens, weights = _fit_sources(sources, languages, topics)
    return {
        "lang": lang,
        "topic": topic,
        "tokens": tokens,
        "weight": weights,
        "kept": np.minimum(weights, tokens),
    }


def _compute_probabilities(
    sources: pa.RecordBatch, languages: _Marginal, topics: _Marginal
) -> Columns:
    source, _, _, tokens, weights = _fit_sources(sources, languages, topics)
    lang, topic, _ = sources["cells"].flatten().flatten()
    probability = np.minimum(weights / tokens, 1)
    return {
        "source": sources["source"].take(source),
        "lang": lang,
        "topic": topic,
        "probability": probability,
    }
