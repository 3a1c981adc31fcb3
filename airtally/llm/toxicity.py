"""Toxicity scoring using a weighted finite-state grammar and a lexicon learned from labels.

A clause's score is the sum of term severity times grammar weight over its matches. A document's log-odds of being
toxic are the sum of its clause scores plus a length-adjusted intercept.
"""

from __future__ import annotations

import warnings
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    lit,
    size,
    xxhash64,
)

from airtally.folders import scratch_scope
from airtally.llm.arrays import (
    lengths_to_offsets,
    distinct_pairs,
    offsets_to_row_indices,
    concat_ranges,
    to_numpy,
)
from airtally.llm.batches import Columns, map_batches, with_batch_columns
from airtally.llm.documents import valid_utf8_text, written_steps
from airtally.llm.jaccard import group_near_duplicates
from airtally.llm.toxic_grammar import (
    INSULTS,
    tokenize_clauses,
    find_matches,
    extract_stems,
)
from airtally.llm.words import TokenizedTexts

MAX_EXAMPLES = 40_000

# A stem is added to the lexicon if its weighted toxic example count reaches MIN_SUPPORT and its gain exceeds MIN_GAIN.
MIN_SUPPORT, MIN_GAIN = 2.0, 1.0

# Priors: abuse is rare, and a single plain insult or threat is enough to make a text toxic.
PRIOR_BASE = -4.0
PRIOR_SEVERITY = 7.0
PRIOR_DEVIATION = 1.5

_STEM_LENGTHS = (4, 5, 6, 7, 8, 24)
_SCORE_SCHEMA = (
    "score double, toxic_clauses array<struct<clause: string, score: double>>"
)
_STEM_COUNT_SCHEMA = "stem string, holders array<int>, clean long"
_FEATURE_SCHEMA = "toxic boolean, length double, terms array<int>, weights array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems and their ``severities``, with the threat severity last. The default model is English-only."""

    insults: tuple[str, ...] = tuple(f"{word} " for word in INSULTS)
    severities: tuple[float, ...] = (PRIOR_SEVERITY,) * (len(INSULTS) + 1)
    base: float = PRIOR_BASE
    per_length: float = 0.0


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format. The last row and last column must each have at least one entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn additional insults in any language and fit all severities from ``labels`` (``doc_id``, 0/1 ``toxic``).

    At most ``max_examples`` labelled texts are sampled by hash. Label rows containing a null are ignored. Identical
    texts are deduplicated and treated as toxic if their labels conflict. Near-duplicates with the same label are also
    deduplicated. The number of learned stems is unbounded. If either class is missing, warn and return the default
    model.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    with scratch_scope(docs.sparkSession), written_steps(docs.sparkSession) as scratch:
        sampled_labels = scratch.keep(
            doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        )
        examples = docs.select("doc_id", valid_utf8_text()).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples = scratch.keep(
            examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        # A doc_id may map to many texts, so apply the limit to the texts as well.
        hash_cutoff = (
            examples.select(xxhash64("text").alias("draw"))
            .orderBy("draw")
            .limit(max_examples)
            .agg(F.max("draw"))
        )
        examples = examples.filter(xxhash64("text") <= lit(hash_cutoff.first()[0]))

        if examples.select("toxic").distinct().count() < 2:
            warnings.warn(
                "the labels lack toxic or clean examples, so the default model is used",
                stacklevel=2,
            )
            return ToxicityModel()
        examples = scratch.keep(_deduplicate_examples(examples))
        learned_stems, duplicate_ids = _learn_insults(examples)
        # Fuzzy duplicates also bias the odds and severities, so drop them and recompute the counts.
        while len(duplicate_ids):
            duplicates = docs.sparkSession.createDataFrame(
                pa.table({"doc_id": duplicate_ids})
            )
            examples = examples.join(broadcast(duplicates), "doc_id", "left_anti")
            learned_stems, duplicate_ids = _learn_insults(examples)
        insults = (*ToxicityModel.insults, *learned_stems)
        table = map_batches(
            examples, partial(_extract_features, insults=insults), _FEATURE_SCHEMA
        ).toArrow()

    is_toxic = table["toxic"].to_numpy()
    all_rows = np.arange(len(table))
    n_terms = len(insults) + 1
    (rows, terms), (_, weights) = _flatten_lists(table["terms"]), _flatten_lists(
        table["weights"]
    )
    features = _SparseMatrix(
        np.concatenate([rows, all_rows, all_rows]),
        np.concatenate([terms, np.repeat([n_terms, n_terms + 1], len(table))]),
        np.concatenate([weights, np.ones(len(table)), table["length"].to_numpy()]),
    )
    prior = np.append(_log_lifts(rows, terms, n_terms, is_toxic), [PRIOR_BASE, 0])
    prior[: len(INSULTS)] = prior[len(insults)] = PRIOR_SEVERITY
    *severities, intercept, length_coef = _fit_logistic_regression(
        features, is_toxic, prior
    ).tolist()
    return ToxicityModel(
        insults,
        tuple(max(severity, 0.0) for severity in severities),
        intercept,
        min(length_coef, 0.0),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``toxic_clauses``, both based only on each document's full text.

    A null or empty text gets no clauses and the model's base score. Rows are scored independently.
    """
    return with_batch_columns(
        docs, partial(_score_batch, model=model), _SCORE_SCHEMA, valid_utf8_text()
    )


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> Columns:
    tokens = tokenize_clauses(batch["text"])
    matches = find_matches(tokens, model.insults)
    scores = matches.weights * np.array(model.severities)[matches.terms]
    clause_scores = Counter()
    clauses = [[] for _ in range(len(batch))]
    for row, start, stop, score in zip(
        matches.rows, matches.clause_starts, matches.clause_stops, scores
    ):
        clause_scores[row, start, stop] += score
    for (row, start, stop), score in (+clause_scores).items():
        clauses[row].append(
            (
                " ".join(to_numpy(tokens.vocabulary.take(tokens.codes[start:stop]))),
                score,
            )
        )
    log_odds = (
        model.base
        + model.per_length * _length_feature(tokens)
        + np.bincount(matches.rows, scores, len(batch))
    )
    return {"score": _sigmoid(log_odds), "toxic_clauses": clauses}


def _extract_features(examples: pa.RecordBatch, insults: Sequence[str]) -> Columns:
    """Sum the grammar weights per example and term. The log-odds are linear in these features."""
    tokens = tokenize_clauses(examples["text"])
    matches = find_matches(tokens, insults)
    n_terms = len(insults) + 1
    flat_indices, inverse = np.unique(
        matches.rows * n_terms + matches.terms, return_inverse=True
    )
    offsets = lengths_to_offsets(
        np.bincount(flat_indices // n_terms, minlength=len(examples))
    )
    terms = pa.ListArray.from_arrays(offsets, flat_indices % n_terms)
    weights = pa.ListArray.from_arrays(
        offsets, np.bincount(inverse, matches.weights).astype(np.float32)
    )
    return {
        "toxic": examples["toxic"],
        "length": _length_feature(tokens),
        "terms": terms,
        "weights": weights,
    }


def _length_feature(tokens: TokenizedTexts) -> np.ndarray:
    """Return log-scaled token counts, to offset mild terms that occur by chance in long texts.

    The feature grows slowly enough that length cannot mask clear abuse.
    """
    return np.log1p(np.diff(tokens.bounds) / 1000)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into the row index and value of each element."""
    return (
        offsets_to_row_indices(
            lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        ),
        pc.list_flatten(lists).to_numpy(),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Reduce distinct texts to one per near-duplicate group and label, using the text hash as ``doc_id``.

    A toxic text may differ from a clean one only by an added insult, so each group keeps one example per label.
    """
    keyed = examples.withColumn("doc_id", xxhash64("text"))
    grouped = group_near_duplicates(keyed).join(
        broadcast(keyed.select("doc_id", "toxic")), "doc_id"
    )
    representatives = grouped.groupBy("component_id", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return keyed.join(
        broadcast(representatives.select("doc_id")), "doc_id", "left_semi"
    )


def _learn_insults(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the stems to add to the lexicon and the ids of examples identified as fuzzy duplicates.

    Spark counts all stems, and each candidate's toxic examples are collected to the driver. Gains only decrease during
    selection, so the candidates are exactly the stems that meet the thresholds initially.
    """
    toxic_ids = np.sort(
        examples.filter("toxic").select("doc_id").toArrow()["doc_id"].to_numpy()
    )
    odds = len(toxic_ids) / examples.filter(~col("toxic")).count()
    counts = map_batches(
        examples, partial(_count_stems, toxic_ids=toxic_ids), _STEM_COUNT_SCHEMA
    ).groupBy("stem")
    counts = counts.agg(
        flatten(collect_list("holders")).alias("holders"), F.sum("clean").alias("clean")
    )
    n_toxic = size("holders")
    candidates = counts.filter(
        (n_toxic >= MIN_SUPPORT) & (_gain(n_toxic, col("clean"), odds) > MIN_GAIN)
    ).toArrow()
    candidates = candidates.append_column("length", pc.utf8_length(candidates["stem"]))
    candidates = candidates.sort_by([("length", "descending"), ("stem", "ascending")])
    selected, duplicate_rows = _select_stems(
        *_flatten_lists(candidates["holders"]), candidates["clean"].to_numpy(), odds
    )
    stems = (candidates["stem"][index].as_py() for index in selected)
    return [stem for stem in stems if stem not in ToxicityModel.insults], toxic_ids[
        duplicate_rows
    ]


def _select_stems(
    stems: np.ndarray, rows: np.ndarray, n_clean: np.ndarray, odds: float
) -> tuple[list[int], np.ndarray]:
    """Greedily select the highest-gain stems, down-weighting the toxic examples that each selection covers.

    ``stems`` (sorted) and ``rows`` are parallel arrays pairing each stem with its toxic examples. When many stems
    co-occur in the same examples, those containing most of the stems are treated as fuzzy duplicates. One is kept, and
    the indices of the rest are returned along with the selected stems.
    """
    stems_by_row = stems[np.argsort(rows)]
    row_sizes = np.bincount(rows)
    offsets = lengths_to_offsets(row_sizes)
    weights = np.ones(len(row_sizes))
    n_toxic = np.bincount(stems, minlength=len(n_clean))
    support = n_toxic.astype(float)
    selected = []
    is_duplicate = np.zeros(len(row_sizes), bool)
    while (
        gains := np.where(support >= MIN_SUPPORT, _gain(support, n_clean, odds), 0)
    ).max(initial=0) > MIN_GAIN:
        best = gains.argmax()
        covered = np.sort(rows[slice(*np.searchsorted(stems, [best, best + 1]))])
        covered = covered[~is_duplicate[covered]]
        pair_stems = stems_by_row[concat_ranges(offsets[covered], row_sizes[covered])]
        pair_rows = offsets_to_row_indices(lengths_to_offsets(row_sizes[covered]))
        is_correlated = np.bincount(
            pair_stems, minlength=len(n_clean)
        ) >= 0.8 * np.maximum(n_toxic, n_toxic[best])
        is_correlated &= n_clean <= n_clean[best] + n_toxic[best]
        if is_correlated.sum() > 3 * len(_STEM_LENGTHS):
            drop_mask = (
                np.bincount(pair_rows, is_correlated[pair_stems])
                >= is_correlated.sum() / 2
            )
            drop_mask[drop_mask.argmax()] = False
            is_duplicate[covered] = drop_mask
            n_toxic -= np.bincount(
                pair_stems[drop_mask[pair_rows]], minlength=len(n_clean)
            )
            removed_weight = weights[covered] * drop_mask
        else:
            selected.append(best)
            support[is_correlated] = 0
            removed_weight = weights[covered] / 2
        support = np.maximum(
            support - np.bincount(pair_stems, removed_weight[pair_rows], len(n_clean)),
            0,
        )
        weights[covered] -= removed_weight
    return selected, np.flatnonzero(is_duplicate)


def _log_lifts(
    rows: np.ndarray, terms: np.ndarray, n_terms: int, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the smoothed log ratio of each term's rate in toxic versus clean examples, or 0 for an unseen term."""
    toxic_rate, clean_rate = (
        np.bincount(terms[mask[rows]], minlength=n_terms) / mask.sum() + 1 / len(mask)
        for mask in (is_toxic, ~is_toxic)
    )
    return np.log(toxic_rate / clean_rate)


def _gain(
    n_toxic: Column | np.ndarray, n_clean: Column | np.ndarray, odds: float
) -> Column | np.ndarray:
    """Return a stem's toxic example count in excess of chance, multiplied by its smoothed precision."""
    return (n_toxic - n_clean * odds) * n_toxic / (n_toxic + n_clean + 2)


def _build_stem_index(texts: pa.Array) -> list[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each stem length, return the stems that no shorter length produces and their (row, stem) index pairs."""
    tokens = tokenize_clauses(texts)
    rows, words = distinct_pairs(offsets_to_row_indices(tokens.bounds), tokens.codes)
    n_chars = to_numpy(pc.utf8_length(tokens.vocabulary))[words]
    stem_index = []
    for prev_length, length in zip((0, *_STEM_LENGTHS), _STEM_LENGTHS):
        stems = extract_stems(tokens.vocabulary, length).dictionary_encode()
        is_new = n_chars >= prev_length
        stem_index.append(
            (
                stems.dictionary,
                *distinct_pairs(rows[is_new], to_numpy(stems.indices)[words[is_new]]),
            )
        )
    return stem_index


def _count_stems(examples: pa.RecordBatch, toxic_ids: np.ndarray) -> Columns:
    """Return each stem's clean example count and its toxic examples as indices into ``toxic_ids`` (null if none)."""
    is_toxic = to_numpy(examples["toxic"])
    toxic_indices = np.searchsorted(toxic_ids, to_numpy(examples["doc_id"]))
    batches = []
    for stems, rows, codes in _build_stem_index(examples["text"]):
        toxic_mask = is_toxic[rows]
        n_toxic, n_clean = (
            np.bincount(codes[mask], minlength=len(stems))
            for mask in (toxic_mask, ~toxic_mask)
        )
        indices_by_stem = toxic_indices[rows[toxic_mask][np.argsort(codes[toxic_mask])]]
        postings = pa.ListArray.from_arrays(
            lengths_to_offsets(n_toxic), indices_by_stem, mask=pa.array(n_toxic == 0)
        )
        batches.append(
            pa.record_batch(
                {"stem": stems, "holders": postings, "clean": n_clean}
            ).filter(n_toxic + n_clean > 0)
        )
    return pa.concat_batches(batches)


def _fit_logistic_regression(
    features: _SparseMatrix, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) coefficients under a Gaussian prior, using Newton's method with step halving."""

    def loss(coefs: np.ndarray) -> float:
        log_loss = np.logaddexp(
            0, np.where(labels, -1, 1) * features.times(coefs)
        ).sum()
        return log_loss + (((coefs - prior) / PRIOR_DEVIATION) ** 2).sum() / 2

    def apply_hessian(variances: np.ndarray, direction: np.ndarray) -> np.ndarray:
        return (
            features.transposed_times(variances * features.times(direction))
            + direction / PRIOR_DEVIATION**2
        )

    coefs = prior
    for _ in range(50):
        probs = _sigmoid(features.times(coefs))
        gradient = (
            features.transposed_times(probs - labels)
            + (coefs - prior) / PRIOR_DEVIATION**2
        )
        step = _solve_conjugate_gradient(
            partial(apply_hessian, probs * (1 - probs)), gradient
        )
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
        if np.abs(step).max() < 1e-6:
            break
    return coefs.round(4)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, without materializing a term-by-term matrix."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_sq := residual @ residual) > 1e-20 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_sq * direction
    return solution


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
