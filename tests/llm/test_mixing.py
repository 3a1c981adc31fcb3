import random
from collections import Counter

import pytest
from pyspark.sql.functions import substring

from airtally.llm.mixing import sample_documents, weigh_documents
from airtally.llm.raking import DIMENSIONS, Mixture
from tests.llm.corpora import (
    make_edge_case_rows,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "code": 0.2},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"art": 0.5, "law": 0.5},
}


def make_skewed_corpus():
    """Build a corpus skewed toward web documents, with language and topic both dependent on the source."""
    rng, rows = random.Random(7), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", "code"], [7, 2, 1])[0]
        lang = "fr" if rng.random() < (0.5 if source == "books" else 0.2) else "en"
        topic = "law" if rng.random() < (0.7 if source == "code" else 0.3) else "art"
        rows.append((doc_id, f"{topic} " * rng.randint(1, 30), lang, source))
    return rows


def sum_tokens_by(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * row[weight_col]
    return totals


def test_probabilities_match_reference_raking_and_sample_meets_targets(no_broadcasts):
    docs = table(no_broadcasts, make_skewed_corpus())
    rows = weigh_documents(
        docs, Mixture(**TARGETS, fraction=0.2), substring("text", 1, 3)
    ).collect()
    token_budget = 0.2 * sum(row.n_tokens for row in rows)
    cell_tokens = Counter()
    for row in rows:
        cell_tokens[row.source, row.lang, row.topic] += row.n_tokens

    weights = dict(cell_tokens)
    for axis, dimension in [*enumerate(DIMENSIONS)] * 50:
        marginals = {
            level: sum(w for cell, w in weights.items() if cell[axis] == level)
            for level in TARGETS[dimension]
        }
        weights = {
            cell: w
            * token_budget
            * TARGETS[dimension][cell[axis]]
            / marginals[cell[axis]]
            for cell, w in weights.items()
        }
    actual = {(row.source, row.lang, row.topic): row.probability for row in rows}
    assert actual == pytest.approx(
        {cell: weights[cell] / cell_tokens[cell] for cell in cell_tokens}, rel=1e-3
    )

    for dimension, shares in TARGETS.items():
        expected = {level: share * token_budget for level, share in shares.items()}
        assert sum_tokens_by(rows, dimension, "probability") == pytest.approx(
            expected, rel=1e-3
        )
        assert sum_tokens_by(rows, dimension, "sampled") == pytest.approx(
            expected, rel=0.15
        )


def test_undersized_source_is_fully_sampled_and_unweighted_source_is_excluded(spark):
    rows = [
        (i, "word " * 10, "en", source)
        for i, source in enumerate(["a"] * 10 + ["b"] * 70 + ["c"] * 20)
    ]
    weighted_df = weigh_documents(
        table(spark, rows), Mixture(source={"a": 1, "b": 1, "absent": 1}, fraction=0.45)
    )
    assert dict(weighted_df.select("source", "probability").collect()) == pytest.approx(
        {"a": 1, "b": 0.5, "c": 0}
    )


def test_conflicting_targets_warn_and_source_takes_precedence(spark):
    rows = [
        (i, "word", *pair) for i, pair in enumerate([("en", "a"), ("fr", "b")] * 50)
    ]
    mixture = Mixture(source={"a": 3, "b": 1}, lang={"en": 1, "fr": 3}, fraction=0.2)
    with pytest.warns(UserWarning, match="cannot meet"):
        weighted_df = weigh_documents(table(spark, rows), mixture)
    assert dict(weighted_df.select("source", "probability").collect()) == pytest.approx(
        {"a": 0.3, "b": 0.1}
    )


def test_edge_case_rows_are_weighted_and_sample_is_independent_of_partitioning(spark):
    rows = [
        *make_skewed_corpus()[:200],
        *make_edge_case_rows(),
        (1, "no labels at all", None, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "probability", "topic", "row", "n_tokens"
    )
    weighted_rows = weigh_documents(docs).collect()
    token_counts = to_sorted_tuples((row.doc_id, row.n_tokens) for row in weighted_rows)
    assert token_counts == to_sorted_tuples(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(
        0 < row.probability <= 1 if row.n_tokens else not row.sampled
        for row in weighted_rows
    )

    sampled_df = sample_documents(docs.repartition(5))
    assert sampled_df.dtypes == docs.dtypes
    expected = [(row.doc_id, row.text, "extra") for row in weighted_rows if row.sampled]
    assert to_sorted_tuples(
        sampled_df.select("doc_id", "text", "topic").collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_empty_sample(spark):
    assert sample_documents(table(spark, [])).collect() == []
