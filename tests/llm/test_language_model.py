import random
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql.functions import lit

from airtally.llm import counting
from airtally.llm.documents import in_fold
from airtally.llm.language_model import score_documents
from airtally.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)

START, END = object(), object()


def brute_force_scores(rows, order, prior_strength):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    def get_ngrams_per_token(text):
        tokens = [START] * order + split_words(text, lower=True) + [END]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(order)]
            for i in range(order, len(tokens))
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for ngrams in get_ngrams_per_token(text)
        for ngram in ngrams
    ]
    ngram_counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    n_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)
    for doc_id, text in rows:
        base_score = score = n_known = 0
        for unigram, *higher_order_ngrams in get_ngrams_per_token(text):
            probability = (ngram_counts[unigram] + 1) / (n_tokens + vocab_size + 1)
            base_score = base_score + log10(probability)
            n_known = n_known + (unigram in ngram_counts)
            for ngram in higher_order_ngrams:
                probability = (ngram_counts[ngram] + prior_strength * probability) / (
                    context_counts[ngram[:-1]] + prior_strength
                )
            score += log10(probability)
        yield doc_id, is_held_out(doc_id), len(
            get_ngrams_per_token(text)
        ), n_known, n_tokens, base_score, score


def assert_matches_brute_force(docs, rows, order):
    def sort_results(results):
        return sorted(
            (tuple(row)[:7] for row in results), key=lambda row: (repr(row[:5]), row[5])
        )

    actual = sort_results(
        score_documents(docs, in_fold(2, 7), order, prior_strength=3).collect()
    )
    expected = sort_results(brute_force_scores(rows, order, 3))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-10) for row in expected
    ]


def make_corpus():
    rng = random.Random(6)
    texts = [
        " ".join(rng.choices("abcDEfgh", k=rng.randrange(40)))
        + " "
        + generate_text(i, i % 9)
        for i in range(90)
    ]
    return [*enumerate([generate_text("long", 20_000), *texts]), *make_edge_case_rows()]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_automaton_computes_smoothed_probabilities(spark, order):
    assert_matches_brute_force(
        with_conflicting_columns(
            table(spark, make_corpus()), "held_out", "n_words", "score"
        ),
        make_corpus(),
        order,
    )


def test_counts_are_unchanged_when_lookup_requests_are_merged(spark, monkeypatch):
    monkeypatch.setattr(counting, "MAX_ASKERS", 2)
    assert_matches_brute_force(
        table(spark, make_corpus(), partitions=7), make_corpus(), 2
    )


def test_scores_are_zero_without_training_documents(spark):
    scores_df = score_documents(table(spark, make_edge_case_rows()), lit(True))
    assert scores_df.select(
        "n_known", "train_tokens", "base_score", "score"
    ).distinct().collect() == [(0, 0, 0.0, 0.0)]


def test_empty_input_returns_no_scores(spark):
    assert score_documents(table(spark, []), lit(False)).collect() == []


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    held_out_df = language_model_scores(spark, medium_data).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0
