import re
from collections import Counter
from itertools import chain, pairwise
from math import log

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from airtally.llm.fingerprints import (
    fingerprint_documents,
    fit_lexicon,
    fingerprint_similarity,
    text_hash,
)
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

CORPUS = [
    *((i, generate_text(i, 400)) for i in range(150)),
    (150, generate_text("long", 30_000)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(table(spark, CORPUS))


def compute_similarities(spark, lexicon, text, other_texts):
    fingerprints_df = fingerprint_documents(
        table(spark, list(enumerate([text, *other_texts]))), lexicon
    ).orderBy("doc_id")
    reference = lit(fingerprints_df.first().fingerprint)
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity(reference, col("fingerprint"))
        ).collect()
    ][1:]


def test_lexicon_contains_terms_within_idf_range(spark):
    terms_by_doc = {
        row: set(re.findall(r"[^\W_]+", (row[1] or "").lower())) for row in CORPUS
    }
    doc_freqs = Counter(term for row in CORPUS for term in terms_by_doc[row])
    expected_terms = {
        term
        for term, count in doc_freqs.items()
        if count > 1 and 1.0 <= log(len(CORPUS) / count) <= 4.0
    }
    docs = with_conflicting_columns(table(spark, CORPUS), "term", "code", "fingerprint")
    fingerprints_df = fingerprint_documents(docs, fit_lexicon(docs, 1.0, 4.0)).select(
        "doc_id", "n_terms"
    )
    assert to_sorted_tuples(fingerprints_df.collect()) == to_sorted_tuples(
        (row[0], len(terms & expected_terms)) for row, terms in terms_by_doc.items()
    )


def test_ignores_word_order_case_and_terms_outside_idf_range(spark, lexicon):
    text = CORPUS[0][1]
    variants = [
        text,
        " ".join(reversed(text.upper().split())),
        f"{text} the serial9482 of {text}",
    ]
    assert compute_similarities(spark, lexicon, text, variants) == [1, 1, 1]


def test_similarity_decreases_with_edit_size(spark, lexicon):
    """Average over many pairs, since each pair's similarity is estimated from only a few dozen signatures."""
    texts = [text for _, text in CORPUS[:41]]
    variants = [
        (
            text,
            replace_random_words(text, 0, 10),
            text[:1200] + other_text[:1200],
            other_text,
        )
        for text, other_text in pairwise(texts)
    ]
    fingerprints_df = fingerprint_documents(
        table(spark, list(enumerate(chain(*variants)))), lexicon
    )
    fingerprints_df = fingerprints_df.selectExpr(
        "doc_id div 4 AS original", "doc_id % 4 AS edit", "fingerprint"
    )
    pivoted_df = (
        fingerprints_df.groupBy("original")
        .pivot("edit", [0, 1, 2, 3])
        .agg(F.max("fingerprint"))
    )
    small_edit_sim, half_overlap_sim, unrelated_sim = pivoted_df.agg(
        *(avg(fingerprint_similarity(col("0"), col(edit))) for edit in "123")
    ).first()
    assert small_edit_sim > 0.7 > half_overlap_sim > 0.1 > unrelated_sim


@pytest.mark.parametrize("n_copies, n_edits", [(75, 0), (75, 3), (1350, 3)])
def test_lexicon_retains_terms_of_large_duplicate_cluster(spark, n_copies, n_edits):
    text = generate_text("copied", 400)
    other_text = CORPUS[0][1]
    duplicates = [
        (1000 + i, replace_random_words(text, i, n_edits)) for i in range(n_copies)
    ]
    lexicon = fit_lexicon(table(spark, CORPUS[:150] + duplicates))
    without_stopwords = re.sub(r"\b(the|of|and)\b", "", text)
    variants = [
        f"{text.upper()},",
        without_stopwords,
        replace_random_words(text, 0, 3),
        text[:1200] + other_text[:1200],
        other_text,
    ]
    uppercase_sim, no_stopwords_sim, small_edit_sim, half_overlap_sim, unrelated_sim = (
        compute_similarities(spark, lexicon, text, variants)
    )
    assert (
        uppercase_sim == no_stopwords_sim == 1
        and small_edit_sim > 0.7 > half_overlap_sim > 0.1 > unrelated_sim
    )


def test_texts_without_lexicon_terms_match_only_identical_texts(spark, lexicon):
    assert compute_similarities(spark, lexicon, None, ["", "?!", "unseen"]) == [1, 0, 0]


def test_shuffle_join_fallback_matches_broadcast_without_python_udfs(no_broadcasts):
    docs = table(no_broadcasts, CORPUS)
    lexicon = fit_lexicon(docs)
    broadcast_df, joined_df = (
        fingerprint_documents(docs, lexicon, limit) for limit in (10**6, 0)
    )
    assert to_sorted_tuples(broadcast_df.collect()) == to_sorted_tuples(
        joined_df.collect()
    )
    assert joined_df.count() == docs.select("doc_id", text_hash()).distinct().count()
    assert not re.search(
        "Python|Pandas|Arrow", joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        fingerprint_documents(table(spark, []), fit_lexicon(table(spark, []))).collect()
        == []
    )
