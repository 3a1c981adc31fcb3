from collections import Counter

import numpy as np
import pytest

from airtally.llm.documents import read_table
from airtally.llm.quality import (
    drop_low_quality,
    fit_references,
    jensen_shannon,
    evaluate_quality,
)
from airtally.llm.queries import quality_verdicts
from tests.llm.corpora import (
    COMMON_WORDS,
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_DOCS = [(i, generate_text(i, 20 + 7 * i)) for i in range(40)]


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    nine_words = "a b c d e f g h i"
    texts = [f"{nine_words} {generate_text(1, n)} {nine_words}" for n in (41, 42)] + [
        generate_text(2, 19),
        generate_text(2, 20),
        nine_words,
        nine_words,
        "x " * 9,
    ]
    texts += [
        "a\n\n \n \na\na \na\r\n#b|\n#b|",
        generate_text("long", 40_000) + "\n" + generate_text("long", 900),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    quality_df = evaluate_quality(
        with_conflicting_columns(table(spark, rows), "n_words", "kept", "word")
    )
    assert to_sorted_tuples(
        quality_df.select("doc_id", *METRIC_COLUMNS).collect()
    ) == to_sorted_tuples((i, *brute_force_metrics(t)) for i, t in rows)


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    distances = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.55792], abs=1e-5)


def test_drops_low_quality_docs_and_keeps_prose_regardless_of_language_label(spark):
    # Synthetic, deliberately corrupted texts.
    words = generate_text("junk", 150).split()
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        " ".join(map(str, range(100))),
        "too short",
    ]
    clean_rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (50, generate_text(50, 80), None, None),
        (None, generate_text(51, 80), "rare", "web"),
    ]
    docs = with_conflicting_columns(
        table(spark, [*clean_rows, *enumerate(low_quality_texts, 100), (200, None)]),
        "kept",
        "row",
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text", "kept").collect()
    ) == to_sorted_tuples((*row[:2], "extra") for row in clean_rows)


def test_text_is_evaluated_against_its_language_reference(spark):
    to_cyrillic = str.maketrans("abdefghiklmnoprstuwé", "абдефгхиклмнопрстувэ")
    rows = CLEAN_DOCS + [
        (100 + i, text.translate(to_cyrillic), "ru") for i, text in CLEAN_DOCS
    ]
    references = fit_references(table(spark, rows))
    assert set(references) == {"en", "ru"} and set(COMMON_WORDS) <= set(
        references["en"].common_words
    )
    eval_docs = table(
        spark, [(1, rows[-1][1], "ru"), (2, rows[-1][1], "en"), (3, rows[-1][1], None)]
    )
    quality_df = evaluate_quality(eval_docs, references).select(
        "doc_id", "reference_lang", "kept"
    )
    assert to_sorted_tuples(quality_df.collect()) == [
        (1, "ru", True),
        (2, "en", False),
        (3, "ru", True),
    ]


def test_only_count_based_rules_apply_without_references(spark):
    assert evaluate_quality(table(spark, CLEAN_DOCS[:1])).select(
        "kept", "class_distance"
    ).collect() == [(True, None)]
    assert drop_low_quality(table(spark, [])).collect() == []


def test_verdicts_match_quality_labels(spark, medium_data):
    labelled_df = quality_verdicts(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(
            tuple,
            labelled_df.filter("NOT base_failed").select("quality", "kept").collect(),
        )
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
