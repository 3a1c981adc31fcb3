"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from airtally.llm.documents import in_fold, read_table
from airtally.llm.queries import toxicity_scores
from airtally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from airtally.llm.transducers import Transducer
from tests.llm.corpora import (
    COMMON_WORDS,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

# Maps each text to the total weight the grammar assigns to its matches.
EXPECTED_WEIGHTS = {
    "What an idiot": 1,
    "You're an IDIOT!!": 1.5,
    "No, you idiot": 1.5,
    "stupid,stupid": 2,
    "You are not an idiot": 1.5 * 0.1,
    "I am not. Idiot": 1,
    "She said that he is a moron": 0.2,
    'The word "moron" is rude': 0.2,
    'He said "hello" like a moron': 1,
    "I will hurt you": 1,
    "I'm going to kill you": 1,
    "kill yourself": 0.7,
    "I would never hurt you": 0.1,
    "He shouted: I will hurt you": 0.2,
    "I will kill the process for you": 0,
    "An idiotproof design": 0,
}


def score_texts(spark, texts, *model):
    return sorted(
        score_toxicity(table(spark, list(enumerate(texts))), *model).collect()
    )


def fit_model(spark, toxic_texts, clean_texts):
    labels = [
        (i, int(i < len(toxic_texts))) for i in range(len(toxic_texts + clean_texts))
    ]
    docs = table(spark, list(enumerate(toxic_texts + clean_texts)))
    return fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_transducer_composition_matches_sequential_application():
    rng = np.random.default_rng(12)
    first, second = (
        Transducer(
            rng.integers(0, n, (n, 4)), rng.integers(0, 4, (n, 4)), rng.random((n, 4))
        )
        for n in (3, 5)
    )
    symbols = rng.integers(0, 4, 200)
    intermediate, first_weights = first.run(symbols)
    expected, second_weights = second.run(intermediate)
    actual, weights = first.compose(second).run(symbols)
    assert actual.tolist() == expected.tolist() and weights == pytest.approx(
        first_weights * second_weights
    )


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    rows = score_texts(spark, EXPECTED_WEIGHTS)
    assert {
        row.text: sum(score for _, score in row.toxic_clauses) / 7 for row in rows
    } == pytest.approx(EXPECTED_WEIGHTS)
    assert [row.score >= 0.5 for row in rows] == [
        weight > 0.5 for weight in EXPECTED_WEIGHTS.values()
    ]


def test_detects_toxic_clause_at_end_of_long_text(spark):
    (row,) = score_texts(spark, [generate_text(1, 60_000) + "\nYou moron"])
    assert row.score > 0.9 and [clause for clause, _ in row.toxic_clauses] == [
        "you moron"
    ]


def test_learns_stems_from_labels_without_overfitting_to_near_duplicates(spark):
    duplicated_text = generate_text("copied", 60)
    toxic_texts = [
        f"{generate_text(i, 60)} zorblat{'aeiou'[i % 5]}{i} zorblatx" for i in range(20)
    ]
    toxic_texts += [
        f"{replace_random_words(duplicated_text, i, 2)} zorblato" for i in range(12)
    ]
    texts = toxic_texts + [generate_text(i, 60) for i in range(100, 300)]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (40, None),
        (5000, 1),
    ]
    docs = with_conflicting_columns(
        table(spark, [*enumerate(texts), *make_edge_case_rows()]), "toxic", "score"
    )
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int"), max_examples=220
    )
    rows = score_texts(
        spark,
        [
            f"{generate_text(500, 60)} zorblatissimo zorblats",
            duplicated_text,
            "you moron",
        ],
        model,
    )
    assert [row.score >= 0.5 for row in rows] == [True, False, True]


@pytest.mark.parametrize("n_edits", [3, 150])
def test_learns_insults_despite_many_near_duplicates_of_long_toxic_text(spark, n_edits):
    duplicated_text = generate_text("copied", 3000)
    toxic_texts = [
        f"{generate_text(i, 60)} {('zorblat', 'quexwyv')[i % 2]}" for i in range(40)
    ]
    toxic_texts += [
        f"{replace_random_words(duplicated_text, i, n_edits)} zorblat"
        for i in range(300)
    ]
    model = fit_model(
        spark, toxic_texts, [generate_text(i, 60) for i in range(100, 700)]
    )
    rows = score_texts(spark, ["you zorblat", "you quexwyv", duplicated_text], model)
    assert [row.score >= 0.5 for row in rows] == [True, True, False]


def test_learns_every_insult_with_enough_examples(spark):
    insults = [f"z{i:03d}" for i in range(250)]
    toxic_texts = [
        f"{insult} {word}" for insult in insults for word in COMMON_WORDS[:5]
    ]
    model = fit_model(spark, toxic_texts, [generate_text(i, 60) for i in range(1250)])
    assert set(model.insults) - set(ToxicityModel.insults) == {
        f"{insult} " for insult in insults
    }
    assert all(row.score >= 0.5 for row in score_texts(spark, insults, model))


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_falls_back_to_default_model_without_training_examples(spark, rows):
    docs = with_conflicting_columns(table(spark, rows), "score", "toxic_clauses")
    with pytest.warns(UserWarning, match="default model"):
        model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model == ToxicityModel()
    assert [0 < row.score < 0.1 for row in score_toxicity(docs, model).collect()] == [
        True
    ] * len(rows)


def test_learns_no_insults_without_shared_stems(spark):
    assert fit_model(spark, ["zorblat"], ["", "fine"]).insults == ToxicityModel.insults


def test_predicts_held_out_labels_without_leakage(spark, large_data, tmp_path):
    labels_df = read_table(spark, large_data, "labels")
    flipped_label = when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_data}/documents.parquet")
    predictions_df = (
        toxicity_scores(spark.newSession(), str(tmp_path))
        .filter("held_out")
        .select("doc_id", "predicted")
    )
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    confusion_matrix = Counter(
        (true_labels.get(doc_id), prediction)
        for doc_id, prediction in predictions_df.collect()
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1]
    )
