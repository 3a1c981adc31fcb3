import random
from itertools import combinations, pairwise

import pytest

from airtally.llm.license_templates import TEMPLATES
from airtally.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def scan(spark, texts, **options):
    return sorted(
        scan_licenses(table(spark, list(enumerate(texts))), **options).collect()
    )


def test_detects_every_template_embedded_in_other_text(spark):
    rows = scan(
        spark,
        [
            f"{generate_text(1, 40)} {text} {generate_text(2, 40)}"
            for _, text in TEMPLATES
        ],
    )
    actual = [(row.license, row.dice, len(row.license_matches)) for row in rows]
    assert actual == [(name, 1, 1) for name, _ in TEMPLATES]


def test_detects_license_despite_formatting_spelling_and_small_edits(spark):
    commented_text = (
        TEMPLATES[0][1]
        .upper()
        .replace("\n", "\n * ")
        .replace("THE AUTHORS", "EXAMPLE LTD. AND ITS STAFF")
    )
    texts = [
        commented_text,
        generate_text(3, 50_000) + "\nreleased under the\nMIT licence",
        "Released under the MIT",
        "License.",
    ]
    rows = scan(spark, texts)
    assert [row.license for row in rows] == ["MIT", "MIT", "MIT", None]
    assert 0.95 < rows[0].dice < rows[1].dice == 1 and rows[2].dice == pytest.approx(
        6 / 7
    )


def test_detects_adjacent_notices_with_their_offsets(spark):
    (row,) = scan(
        spark,
        [
            "(c) Someone. All rights reserved. Licensed under CC BY-NC 4.0. All rights reserved"
        ],
    )
    assert [tuple(match) for match in row.license_matches] == [
        ("LicenseRef-All-Rights-Reserved", 1.0, 2, 3),
        ("CC-BY-NC-4.0", 1.0, 5, 6),
        ("LicenseRef-All-Rights-Reserved", 1.0, 11, 3),
    ]
    assert row.license == "CC-BY-NC-4.0"


def test_size_pruning_has_no_false_negatives(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(40)]
    templates = {f"t{size}": vocabulary[size : 2 * size] for size in (3, 6, 11)}
    doc_words = [
        [word for word in vocabulary[:24] if rng.random() < 0.75] for _ in range(150)
    ]

    def compute_dice(words, template):
        text_bigrams = set(pairwise(words))
        template_bigrams = set(pairwise(template))
        return (
            2
            * len(text_bigrams & template_bigrams)
            / (len(text_bigrams) + len(template_bigrams))
        )

    template_texts = [(name, " ".join(words)) for name, words in templates.items()]
    for words, row in zip(
        doc_words,
        scan(spark, map(" ".join, doc_words), templates=template_texts, min_dice=0.7),
        strict=True,
    ):
        spans = [
            words[start:stop] for start, stop in combinations(range(len(words) + 1), 2)
        ]
        assert bool(row.license) == any(
            compute_dice(span, template) >= 0.7
            for span in spans
            for template in templates.values()
        )
        for name, score, offset, length in row.license_matches:
            assert (
                score
                == compute_dice(words[offset : offset + length], templates[name])
                >= 0.7
            )


def test_detects_license_despite_long_insertion(spark):
    words = TEMPLATES[0][1].split()
    # The copyright holder names are synthetic.
    insertions = [[f"holder{i}" for i in range(size)] for size in (12, 60)] + [
        ["holder", "unknown"] * 200
    ]
    rows = scan(
        spark,
        [" ".join(words[:81] + insertion + words[81:]) for insertion in insertions],
    )
    assert [[match.license for match in row.license_matches] for row in rows] == [
        ["MIT"]
    ] * 3


@pytest.mark.parametrize("min_dice", [0.7, 0.8, 0.9])
def test_match_spans_gap_while_dice_meets_threshold(spark, min_dice):
    words = [f"w{i}" for i in range(101)]
    gaps = range(1, 100)
    texts = [
        " ".join(words[:50] + [f"x{i}" for i in range(gap)] + words[50:])
        for gap in gaps
    ]
    rows = scan(spark, texts, templates=[("long", " ".join(words))], min_dice=min_dice)
    coefficients = [2 * 99 / (200 + gap) for gap in gaps]
    assert [row.dice for row in rows] == [
        dice if dice >= min_dice else None for dice in coefficients
    ]


def test_detects_truncated_license_adjacent_to_full_license(spark):
    text = TEMPLATES[0][1]
    (row,) = scan(spark, [" ".join([*text.split()[:140], text])])
    assert [match.license for match in row.license_matches] == ["MIT", "MIT"]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows(), [(1, None)]])
def test_unrelated_texts_have_no_license_matches(spark, rows):
    scanned_df = scan_licenses(
        with_conflicting_columns(
            table(spark, rows), "license", "dice", "license_matches"
        )
    )
    assert scanned_df.select("license", "dice", "license_matches").collect() == [
        (None, None, [])
    ] * len(rows)
