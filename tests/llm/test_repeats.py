import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.anchors import split_segments
from airtally.llm.arrays import lengths_to_offsets
from airtally.llm.repeats import find_repeats, remove_repeats, with_kept_bytes
from airtally.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeated
        ]
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            text, np.uint8
        )[~repeat_mask].tobytes()


def assert_matches_brute_force(docs, rows, window, **options):
    result_rows = with_kept_bytes(find_repeats(docs, window, **options)).collect()
    actual = [
        (
            row.doc_id,
            [tuple(span) for span in row.repeated_spans],
            bytes(row.kept_bytes),
        )
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_repeats(rows, window)
    )


@settings(max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_orders_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(max_examples=200)
@given(st.lists(st.text("ab", max_size=70), max_size=5), st.integers(1, 12))
def test_segments_cover_each_window_once_and_repeated_windows_share_anchor(
    texts, anchor_length
):
    data = "".join(texts).encode()
    doc_offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    segments = split_segments(
        np.frombuffer(data, np.uint8), doc_offsets, 12, anchor_length
    )
    windows = [
        (segment["start"] + offset, segment)
        for segment in segments
        for offset in range(segment["length"] - 11)
    ]
    assert [start for start, _ in windows] == [
        i for a, b in zip(doc_offsets, doc_offsets[1:]) for i in range(a, b - 11)
    ]

    anchor_counts = Counter(segments["anchor"])
    anchor_by_text = {}
    for start, segment in windows:
        if (text := data[start : start + 12]) in anchor_by_text:
            assert anchor_by_text[text] == segment["anchor"] and (
                anchor_counts[segment["anchor"]] > 1 or segment["recurs"]
            )
        anchor_by_text[text] = segment["anchor"]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 20_000)
    window_sized_text = "".join(random.Random(1).choices("abcdefgh", k=200))
    texts = [
        long_text,
        replace_random_words(long_text, 1, 300),
        f"{passage} x {passage}",
        f"<{window_sized_text}>",
        f"[{window_sized_text}]",
        window_sized_text[:199],
    ]
    texts += [
        f"{generate_text(i, 30)} {passage[i * 20 :]} {generate_text(-i, 30)}"
        for i in range(1, 20)
    ]
    texts += ["ha " * 67, "ho " * 3000, passage[:150], passage[150:]]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_matches_brute_force(
        with_conflicting_columns(
            table(spark, rows), "key", "spans", "start", "repeated_spans", "kept_bytes"
        ),
        rows,
        200,
    )


def test_repartitioning_skewed_anchors_preserves_result(no_broadcasts):
    rng = random.Random(2)
    rows = [
        (i, "".join(rng.choices("ab", [4, 1], k=rng.randrange(150)))) for i in range(80)
    ]
    assert_matches_brute_force(
        table(no_broadcasts, rows), rows, 20, max_anchor_bytes=60
    )


def test_removal_respects_utf8_boundaries_and_preserves_other_docs(spark):
    passage = generate_text("passage", 70)
    clean_text = generate_text("clean", 70)
    rows = [
        (1, f"oneé{passage}éend"),
        (2, f"twoĩ{passage}èstop"),
        (3, f" {passage}\n"),
        (4, clean_text),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "repeated_spans", "kept_text", "row"
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text", "n_chars", "kept_text").collect()
    ) == [
        (1, "oneend", 6, "extra"),
        (2, "twostop", 7, "extra"),
        (4, clean_text, len(clean_text), "extra"),
        (5, None, None, "extra"),
        (6, "", 0, "extra"),
    ]


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_rejects_single_byte_window(spark):
    with pytest.raises(ValueError):
        find_repeats(table(spark, []), window=1)
