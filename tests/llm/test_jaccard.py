import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import jaccard, signature_tree
from airtally.llm.arrays import lengths_to_offsets
from airtally.llm.documents import written_steps
from airtally.llm.jaccard import drop_near_duplicates, group_near_duplicates
from airtally.llm.signature_tree import (
    DisjointSets,
    build_tree,
    build_leaves,
    find_similar_pairs,
)
from airtally.llm.stars import contract_to_stars
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)


def brute_force_clusters(rows, threshold_pct=80, shingle_size=5):
    doc_words = [split_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in doc_words
    ]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), shingles, cluster, degree in zip(
        rows, shingle_sets, clusters, degrees
    ):
        min_doc_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, len(cluster), degree


def build_tree_from_sets(sets):
    sizes = [len(tokens) for tokens in sets]
    return build_tree(
        build_leaves(
            np.concatenate([list(tokens) for tokens in sets]),
            lengths_to_offsets(np.array(sizes)),
            sizes,
        )
    )


def make_near_duplicate_corpus():
    """Build a corpus with a large cluster near the threshold, pairs at and just below it, a chain and boilerplate."""
    base_text = generate_text("base", 120)
    boilerplate = generate_text("line", 22)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [replace_random_words(base_text, i, i % 5) for i in range(70)] + [
        base_text.upper().replace("É", "é")
    ] * 5
    texts += [" ".join(vocabulary[start : start + 60]) for start in range(0, 200, 5)]
    texts += [f"{boilerplate} {generate_text(i, i % 7)}" for i in range(30)] + [
        generate_text(i, 50) for i in range(10)
    ]
    texts += [" ".join(vocabulary[300:stop]) for stop in (344, 354)] + [
        " ".join(vocabulary[360:stop]) for stop in (383, 388)
    ]
    texts += [
        "a b c",
        "A  b\nC",
        "a b",
        generate_text("long", 30_000),
        replace_random_words(generate_text("long", 30_000), 0, 100),
    ]
    random.Random(3).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(max_examples=150)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=20),
    st.integers(1, 10),
)
def test_traversal_finds_exactly_the_similar_pairs(sets, threshold_tenths):
    tree = build_tree_from_sets(sets)
    pairs = combinations(range(len(sets)), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if 10 * len(sets[a] & sets[b]) >= threshold_tenths * len(sets[a] | sets[b])
    ]
    assert (
        sorted(
            map(
                sorted,
                find_similar_pairs(tree, tree, Fraction(threshold_tenths, 10), None),
            )
        )
        == expected
    )


@pytest.mark.parametrize("group_size", [2, 1000])
def test_traversal_is_near_linear_for_small_and_large_clusters(monkeypatch, group_size):
    sets = [
        set(range(i // group_size * 50, i // group_size * 50 + 50)) - {i % 50}
        for i in range(1000)
    ]
    calls = []
    original_may_reach = signature_tree._may_reach
    monkeypatch.setattr(
        signature_tree,
        "_may_reach",
        lambda *args: calls.append(1) or original_may_reach(*args),
    )
    tree = build_tree_from_sets(sets)
    components = DisjointSets(range(1000))
    for pair in find_similar_pairs(tree, tree, Fraction(4, 5), components):
        components.unite(*pair)
    assert (
        len({components.find(i) for i in range(1000)}) == 1000 // group_size
        and len(calls) < 20_000
    )


def test_clusters_match_brute_force(spark):
    docs = with_conflicting_columns(
        table(spark, make_near_duplicate_corpus()),
        "key",
        "node",
        "n_shingles",
        "component_id",
        "n_words",
    )
    assert to_sorted_tuples(group_near_duplicates(docs).collect()) == to_sorted_tuples(
        row[:4] for row in brute_force_clusters(make_near_duplicate_corpus())
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_spanning_many_tiles_preserve_all_edges(
    no_broadcasts, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 4)
    clusters_df = group_near_duplicates(
        table(no_broadcasts, make_near_duplicate_corpus()), count_links=count_links
    )
    assert to_sorted_tuples(clusters_df.collect()) == to_sorted_tuples(
        row[: 4 + count_links]
        for row in brute_force_clusters(make_near_duplicate_corpus())
    )


def test_supports_custom_threshold_and_shingle_size(spark):
    rng = random.Random(4)
    rows = [
        (i, " ".join(rng.choices("abcdefg", k=rng.randrange(12)))) for i in range(150)
    ]
    clusters_df = group_near_duplicates(
        table(spark, rows), threshold=0.5, shingle_words=2, count_links=True
    )
    assert to_sorted_tuples(clusters_df.collect()) == to_sorted_tuples(
        brute_force_clusters(rows, 50, 2)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (None, text),
        (7, text),
        (3, replace_random_words(text, 0, 1)),
        (3, replace_random_words(text, 0, 1)),
        (7, other_text),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows), "key", "leads")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(rows[3:])


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []


def test_randomly_ordered_chain_contracts_to_single_star(spark):
    nodes = random.Random(5).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "node long, root long",
    )
    with written_steps(spark) as scratch:
        assert sorted(
            map(tuple, contract_to_stars(edges_df, scratch.keep).collect())
        ) == [(node, 0) for node in range(1, 60)]
