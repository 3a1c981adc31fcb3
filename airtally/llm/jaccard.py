"""Near-duplicate grouping using an exact Jaccard self-join over word shingles and signature trees.

1. Compute each shingle's document frequency. A shingle unique to one document cannot contribute to an overlap, so only
   documents with enough shared shingles remain candidates. Identical shingle sets are deduplicated.
2. Partition the sets into bounded-size *tiles* that tend to colocate similar sets. Each task builds a signature tree for
   a tile and self-joins it. Two different partitionings overlap enough to connect even a very large component.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles (Xiao et al., WWW 2008). Each set
   probes the tiles where a set from another component has such a shingle, joining the probe tree with the tile's tree.
   This finds every remaining link between components. Small components probe large ones, not the reverse.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from airtally.folders import ScratchFolder, materialize
from airtally.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    distinct_pairs,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_numpy,
    hash_windows,
)
from airtally.llm.batches import Columns, map_groups
from airtally.llm.counting import (
    Block,
    compute_corpus_totals,
    map_with_totals,
    build_word_blocks,
)
from airtally.llm.documents import row_key, temp_column_name, written_steps
from airtally.llm.signature_tree import (
    DisjointSets,
    build_tree,
    build_leaves,
    find_similar_pairs,
)
from airtally.llm.stars import contract_to_stars
from airtally.operators.joins import skew_join
from airtally.operators.unions import union_all

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate limits per tile on the number of sets and the total number of shared shingles.
TILE_SETS = 512
TILE_SHINGLES = 1 << 18

# The tile assignment and link tables are narrow, so they need far fewer files than there are tasks.
_SETS_PER_FILE = 1 << 19

_SET_SCHEMA = "doc_id long, key binary, n_shingles long, set_key binary, shared array<long>, families array<long>"
_LINK_SCHEMA = "node long, root long, n_links long"


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each document.

    Text is ASCII-lowercased, split on ASCII whitespace and represented as a set of 64-bit hashes of shingles of
    ``shingle_words`` words. A shorter text yields one shingle. A null text or one without words has an empty set and
    no links. Two documents, including duplicate rows, are linked if their Jaccard similarity is at least ``threshold``.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all its IDs are null.

    ``count_links`` adds ``n_links``, the number of other documents directly linked to each one. This enumerates every
    similar pair of distinct sets, which takes time quadratic in the component size, distributed over many tasks.
    """
    groups = _compute_groups(docs, threshold, shingle_words, count_links).drop(
        "key", "leads"
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each group found by ``group_near_duplicates``.

    Ties are broken by row hash. Rows with the same ID and text are deduplicated even if they have no words.
    """
    key_col = temp_column_name()
    order_col = temp_column_name()
    duplicate_keys = (
        _compute_groups(docs, threshold, shingle_words, False)
        .filter(~col("leads"))
        .select(col("key").alias(key_col))
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(order_col))
    keyed = docs.withColumns(
        {key_col: row_key(), order_col: xxhash64(struct("*").cast("string"))}
    )
    return (
        keyed.withColumn(order_col, row_number)
        .filter(col(order_col) == 1)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col, order_col)
    )


def _compute_groups(
    docs: DataFrame, threshold: float, shingle_words: int, count_links: bool
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "expected a threshold above 0 and up to 1, and shingles of at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    with written_steps(docs.sparkSession) as scratch:
        doc_sets = _build_shingle_sets(docs, ratio, shingle_words, scratch)
        sets = scratch.keep(
            doc_sets.filter(col("set_key").isNotNull())
            .groupBy("set_key", "n_shingles", "shared", "families")
            .agg(count("*").alias("copies"), F.min(_dedup_sort_key()).alias("leader"))
            .withColumn("node", monotonically_increasing_id())
        )
        linked = _link_sets(sets, ratio, count_links, scratch)
        component_stats = linked.groupBy("root").agg(
            F.min("leader").alias("leader"), F.sum("copies").alias("size")
        )
        set_components = skew_join(linked.drop("leader"), component_stats, ["root"])

        doc_sets = doc_sets.drop("shared", "families")
        grouped = skew_join(
            doc_sets.filter(isnotnull("set_key")), set_components, ["set_key"]
        )
        return materialize(
            union_all([grouped, doc_sets.filter(isnull("set_key"))]).select(
                "doc_id",
                "n_shingles",
                coalesce("leader.doc_id", "doc_id").alias("component_id"),
                coalesce("size", lit(1)).alias("component_size"),
                coalesce("n_links", lit(0)).alias("n_links"),
                "key",
                (coalesce("leader.key", "key") == col("key")).alias("leads"),
            )
        )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")


def _build_shingle_sets(
    docs: DataFrame, threshold: Fraction, shingle_words: int, scratch: ScratchFolder
) -> DataFrame:
    """Compute each document's set size and, for join candidates, its ``shared`` shingles in ascending frequency."""
    with ScratchFolder(docs.sparkSession) as step_scratch:
        blocks = step_scratch.keep(
            build_word_blocks(docs, col("doc_id").cast("long"), row_key().alias("key"))
        )
        doc_freqs = step_scratch.keep(
            compute_corpus_totals(
                blocks, partial(_count_shingles, shingle_words=shingle_words)
            )
        )
        build_columns = partial(
            _build_set_columns, threshold=threshold, shingle_words=shingle_words
        )
        return scratch.keep(
            map_with_totals(blocks, [doc_freqs], build_columns, _SET_SCHEMA)
        )


def _link_sets(
    sets: DataFrame, threshold: Fraction, count_links: bool, scratch: ScratchFolder
) -> DataFrame:
    """Return each distinct set with its component ``root`` and, if ``count_links`` is set, a complete ``n_links``."""
    n_files = 1 + sets.count() // _SETS_PER_FILE

    def checkpoint(rows: DataFrame) -> DataFrame:
        return scratch.keep(rows.repartition(n_files))

    def find_links(jobs: DataFrame) -> DataFrame:
        rows = jobs.join(sets.select("node", "n_shingles", "shared", "copies"), "node")
        return map_groups(
            rows,
            "job",
            partial(
                _find_local_components, threshold=threshold, count_links=count_links
            ),
            _LINK_SCHEMA,
        )

    def contract_links(links: DataFrame) -> DataFrame:
        return contract_to_stars(
            checkpoint(links.select("node", "root").filter("node != root").distinct()),
            checkpoint,
        )

    def with_roots(rows: DataFrame, stars: DataFrame) -> DataFrame:
        return rows.join(stars, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )

    load = greatest(lit(1 / TILE_SETS), size("shared") / TILE_SHINGLES).alias("load")
    bucketed = checkpoint(
        sets.select("node", load, posexplode("families").alias("dealing", "family"))
    )
    bucketed = skew_join(bucketed, _compute_salt_counts(bucketed, "family"), ["family"])
    tiles = checkpoint(
        bucketed.select("node", "load", "dealing", _salted_key("family").alias("tile"))
    )

    # When counting links, start without any known components so that every similar pair is probed.
    stars = tiles.selectExpr("node", "node AS root").limit(0)
    if not count_links:
        stars = contract_links(
            find_links(
                tiles.selectExpr(
                    "tile AS job", "node", "node AS rank", "false AS visiting"
                )
            )
        )

    assignments = checkpoint(
        _rank_components(with_roots(tiles.filter("dealing = 0"), stars))
    )
    probes = checkpoint(
        _find_probe_tiles(assignments.join(sets, "node"), threshold, scratch)
    )
    links = checkpoint(find_links(_build_probe_jobs(probes, assignments)))
    if not links.isEmpty():
        stars = contract_links(links.drop("n_links").union(stars))

    linked = with_roots(sets.select("node", "set_key", "copies", "leader"), stars)
    link_counts = (
        links.filter(lit(count_links))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return checkpoint(
        linked.join(link_counts, "node", "left").withColumn("n_links", n_links)
    )


def _compute_salt_counts(rows: DataFrame, group_col: str) -> DataFrame:
    """Compute how many salt buckets (``parts``) each group needs for a ``load`` of about 1 per bucket."""
    return rows.groupBy(group_col).agg(
        ceil(F.sum(col("load").cast("decimal(18, 6)"))).cast("long").alias("parts")
    )


def _salted_key(group_col: str) -> Column:
    return xxhash64(group_col, pmod(xxhash64(group_col, "node"), "parts"))


def _rank_components(assignments: DataFrame) -> DataFrame:
    """Assign each component a unique ``rank`` that increases with the order of magnitude of its size."""
    sizes = assignments.groupBy("root").agg(floor(log2(count("*"))).alias("magnitude"))
    rank = shiftleft("magnitude", 56) + col("root")
    return skew_join(assignments, sizes, ["root"]).select(
        "node", "load", "tile", rank.alias("rank")
    )


def _find_probe_tiles(
    assignments: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """For each set, find the tiles that may contain a similar set of higher rank.

    Positional filter: two sets' overlap cannot exceed either suffix length (``left``) at their rarest common shingle.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = expr(
        f"({numerator} * n_shingles + {denominator - 1}) div {denominator}"
    )
    prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
    assignments = assignments.withColumns(
        {"n_shared": size("shared"), "rarest": prefix}
    )
    assignments = scratch.keep(
        assignments.select(
            "node", "load", "tile", "rank", "n_shingles", "n_shared", "rarest"
        )
    )
    postings = assignments.select(
        "*", posexplode("rarest").alias("place", "shingle")
    ).drop("rarest")
    postings = postings.withColumn(
        "left", (col("n_shared") - col("place")).cast("long")
    )

    tile_stats = postings.groupBy("shingle", "tile").agg(
        F.max("rank").alias("host_rank"),
        F.max("left").alias("host_left"),
        F.min("n_shingles").alias("host_size"),
    )
    # By now, most shingles occur in only one component. For the rest, the highest-ranked component need not probe.
    cross_component = (
        postings.groupBy("shingle")
        .agg(F.min("rank").alias("low"), F.max("rank").alias("top"))
        .filter("low < top")
    )
    probe_postings = skew_join(
        postings.drop("tile"), cross_component, ["shingle"]
    ).filter("rank < top")
    can_match = (
        least("left", "host_left") * (denominator + numerator)
        >= (col("n_shingles") + col("host_size")) * numerator
    )
    candidates = probe_postings.join(tile_stats, "shingle").filter(
        (col("rank") < col("host_rank")) & can_match
    )
    return candidates.select("node", "load", "tile", "rank").distinct()


def _build_probe_jobs(probes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Split each tile's probes into bounded-size jobs and replicate the tile's own sets to each job."""
    salt_counts = _compute_salt_counts(probes, "tile")
    probe_side = skew_join(probes, salt_counts, ["tile"]).select(
        _salted_key("tile"), "node", "rank", lit(True)
    )
    build_side = assignments.join(salt_counts, "tile").withColumn(
        "part", explode(expr("sequence(0L, parts - 1)"))
    )
    build_side = build_side.select(xxhash64("tile", "part"), "node", "rank", lit(False))
    return probe_side.union(build_side).toDF("job", "node", "rank", "visiting")


def _extract_shingles(
    block: Block, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, each document's set as indices into them, and the set offsets."""
    n_words = np.diff(block.bounds)
    offsets = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = block.hashes[block.codes]
    counts = np.maximum(n_words - shingle_words + 1, np.sign(n_words))
    shingles, codes = np.unique(
        hash_windows(padded, shingle_words)[concat_ranges(offsets[:-1], counts)],
        return_inverse=True,
    )
    rows, codes = distinct_pairs(
        offsets_to_row_indices(lengths_to_offsets(counts)), codes
    )
    return shingles, codes, np.searchsorted(rows, np.arange(len(counts) + 1))


def _count_shingles(block: Block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, codes, _ = _extract_shingles(block, shingle_words)
    return shingles, np.bincount(codes)


def _build_set_columns(
    block: Block, totals: list[np.ndarray], threshold: Fraction, shingle_words: int
) -> Columns:
    shingles, codes, offsets = _extract_shingles(block, shingle_words)
    doc_freqs = totals[0][codes]
    sizes = np.diff(offsets)
    can_link = (
        row_sums(doc_freqs > 1, offsets) * threshold.denominator
        >= np.maximum(sizes, 1) * threshold.numerator
    )

    set_keys, shared, minhashes = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero(can_link):
        doc_shingles = shingles[codes[offsets[row] : offsets[row + 1]]]
        counts = doc_freqs[offsets[row] : offsets[row + 1]]
        by_frequency = doc_shingles[
            np.argsort(counts, kind="stable")[np.count_nonzero(counts == 1) :]
        ]
        set_keys[row], shared[row] = xxhash.xxh3_128_digest(
            doc_shingles
        ), by_frequency.view(np.int64)
        # MinHash: similar sets are likely to have the same minimum shingle under any hash ordering.
        minhashes[row] = np.array(
            [by_frequency.min(), combine_hashes(by_frequency, by_frequency).min()]
        ).view(np.int64)
    columns = {
        "n_shingles": sizes,
        "set_key": set_keys,
        "shared": shared,
        "families": minhashes,
    }
    return columns | {name: block.docs[name] for name in ("doc_id", "key")}


def _find_local_components(
    rows: pa.RecordBatch, jobs: np.ndarray, threshold: Fraction, count_links: bool
) -> Iterator[Columns]:
    """For each set linked within its job, yield its local component's minimum node and its linked document count."""
    nodes, ranks, sizes, doc_counts, is_probe = (
        to_numpy(rows[name])
        for name in ("node", "rank", "n_shingles", "copies", "visiting")
    )
    tokens = to_numpy(rows["shared"].flatten())
    offsets = lengths_to_offsets(to_numpy(rows["shared"].value_lengths()))
    roots = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for start, stop in pairwise(jobs.tolist()):
        if stop - start < 2 or (count_links and not is_probe[start:stop].any()):
            continue
        local_offsets = offsets[start : stop + 1] - offsets[start]
        leaves = build_leaves(
            tokens[offsets[start] : offsets[stop]],
            local_offsets,
            sizes[start:stop].tolist(),
        )
        tile_tree = build_tree(
            [leaf for leaf in leaves if not is_probe[start + leaf.member]]
        )
        probe_leaves = [leaf for leaf in leaves if is_probe[start + leaf.member]]
        components = DisjointSets(ranks[start:stop].tolist())
        probe_tree = build_tree(probe_leaves) if probe_leaves else tile_tree
        for probe_idx, build_idx in find_similar_pairs(
            probe_tree, tile_tree, threshold, None if count_links else components
        ):
            # Two sets may probe each other's tiles, so use their ranks to count the link only once.
            if not count_links or ranks[start + probe_idx] < ranks[start + build_idx]:
                components.unite(probe_idx, build_idx)
                n_links[start + probe_idx] += doc_counts[start + build_idx]
                n_links[start + build_idx] += doc_counts[start + probe_idx]
        roots[start:stop] = [
            start + components.find(member) for member in range(stop - start)
        ]

    min_nodes, is_linked = nodes.copy(), n_links > 0
    np.minimum.at(min_nodes, roots, nodes)
    yield {
        "node": nodes[is_linked],
        "root": min_nodes[roots][is_linked],
        "n_links": n_links[is_linked],
    }
