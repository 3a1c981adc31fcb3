"""Exact substring deduplication with a distributed difference-cover suffix array.

Only adjacent suffixes that share a full window of bytes matter, so the suffix array is built in partitions that
co-locate such suffixes, and no task needs ranks from another:

1. Each suffix is keyed by the anchor of its first window. Runs of suffixes are shuffled as a single text segment.
2. A suffix whose anchor is unique in the corpus cannot match and is filtered out. Identical segments are deduplicated.
3. Segments are partitioned by anchor. Each task sorts their suffixes with the difference-cover algorithm (sort sampled
   triples, recurse on their ranks, merge the remaining suffixes) and compares adjacent prefixes.
4. Segments of a skewed anchor that is too frequent for one task, such as a boilerplate line, are repartitioned by
   longer anchors. The longest anchor is the window itself, so every partition ends up small.

Anchors only determine partitioning: a collision costs time but does not affect the result.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    every,
    length,
    lit,
    size,
    some,
    sort_array,
    struct,
    when,
)

from airtally.folders import ScratchFolder, materialize
from airtally.llm.anchors import split_segments
from airtally.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    slice_by_size,
    concat_ranges,
    row_sums,
    to_numpy,
)
from airtally.llm.batches import Columns, map_batches, map_groups, with_batch_columns
from airtally.llm.documents import (
    digest,
    row_key,
    temp_column_name,
    text_or_empty,
    written_steps,
)
from airtally.llm.suffix_array import find_repeated_prefixes
from airtally.operators.joins import skew_join

WINDOW_BYTES = 200
MAX_ANCHOR_BYTES = 1 << 20

_LOCATION_SCHEMA = "key binary, start long, length int, anchor long, recurs boolean"
_SEGMENT_SCHEMA = "key binary, start long, anchor long, text binary"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Add ``repeated_spans`` to ``docs``: the sorted, maximal UTF-8 byte ranges covered by repeated windows.

    A window of ``window`` bytes is repeated if it also occurs at any other position, in the same text or another.
    Windows may overlap but never cross text boundaries. Every occurrence is marked, including the first, so duplicate
    rows match each other. Null texts and texts shorter than a window have no spans. ``max_anchor_bytes`` limits the
    amount of text sorted per anchor and does not affect the result.
    """
    return _with_spans(docs, "repeated_spans", window, max_anchor_bytes)


def with_kept_bytes(docs: DataFrame) -> DataFrame:
    """Add ``kept_bytes`` to the output of ``find_repeats``: the bytes outside the spans, possibly not valid UTF-8."""

    def extract_kept_bytes(batch: pa.RecordBatch) -> Columns:
        return {"kept_bytes": [b"".join(parts) for parts in _split_around_spans(batch)]}

    return with_batch_columns(
        docs,
        extract_kept_bytes,
        "kept_bytes binary",
        text_or_empty(),
        col("repeated_spans"),
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, and update ``n_chars`` if the column exists.

    A character split by a span boundary is removed entirely. Documents left with only whitespace after removal are
    dropped, and documents without spans are returned unchanged.
    """

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        return {
            "text": [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in _split_around_spans(batch)
            ]
        }

    spans_col = temp_column_name()
    annotated = _with_spans(docs, spans_col, window, MAX_ANCHOR_BYTES)
    annotated = annotated.select(
        struct("*").dropFields(spans_col).alias("row"),
        col(spans_col).alias("repeated_spans"),
    )
    cleaned = with_batch_columns(
        annotated,
        remove_spans,
        "text string",
        text_or_empty("row.text"),
        col("repeated_spans"),
    )
    is_unchanged = size("repeated_spans") == 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    cleaned = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return cleaned.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _with_spans(
    docs: DataFrame, output_col: str, window: int, max_anchor_bytes: int
) -> DataFrame:
    if not 2 <= window <= max_anchor_bytes <= MAX_ANCHOR_BYTES:
        raise ValueError(
            f"expected 2 <= window <= max_anchor_bytes <= {MAX_ANCHOR_BYTES}"
        )
    anchor_lengths = sorted({max(1, window * tenths // 10) for tenths in (2, 6, 9, 10)})
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    with written_steps(docs.sparkSession) as scratch:
        ranges = _find_repeated_ranges(
            texts, window, anchor_lengths, max_anchor_bytes, scratch
        )
        ranges_by_text = ranges.groupBy("key").agg(
            sort_array(collect_set(struct("start", "stop"))).alias("spans")
        )
        spans = materialize(
            map_batches(
                ranges_by_text, _merge_spans, f"key binary, spans {_SPANS_TYPE}"
            )
        )

    key_col = temp_column_name()
    spans_col = temp_column_name()
    joined = docs.withColumn(key_col, row_key()).join(
        _prevent_broadcast(spans.toDF(key_col, spans_col)), key_col, "left"
    )
    return joined.withColumn(
        output_col, coalesce(spans_col, array().cast(_SPANS_TYPE))
    ).drop(key_col, spans_col)


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join: per-text arrays grow with the corpus, and compressed file size does not bound memory use."""
    return df.hint("merge")


def _find_repeated_ranges(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    max_anchor_bytes: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Find the possibly overlapping ``start`` to ``stop`` ranges covered by repeated windows in each ``key``'s ``text``."""
    segments = _find_shared_segments(texts, window, anchor_lengths[0], scratch)
    distinct_segments = scratch.keep(
        segments.groupBy("anchor", "piece", "text").agg(
            (count("*") > 1).alias("copied")
        )
    )

    # A duplicated segment is repeated in full. It is sorted only because unique segments may match part of it.
    is_skewed = (F.sum(length("text")) > max_anchor_bytes) & lit(
        len(anchor_lengths) > 1
    )
    anchors = distinct_segments.groupBy("anchor").agg(
        every("copied").alias("settled"), is_skewed.alias("crowded")
    )
    anchors = scratch.keep(anchors.filter(~col("settled")).drop("settled"))
    candidates = skew_join(distinct_segments, anchors, ["anchor"])

    to_sort = candidates.filter(~col("crowded")).select(
        "anchor", "piece", "text", "copied"
    )
    ranges = map_groups(
        to_sort,
        "anchor",
        partial(_find_repeated_windows, window=window),
        "piece binary, first long, last long",
    )
    ranges = ranges.union(
        distinct_segments.filter("copied").select("piece", lit(0), length("text"))
    )
    if not anchors.filter("crowded").isEmpty():
        skewed_segments = scratch.keep(
            candidates.filter("crowded").select(col("piece").alias("key"), "text")
        )
        ranges = ranges.union(
            _find_repeated_ranges(
                skewed_segments, window, anchor_lengths[1:], max_anchor_bytes, scratch
            )
        )

    joined = skew_join(segments.select("key", "start", "piece"), ranges, ["piece"])
    return joined.selectExpr("key", "start + first AS start", "start + last AS stop")


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_length: int, scratch: ScratchFolder
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. Locations are computed first to avoid copying the rest."""
    with ScratchFolder(texts.sparkSession) as temp_scratch:
        locate = partial(_locate_segments, window=window, anchor_length=anchor_length)
        locations = temp_scratch.keep(map_batches(texts, locate, _LOCATION_SCHEMA))
        shared_anchors = (
            locations.groupBy("anchor")
            .agg(((count("*") > 1) | some("recurs")).alias("shared"))
            .filter("shared")
        )
        shared_locations = temp_scratch.keep(
            skew_join(locations, shared_anchors, ["anchor"], "left_semi")
            .groupBy("key")
            .agg(
                sort_array(collect_set(struct("start", "length", "anchor"))).alias(
                    "places"
                )
            )
        )
        segments = map_batches(
            texts.join(_prevent_broadcast(shared_locations), "key"),
            _extract_segments,
            _SEGMENT_SCHEMA,
        )
        return scratch.keep(segments.withColumn("piece", digest(col("text"))))


def _locate_segments(batch: pa.RecordBatch, window: int, anchor_length: int) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    segments = split_segments(data, offsets, window, anchor_length)
    rows = np.searchsorted(offsets, segments["start"], "right") - 1
    segments["start"] -= offsets[rows]
    return {"key": batch["key"].take(rows)} | {
        name: segments[name].copy() for name in segments.dtype.names
    }


def _extract_segments(batch: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    rows = to_numpy(pc.list_parent_indices(batch["places"]))
    starts, lengths, anchors = map(to_numpy, batch["places"].flatten().flatten())
    buffer = data.tobytes()
    buffer_starts = offsets[rows] + starts
    segment_bytes = b"".join(
        [
            buffer[start:stop]
            for start, stop in zip(
                buffer_starts.tolist(), (buffer_starts + lengths).tolist()
            )
        ]
    )
    texts = to_binary_array(
        np.frombuffer(segment_bytes, np.uint8), lengths_to_offsets(lengths)
    )
    return {
        "key": batch["key"].take(rows),
        "start": starts,
        "anchor": anchors,
        "text": texts,
    }


def _find_repeated_windows(
    pieces: pa.RecordBatch, groups: np.ndarray, window: int
) -> Iterator[Columns]:
    """Find runs of repeated windows in segments. Anchor groups are sorted together in cache-sized chunks."""
    for chunk in slice_by_size(
        row_sums(to_numpy(pc.binary_length(pieces["text"])), groups), 1 << 16
    ):
        batch = pieces[groups[chunk.start] : groups[chunk.stop]]
        data, offsets = flatten_bytes(batch["text"])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = (
            True
        )

        boundaries = np.flatnonzero(
            np.diff(
                find_repeated_prefixes(data, is_window_start, window), prepend=False
            )
        )
        rows = np.searchsorted(offsets, boundaries[::2], "right") - 1
        starts = boundaries[::2] - offsets[rows]
        stops = boundaries[1::2] - offsets[rows] + window - 1
        is_unique = ~to_numpy(batch["copied"])[rows]
        yield {
            "piece": batch["piece"].take(rows[is_unique]),
            "first": starts[is_unique],
            "last": stops[is_unique],
        }


def _merge_spans(batch: pa.RecordBatch) -> Columns:
    """Merge sorted spans that overlap or are adjacent."""
    rows = to_numpy(pc.list_parent_indices(batch["spans"]))
    starts, stops = map(to_numpy, batch["spans"].flatten().flatten())
    # Put the row index in the high bits so a single running maximum works across all texts.
    row_prefix = rows.astype(np.int64) << 32
    running_max = np.maximum.accumulate(stops + row_prefix)
    group_starts = np.flatnonzero(
        np.append(True, (starts + row_prefix)[1:] > running_max[:-1])
    )
    merged = pa.StructArray.from_arrays(
        [starts[group_starts], np.maximum.reduceat(stops, group_starts)],
        ["start", "stop"],
    )
    offsets = np.searchsorted(rows[group_starts], np.arange(len(batch) + 1))
    return {
        "key": batch["key"],
        "spans": pa.LargeListArray.from_arrays(offsets, merged),
    }


def _split_around_spans(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """Yield the byte slices before, between and after the repeated spans of each text."""
    for text, spans in zip(
        batch["text"].cast(pa.large_binary()).to_pylist(),
        batch["repeated_spans"].to_pylist(),
    ):
        boundaries = [
            0,
            *(offset for span in spans for offset in (span["start"], span["stop"])),
            len(text),
        ]
        yield [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
