"""Content-defined segmentation of texts, so that identical byte windows can be shuffled to the same task.

A window's *anchor* is its minimizer: the minimum hash of its substrings of a shorter, fixed length (Roberts et al.,
Bioinformatics 2004). Identical windows share an anchor, as do most adjacent windows. A *segment* is a run of windows
with the same anchor. Every window of every text starts in exactly one segment, which is shorter than two windows.
"""

import numpy as np

from airtally.llm.arrays import distinct, concat_ranges, find_run_offsets, hash_windows

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15

SEGMENT_DTYPE = np.dtype(
    [("start", np.int64), ("length", np.int32), ("anchor", np.int64), ("recurs", bool)]
)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Split concatenated texts into segments. ``recurs`` is set whenever an anchor repeats within its segment."""
    span = window - anchor_length + 1
    n_windows = len(data) - window + 1
    text_edges = distinct(np.concatenate([offsets, offsets - window + 1]))
    segment_chunks = [np.empty(0, SEGMENT_DTYPE)]
    for start in range(0, n_windows, _CHUNK_SIZE):
        stop = min(start + _CHUNK_SIZE, n_windows)
        hashes = _hash_substrings(data[start : stop + window - 1], anchor_length)
        anchors = _sliding_reduce(np.minimum, hashes, span)

        inner_edges = text_edges[
            np.searchsorted(text_edges, start) : np.searchsorted(text_edges, stop)
        ]
        edges = distinct(
            np.concatenate([find_run_offsets(anchors) + start, inner_edges])
        )
        within_text = (
            edges[:-1] + window
            <= offsets[np.searchsorted(offsets, edges[:-1], "right")]
        )
        starts, counts = _split_long_runs(
            span, edges[:-1][within_text], np.diff(edges)[within_text]
        )

        segments = np.empty(len(starts), SEGMENT_DTYPE)
        segments["start"], segments["length"], segments["anchor"] = (
            starts,
            counts + window - 1,
            anchors[starts - start],
        )
        segments["recurs"] = np.isin(
            segments["anchor"], _find_recurring_anchors(hashes, anchors, span)
        )
        segment_chunks.append(segments)
    return np.concatenate(segment_chunks)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    if length <= 8:
        return hash_windows(data.astype(np.uint64), length).view(np.int64)
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    return hash_windows(uint64_windows, length, covered=8).view(np.int64)


def _sliding_reduce(
    min_or_max: np.ufunc, values: np.ndarray, length: int
) -> np.ndarray:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = min_or_max(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_long_runs(
    limit: int, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs longer than ``limit``. These occur only in periodic text, so most of the parts are duplicates."""
    n_parts = -(-counts // limit)
    part_offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * limit
    return np.repeat(starts, n_parts) + part_offsets, np.minimum(
        np.repeat(counts, n_parts) - part_offsets, limit
    )


def _find_recurring_anchors(
    hashes: np.ndarray, anchors: np.ndarray, span: int
) -> np.ndarray:
    """Return the anchors selected at two positions with no other anchor selected in between."""
    padded = np.pad(anchors, span - 1, constant_values=np.iinfo(np.int64).min)
    selected = hashes[_sliding_reduce(np.maximum, padded, span) == hashes]
    return distinct(selected[1:][selected[1:] == selected[:-1]])
