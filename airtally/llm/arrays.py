"""Array helpers for executor-side code. Ragged data is stored as a flat array plus row *offsets*."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than numpy's hash table."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, code) pairs. All values must be below 2**31."""
    pairs = distinct(rows.astype(np.int64) << 32 | codes)
    return pairs >> 32, pairs & 0xFFFFFFFF


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows totalling about ``target_size``, or more if a single row exceeds it."""
    offsets = lengths_to_offsets(sizes)
    split_points = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / target_size)), endpoint=False
    )
    boundaries = distinct(np.append(np.searchsorted(offsets, split_points), len(sizes)))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values."""
    mixed = left * _GOLDEN
    mixed += right
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIXER
    return mixed


def hash_windows(values: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of ``length`` items, where each input value already represents ``covered`` items."""
    while covered < length:
        step = min(covered, length - covered)
        values = combine_hashes(values[:-step], values[step:])
        covered = covered + step
    return values


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array of any type to numpy, copying only when necessary."""
    return values.to_numpy(zero_copy_only=False)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def compress_ints(values: np.ndarray, dtype: str) -> bytes:
    """Compress integers by byte plane, so that unused high bytes take almost no space."""
    values = np.ascontiguousarray(values, dtype)
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_ints(compressed: bytes, dtype: str) -> np.ndarray:
    """Decompress integers written by ``compress_ints``."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.flatten().view(dtype)
