"""Suffix sorting with the difference cover {1, 2} modulo 3 (DC3; Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three ranks of this size fit into one 64-bit sort key.
MAX_SYMBOLS = (1 << 21) - 2


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. Symbols must be at least 1."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(
            f"one task sorts at most {MAX_SYMBOLS} symbols at a time, not {size}"
        )
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, [0, 0, 0]], dtype=np.int64)
    base = max(int(text.max()), size) + 1

    # Rank the sampled triples. The mod-1 positions may end with a sentinel triple that separates them from mod-2.
    mod1 = np.arange(1, size + 1, 3)
    mod2 = np.arange(2, size, 3)
    sample = np.concatenate([mod1, mod2])
    triples, triple_ranks = np.unique(
        (text[sample] * base + text[sample + 1]) * base + text[sample + 2],
        return_inverse=True,
    )

    # If any ranks are tied, sort the sampled suffixes by recursing on the sequence of ranks.
    sample = sample[
        (
            build_suffix_array(triple_ranks + 1)
            if len(triples) < len(sample)
            else np.argsort(triple_ranks)
        )
    ]
    sample = sample[sample < size]
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def mod1_sort_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * base + rank[starts + 1]

    def mod2_sort_key(starts: np.ndarray) -> np.ndarray:
        return (text[starts] * base + text[starts + 1]) * base + rank[starts + 2]

    # A mod-0 suffix is comparable with any other: after one or two symbols, both reach sampled suffixes of known rank.
    mod0 = np.arange(0, size, 3)
    mod0 = mod0[np.argsort(mod1_sort_key(mod0))]
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(mod0))
    positions += np.searchsorted(mod1_sort_key(sample[is_mod1]), mod1_sort_key(mod0))
    positions += np.searchsorted(mod2_sort_key(sample[~is_mod1]), mod2_sort_key(mod0))

    merged = np.full(size, -1)
    merged[positions] = mod0
    merged[merged < 0] = sample
    return merged


def find_repeated_prefixes(
    data: np.ndarray, is_candidate: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the candidate suffixes of ``data`` that share their first ``length`` bytes with another candidate.

    Such suffixes are adjacent in the suffix array. Every candidate suffix must be at least ``length`` bytes long.
    """
    suffix_array = build_suffix_array(data.astype(np.int64) + 1)
    suffix_array = suffix_array[is_candidate[suffix_array]]
    prefixes = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    chunk_size = max(1, (1 << 20) // length)
    for chunk_start in range(0, len(suffix_array), chunk_size):
        starts = suffix_array[chunk_start : chunk_start + chunk_size + 1]
        sorted_prefixes = prefixes[starts]
        matches_next = (sorted_prefixes[1:] == sorted_prefixes[:-1]).all(axis=1)
        is_repeated[starts[1:][matches_next]] = is_repeated[
            starts[:-1][matches_next]
        ] = True
    return is_repeated
