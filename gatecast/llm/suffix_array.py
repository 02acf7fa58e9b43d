"""DC3 (difference cover modulo 3) suffix sorting for one shard of a distributed suffix array.

This is a vectorized implementation of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix
Array Construction", 2006.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of an array of positive integers, in lexicographic order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(n, int(padded.max())) + 2
    pairs = padded[:-1] * base + padded[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at positions 1 and 2 modulo 3, and recurse on their ranks if there are ties.
    # An empty sentinel suffix may end the first half, so comparisons do not run into the second.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples, triple_ranks = np.unique(
        pairs[sample] * base + padded[sample + 2], return_inverse=True
    )
    sample = sample[
        (
            np.argsort(triple_ranks)
            if len(triples) == len(sample)
            else build_suffix_array(triple_ranks + 1)
        )
    ]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]

    # After skipping one or two symbols, any two suffixes are both in the sample and compare by rank.
    def one_symbol_sort_key(starts: np.ndarray) -> np.ndarray:
        return padded[starts] * base + rank[starts + 1]

    def two_symbol_sort_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * base + rank[starts + 2]

    non_sample = np.arange(0, n, 3)
    non_sample = non_sample[np.argsort(one_symbol_sort_key(non_sample))]
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(
            one_symbol_sort_key(sample[is_mod1]), one_symbol_sort_key(non_sample)
        )
        + np.searchsorted(
            two_symbol_sort_key(sample[~is_mod1]), two_symbol_sort_key(non_sample)
        )
    )
    suffix_array = np.full(n, -1)
    suffix_array[merge_positions] = non_sample
    suffix_array[suffix_array < 0] = sample
    return suffix_array


def find_first_occurrences(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the first position of each distinct ``length``-byte substring in ``data``.

    Only positions marked in ``is_start`` are considered. Suffixes that share a prefix are adjacent
    in the suffix array, so comparing neighbors is enough.
    """
    sorted_starts = build_suffix_array(data.astype(np.int64) + 1)
    sorted_starts = sorted_starts[is_start[sorted_starts]]
    if len(sorted_starts) == 0:
        return sorted_starts
    prefixes = sliding_window_view(data, length)[sorted_starts]
    is_new_prefix = np.append(True, (prefixes[1:] != prefixes[:-1]).any(axis=1))
    return np.minimum.reduceat(sorted_starts, np.flatnonzero(is_new_prefix))
