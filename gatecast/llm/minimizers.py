"""Minimizer-based text segmentation, in which identical windows always get the same anchor.

A window's anchor is its minimizer: the smallest hash among its fixed-width substrings (Roberts et
al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). It depends only on
the window's bytes, and adjacent windows usually share it.
"""

from collections.abc import Callable

import numpy as np

_POSITION_BITS = 16
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_minimizer_segments(
    data: bytes, length: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``starts``, ``ends`` and ``anchors``; windows starting in one range share an anchor.

    Windows are ``length`` bytes long and anchors hash ``width`` bytes. No window occurs twice in a
    segment, since its anchor would then be at two positions. Long texts are processed in chunks.
    """
    chunk_size = (1 << _POSITION_BITS) - length
    chunk_segments = [(np.empty(0, np.int64),) * 3]
    for chunk_start in range(0, len(data) - length + 1, chunk_size):
        hashes = _hash_windows(
            data[chunk_start : chunk_start + chunk_size + length - 1], width
        )
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _reduce_sliding_windows(
            indexed_hashes, length - width + 1, np.minimum
        )
        boundaries = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        starts = np.append(0, boundaries)
        ends = np.append(boundaries, len(minimizers))
        anchors = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)
        chunk_segments.append((chunk_start + starts, chunk_start + ends, anchors))
    starts, ends, anchors = map(np.concatenate, zip(*chunk_segments, strict=True))
    return starts, ends, anchors


def _hash_windows(data: bytes, width: int) -> np.ndarray:
    """Hash each ``width``-byte window, using a strided view to read up to 8 bytes as one integer."""
    word_size = min(1 << width.bit_length() - 1, 8)
    words = np.ndarray(
        len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
    ).astype(np.uint64)
    return _combine_hashes(
        _reduce_sliding_windows(words, width, _combine_hashes, word_size), np.uint64(0)
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> np.uint64(29)) * _ODD_MULTIPLIER + right


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable, covered_width=1
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values
