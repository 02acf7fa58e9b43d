"""Golay-code search keys for matching 64-bit fingerprints within a small Hamming distance.

Every 23-bit segment is within three bits of exactly one of the code's 4,096 codewords. Decoding a
segment and its 23 neighbours gives one or six codeword indices. Two segments that differ in at
most two bits have a common neighbour, and therefore share an index.

An index alone would give only 4,096 buckets, so each key also includes exact-match blocks of the
remaining bits. The pigeonhole principle determines the block combinations needed for full recall.
"""

import json
from functools import cache, reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    concat,
    from_json,
    lit,
    shiftright,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from gatecast.llm.columns import bind_once

SEGMENT_BITS, CHECK_BITS = 23, 11
# The generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_SEGMENT_ERRORS = 2
_MAX_EXACT_BLOCKS = 6


class Probe(NamedTuple):
    """Key spec: the exact-match bits in ``mask``, plus an optional segment at offset ``fuzzy``.

    That segment is matched by its codeword indices.
    """

    fuzzy: int | None
    mask: int


def compute_syndrome(segment: int) -> int:
    """Return the segment modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(CHECK_BITS, SEGMENT_BITS)):
        if segment >> bit & 1:
            segment ^= GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
    return segment


@cache
def index_flips() -> list[list[int]]:
    """Return, per syndrome, the XOR masks from a segment's top 12 bits to nearby codeword indices."""
    bits = [1 << bit for bit in range(SEGMENT_BITS)]
    error_by_syndrome = {
        compute_syndrome(sum(c)): sum(c)
        for weight in range(4)
        for c in combinations(bits, weight)
    }
    flips = [(flip, compute_syndrome(flip)) for flip in (0, *bits)]
    return [
        sorted(
            {
                (flip ^ error_by_syndrome[syndrome ^ flip_syndrome]) >> CHECK_BITS
                for flip, flip_syndrome in flips
            }
        )
        for syndrome in range(1 << CHECK_BITS)
    ]


def build_probes(
    max_distance: int, exact_blocks: int = 2, first_bit: int = 0
) -> list[Probe]:
    """Build probes that guarantee a shared key for fingerprints within ``max_distance``.

    The first segment has zero, one to two, or at least three bit errors. In the first two cases it
    is matched exactly or by its codeword indices, together with error-free blocks of the remaining
    bits. In the last case, the error budget drops by three and the next segment is handled
    recursively.
    """
    if max_distance < 0:
        return []
    next_bit = first_bit + SEGMENT_BITS
    if next_bit > 64:
        return [
            Probe(None, mask)
            for mask in _build_block_masks(first_bit, max_distance, exact_blocks)
        ]
    segment_mask = (1 << next_bit) - (1 << first_bit)
    return [
        *(
            Probe(None, segment_mask | m)
            for m in _build_block_masks(next_bit, max_distance, exact_blocks - 1)
        ),
        *(
            Probe(first_bit, m)
            for m in _build_block_masks(next_bit, max_distance - 1, exact_blocks)
        ),
        *build_probes(max_distance - _MAX_SEGMENT_ERRORS - 1, exact_blocks, next_bit),
    ]


def choose_exact_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the block count that minimizes the number of keys plus expected random collisions."""

    def estimate_cost(exact_blocks: int) -> float:
        cost = 0.0
        for probe in build_probes(max_distance, exact_blocks):
            num_keys, index_bits = (
                (1, 0) if probe.fuzzy is None else (6, SEGMENT_BITS - CHECK_BITS)
            )
            cost += num_keys * (
                1
                + num_fingerprints
                * num_keys
                / 2 ** (index_bits + probe.mask.bit_count())
            )
        return cost

    return min(range(2, _MAX_EXACT_BLOCKS + 1), key=estimate_cost)


def search_keys(
    fingerprint: Column, max_distance: int, exact_blocks: int = 2
) -> Column:
    """Return an array of all search keys for a fingerprint (about 65 for a distance of 4)."""
    probes = build_probes(max_distance, exact_blocks)
    segment_offsets = sorted({probe.fuzzy for probe in probes} - {None})

    def build_keys(probe_id: int, probe: Probe, decoded: Column) -> Column:
        indices = (
            lit([0])
            if probe.fuzzy is None
            else decoded[segment_offsets.index(probe.fuzzy)]
        )
        signed_mask = probe.mask - (probe.mask >> 63 << 64)
        exact_bits = fingerprint.bitwiseAND(lit(signed_mask).cast("long"))
        return transform(
            indices, lambda index: xxhash64(lit(probe_id), index, exact_bits)
        )

    decoded = array(
        *(_golay_indices(fingerprint, bit) for bit in segment_offsets)
    ).cast("array<array<int>>")
    indexed_probes = list(enumerate(probes))
    return bind_once(
        decoded,
        lambda indices: concat(
            *(build_keys(*pair, indices) for pair in indexed_probes)
        ),
    )


def _golay_indices(fingerprint: Column, first_bit: int) -> Column:
    segment = shiftrightunsigned(fingerprint, first_bit).bitwiseAND(
        (1 << SEGMENT_BITS) - 1
    )
    # The syndrome is linear in the segment, so each of its bits is the parity under a fixed mask.
    parity_masks = [
        sum(
            1 << bit
            for bit in range(SEGMENT_BITS)
            if compute_syndrome(1 << bit) >> check_bit & 1
        )
        for check_bit in range(CHECK_BITS)
    ]
    parities = (
        bit_count(segment.bitwiseAND(m)) % 2 * (1 << i)
        for i, m in enumerate(parity_masks)
    )
    lookup_table = from_json(lit(json.dumps(index_flips())), "array<array<int>>")
    data_bits = shiftright(segment, CHECK_BITS).cast("int")
    return transform(
        lookup_table[reduce(add, parities)], lambda flips: data_bits.bitwiseXOR(flips)
    )


def _build_block_masks(first_bit: int, max_errors: int, exact_blocks: int) -> list[int]:
    """Build masks from ``first_bit`` up so that at least one avoids any ``max_errors`` bit errors."""
    if max_errors < 0:
        return []
    num_blocks = max_errors + exact_blocks
    blocks = [
        sum(1 << bit for bit in range(first_bit + i, 64, num_blocks))
        for i in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, exact_blocks)]
