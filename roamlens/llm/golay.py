"""Fuzzy join keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its nearest. Flipping one
bit leaves the word within distance 4 of that codeword, and no word has more than six codewords in
that radius. The 12-bit indices of these codewords are therefore keys that tolerate a 1-bit error.

A fingerprint is split into three segments, and each key covers two cyclically adjacent segments.
If two fingerprints differ in at most 2 bits, some segment is identical and the next differs in at
most one bit. If they differ in 3, two segments differ in at most one bit each. In both cases, an
index key of one fingerprint is among the probe keys of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from roamlens.llm.batches import build_list_array

MAX_DISTANCE = 3

WORD_BITS, CHECK_BITS = 23, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_MAX_NEARBY = 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


@cache
def error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, sorted by weight, padded with -1."""
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    errors = errors[np.argsort(compute_syndromes(errors), kind="stable")]
    syndromes = compute_syndromes(errors)
    table = np.full((1 << CHECK_BITS, _MAX_NEARBY), -1)
    table[
        syndromes, np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    ] = errors
    return table


def index_keys(fingerprint: Column, max_distance: int) -> Column:
    """Return the three join keys used to index a fingerprint."""
    return _build_keys(fingerprint, max_distance, error_table()[:, :1])


def probe_keys(fingerprint: Column, max_distance: int) -> Column:
    """Return keys that include an index key of every fingerprint within `max_distance` bits."""
    return _build_keys(fingerprint, max_distance, error_table())


def _build_keys(
    fingerprint: Column, max_distance: int, error_patterns: np.ndarray
) -> Column:
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")

    def decode(words: np.ndarray) -> np.ndarray:
        """Return the indices of each word's nearby codewords, padded with negative values."""
        return (words[:, None] ^ error_patterns[compute_syndromes(words)]) >> CHECK_BITS

    @arrow_udf("array<long>")
    def golay_keys(fingerprints: pa.Array) -> pa.Array:
        bits = fingerprints.to_numpy()
        segments = [bits >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
        segment_keys = []
        for i, (segment, next_segment) in enumerate(
            zip(segments, segments[1:] + segments[:1])
        ):
            prefix = (
                decode(segment) if max_distance == MAX_DISTANCE else segment[:, None]
            )
            pairs = (
                prefix[:, :, None] << WORD_BITS - CHECK_BITS
                | decode(next_segment)[:, None, :]
            )
            segment_keys.append(pairs.reshape(len(bits), -1) << 2 | i)
        keys = np.hstack(segment_keys)
        return build_list_array(np.nonzero(keys >= 0)[0], keys[keys >= 0], len(bits))

    return golay_keys(fingerprint)
