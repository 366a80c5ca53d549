"""Weighted shingle sets and their DartMinHash signatures (Christiani, "DartMinHash", 2020).

Each shingle defines pseudorandom points ("darts") in a (weight, rank) plane, shared by all texts. A dart
hits a text if it falls below the text's weight for that shingle. Each dart is assigned to one signature
coordinate, and the signature keeps the minimum-rank hit per coordinate. Two texts match in a coordinate with
probability equal to their weighted Jaccard similarity. Only low-rank darts are generated, so a signature of
k coordinates costs about shingles + k log k steps instead of shingles * k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.spans import (
    GOLDEN_GAMMA,
    split_lowercase_words,
    prefix_sums,
    concat_ranges,
    segment_ids,
    mix64,
    window_hashes,
)
from tallyhouse.llm.workers import byte_sizes, chunk_slices

# Shingle hash width, leaving the high bits of a 64-bit word for the text's index within its chunk.
_SHINGLE_BITS = 52
_NO_HIT = np.iinfo(np.uint64).max
# Poisson inverse CDF table: the number of darts in a unit-area region, indexed by 16 bits of the region's hash.
_DART_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty weighted sets in CSR layout: set i has the distinct `elements[bounds[i]:bounds[i + 1]]`."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element values within each set."""
        return np.add.reduceat(values, self.bounds[:-1])

    def shared_weights(self, group_ids: np.ndarray) -> np.ndarray:
        """Sum each set's weights for elements also found in another group: an upper bound on cross-group overlap."""
        codes, uniques = pd.factorize(self.elements)
        element_groups = group_ids[segment_ids(self.bounds)]
        representative_group = np.empty(len(uniques), group_ids.dtype)
        representative_group[codes] = element_groups
        is_shared = (
            np.bincount(codes, element_groups != representative_group[codes]) > 0
        )
        return self.totals(self.weights * is_shared[codes])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build each text's weighted set of lowercase word n-grams; a too-short or empty text yields one shingle.

    A shingle that occurs n times has weight 1 + ln n, so repetition counts but cannot dominate the rest of a text.
    """
    elements, counts, sizes = [], [], []
    for row_slice in chunk_slices(byte_sizes(texts)):
        hashes, offsets = window_hashes(
            *split_lowercase_words(texts[row_slice]), shingle_size
        )
        packed_keys = segment_ids(offsets).astype(
            np.uint64
        ) << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS)
        unique_keys, occurrences = np.unique(packed_keys, return_counts=True)
        elements.append(unique_keys & (2**_SHINGLE_BITS - 1))
        counts.append(occurrences)
        sizes.append(np.bincount((unique_keys >> _SHINGLE_BITS).astype(np.int64)))
    weights = 1 + np.log(np.concatenate(counts))
    return WeightedSets(
        np.concatenate(elements), weights, prefix_sums(np.concatenate(sizes))
    )


def _derive_child_hashes(
    parent_hashes: np.ndarray, start: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Derive `counts` children per hash, indexed from `start`. Return (parent indices, child indices, hashes)."""
    parent_idx = np.repeat(np.arange(len(parent_hashes)), counts)
    child_idx = concat_ranges(start, counts)
    return (
        parent_idx,
        child_idx,
        mix64(
            parent_hashes[parent_idx] + (child_idx + 1).view(np.uint64) * GOLDEN_GAMMA
        ),
    )


def compute_dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a signature of `num_hashes` bytes per set, using the low byte of each coordinate's minimum dart rank.

    Each element's (weight, rank) plane is divided into unit regions. For sets with incomplete signatures,
    each iteration extends the rank range far enough that every coordinate is likely to get a hit.
    """
    element_idx, weight_level, strip_hashes = _derive_child_hashes(
        sets.elements, 0, np.ceil(sets.weights).astype(np.int64)
    )
    set_ids = segment_ids(sets.bounds)[element_idx]
    weight_limits = (sets.weights[element_idx] - weight_level) * 2**16
    rank_step = np.ceil(
        num_hashes * (math.log(num_hashes) + 1) / sets.totals(sets.weights)
    ).astype(np.int64)
    rank_start = np.zeros_like(rank_step)
    min_ranks = np.full((len(rank_step), num_hashes), _NO_HIT)
    while len(strip_hashes):
        strip_idx, rank_unit, region_hashes = _derive_child_hashes(
            strip_hashes, rank_start[set_ids], rank_step[set_ids]
        )
        region_idx, _, darts = _derive_child_hashes(
            region_hashes, 0, _DART_COUNT_TABLE[region_hashes.astype(np.uint16)]
        )
        strip_idx = strip_idx[region_idx]
        # Dart bit layout, from low to high: weight within the region (16), coordinate (16), rank (32).
        coordinate = ((darts >> 16 & 0xFFFF) * np.uint64(num_hashes) >> 16).view(
            np.int64
        )
        ranks = rank_unit[region_idx].view(np.uint64) << 32 | darts >> 32
        ranks[darts.astype(np.uint16) >= weight_limits[strip_idx]] = _NO_HIT
        np.minimum.at(
            min_ranks.reshape(-1), set_ids[strip_idx] * num_hashes + coordinate, ranks
        )

        rank_start += rank_step
        is_incomplete = (min_ranks == _NO_HIT).any(axis=1)[set_ids]
        strip_hashes = strip_hashes[is_incomplete]
        set_ids = set_ids[is_incomplete]
        weight_limits = weight_limits[is_incomplete]
    return min_ranks.astype(np.uint8)
