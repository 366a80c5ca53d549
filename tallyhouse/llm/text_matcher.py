"""Executor-side steps of near-duplicate detection, each operating on a bounded number of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.classes import merge_roots
from tallyhouse.llm.dart_minhash import (
    WeightedSets,
    compute_dart_signatures,
    build_shingle_sets,
)
from tallyhouse.llm.spans import prefix_sums, concat_ranges, segment_ids

SHARDED_SETS_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "node", "component"], pa.int64())
    | {"elements": pa.list_(pa.int64()), "weights": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """The similarity threshold, LSH parameters and matching steps for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 10,000 for a pair exactly at the threshold, and about
    1 in 4 million at a similarity of 0.85. A pair below the threshold is never linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_load: int = 2 * 2**20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.bands <= 256):
            raise ValueError(
                "The threshold must be above 0 and up to 1, and there may be 1 to 256 bands."
            )

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    def sign(self, texts: pa.Array) -> dict:
        signatures = compute_dart_signatures(
            build_shingle_sets(texts, self.shingle_words), self.coordinates
        )
        return {"signature": [row.tobytes() for row in signatures]}

    def buckets(self) -> Column:
        """Return one LSH bucket key per band of `signature`, with the band index in its lowest byte."""
        values = [
            F.substring("signature", band * self.band_size + 1, self.band_size)
            for band in range(self.bands)
        ]
        return F.array(
            *[
                F.shiftleft(F.xxhash64(value), 8) + band
                for band, value in enumerate(values)
            ]
        )

    def _plausible(self, tile: pa.Table) -> np.ndarray:
        """Return a mask of the row pairs assigned to this tile whose signatures are similar enough to verify."""
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        blocks = tile["block"].to_numpy()
        components = tile["component"].to_numpy()
        low, high, earlier_bands = (
            tile[name][0].as_py() for name in ("low", "high", "earlier_bands")
        )
        stddev = math.sqrt(self.coordinates * self.threshold * (1 - self.threshold))
        min_matches = self.coordinates * self.threshold - 4.3 * stddev

        is_candidate = np.zeros((len(tile), len(tile)), bool)
        for row in np.flatnonzero(blocks == low):
            candidates = np.flatnonzero(
                (blocks == high) & (components != components[row]) & ~is_candidate[row]
            )
            candidates = candidates[candidates > row] if low == high else candidates
            matches = signatures[candidates] == signatures[row]
            is_close = np.count_nonzero(matches, axis=1) >= min_matches
            if is_close.any():
                band_matches = (
                    matches[is_close]
                    .reshape(-1, self.bands, self.band_size)
                    .all(axis=2)
                )
                candidates = candidates[is_close][
                    ~band_matches[:, :earlier_bands].any(axis=1)
                ]
                is_candidate[row, candidates] = is_candidate[candidates, row] = True
        return is_candidate

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows in a candidate pair, whose texts are needed for exact verification."""
        return tile.filter(self._plausible(tile).any(axis=1))

    def link(self, tile: pa.Table) -> pa.Table:
        """Return enough `(a, b)` edges to connect all of the tile's components that share a near-duplicate pair."""
        is_candidate = self._plausible(tile)
        sets = build_shingle_sets(tile["text"].combine_chunks(), self.shingle_words)
        components, component_idx = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        shingle_ids, unique_shingles = pd.factorize(sets.elements)
        totals = sets.totals(sets.weights)
        shared = sets.shared_weights(component_idx)
        sizes = np.diff(sets.bounds)

        roots = np.arange(len(components))
        row_weights = np.zeros(len(unique_shingles))
        for row in range(len(tile)):
            min_overlap = (totals[row] + totals) * self.threshold / (
                1 + self.threshold
            ) - 1e-9
            needs_check = is_candidate[row] & (
                roots[component_idx] != roots[component_idx[row]]
            )
            candidates = (
                np.flatnonzero(
                    (needs_check & (np.minimum(shared[row], shared) >= min_overlap))[
                        row:
                    ]
                )
                + row
            )
            if len(candidates) == 0:
                continue
            row_slice = slice(*sets.bounds[row : row + 2])
            candidate_offsets = concat_ranges(
                sets.bounds[candidates], sizes[candidates]
            )
            row_weights[shingle_ids[row_slice]] = sets.weights[row_slice]
            overlap = np.minimum(
                row_weights[shingle_ids[candidate_offsets]],
                sets.weights[candidate_offsets],
            )
            row_weights[shingle_ids[row_slice]] = 0
            matches = candidates[
                np.add.reduceat(overlap, prefix_sums(sizes[candidates])[:-1])
                >= min_overlap[candidates]
            ]
            merge_roots(
                roots, np.full(len(matches), component_idx[row]), component_idx[matches]
            )
        return pa.table({"a": components, "b": components[roots]}).filter(
            roots != np.arange(len(roots))
        )

    def shard(self, texts: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
        """Convert (node, component, text) rows to `SHARDED_SETS_SCHEMA`, partitioning each set by shingle hash."""
        sets = build_shingle_sets(texts["text"], self.shingle_words)
        elements = sets.elements.view(np.int64)
        keys = segment_ids(sets.bounds) * n_shards + elements % n_shards
        order = np.argsort(keys, kind="stable")
        unique_keys, sizes = np.unique(keys, return_counts=True)
        lists = [
            pa.ListArray.from_arrays(prefix_sums(sizes), values[order])
            for values in (elements, sets.weights)
        ]
        nodes = texts.select(["node", "component"]).take(unique_keys // n_shards)
        return pa.record_batch(
            [unique_keys % n_shards, *nodes.columns, *lists], schema=SHARDED_SETS_SCHEMA
        )


def weigh_shard(shard: pa.Table) -> pa.Table:
    """Compute (node, weight, shared) for one shard of `SHARDED_SETS_SCHEMA` rows.

    `shared` is the part of the node's weight that overlaps with other components.
    """
    elements, weights = (
        shard[name].combine_chunks() for name in ("elements", "weights")
    )
    bounds = prefix_sums(elements.value_lengths().to_numpy())
    sets = WeightedSets(
        elements.flatten().to_numpy(), weights.flatten().to_numpy(), bounds
    )
    shared = sets.shared_weights(shard["component"].to_numpy())
    return pa.table(
        {"node": shard["node"], "weight": sets.totals(sets.weights), "shared": shared}
    )
