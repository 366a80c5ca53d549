"""A compact hash table for short strings with vectorized lookups."""

import numpy as np

from tallyhouse.llm.spans import GOLDEN_GAMMA, Spans

KEY_BYTES = 24

_KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * np.uint8(0xFF)).view(
    "<u8"
)


def build_piece_keys(pieces: Spans) -> np.ndarray:
    """Encode each piece as three 64-bit words holding its first 23 bytes and its length, capped at 24."""
    lengths = np.minimum(pieces.lengths, KEY_BYTES)
    keys = pieces.read(f"V{KEY_BYTES}", pieces.starts).view("<u8").reshape(-1, 3)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class PieceHashTable:
    """A linear-probing hash table that assigns ids to up to `capacity` pieces in insertion order.

    Keys store the raw bytes, so hash collisions never cause false matches. Pieces of `KEY_BYTES` bytes or
    more are assigned an id but cannot be looked up.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.size = 0
        self._bits = (2 * capacity + 1).bit_length()
        self._keys = np.zeros((capacity + 1, 3), np.uint64)
        self._slots = np.full(2**self._bits, -1, np.int32)

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = (
            keys[:, 0] + (keys[:, 1] + keys[:, 2] * GOLDEN_GAMMA) * GOLDEN_GAMMA
        ) * GOLDEN_GAMMA
        hashes ^= hashes >> 32
        return ((hashes * GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64)

    def _hold_others(self, entry_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        difference = self._keys.take(entry_ids, axis=0) ^ keys
        return (entry_ids >= 0) & (
            (difference[:, 0] | difference[:, 1] | difference[:, 2]) != 0
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is not found."""
        slots = self._home_slots(keys)
        entry_ids = self._slots[slots]
        probing = np.flatnonzero(self._hold_others(entry_ids, keys))
        while len(probing):
            slots[probing] += 1
            entry_ids[probing] = self._slots.take(slots[probing], mode="wrap")
            probing = probing[self._hold_others(entry_ids[probing], keys[probing])]
        return entry_ids

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys and return their ids. The keys must be distinct and not already in the table."""
        entry_ids = np.arange(self.size, self.size + len(keys))
        self._keys[entry_ids] = keys
        self.size += len(keys)
        fits_in_key = keys[:, 2] >> 56 < KEY_BYTES
        pending_ids = entry_ids[fits_in_key]
        slots = self._home_slots(keys[fits_in_key])
        while len(pending_ids):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending_ids[is_free]
            collided = self._slots[slots] != pending_ids
            pending_ids = pending_ids[collided]
            slots = (slots[collided] + 1) % len(self._slots)
        return entry_ids
