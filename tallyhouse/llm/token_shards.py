"""The shard file format for bit-packed token ids. A training data loader needs only numpy and pyarrow to read it.

All numbers are little-endian. A file contains these sections, in order:

    blocks          token ids of whole documents, `width` bits each, padded to a multiple of 64 ids
    block offsets   int64 byte offset of each block, plus the end offset
    block starts    int64 token offset of each block, plus the end offset
    document starts int64 token offset of each document, plus the end offset
    document ids    int64 per non-null document id, ascending; documents with a null id are stored first
    trailer         int64 width, block count, document count and non-null document id count, then `MAGIC`
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.spans import prefix_sums

MAGIC = b"TOKBITS1"
# Token ids per packing group. A group fills a whole number of 64-bit words at any bit width.
GROUP = 64

_TRAILER = struct.Struct("<4q8s")


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids below `2 ** width` into `width` bits each, least significant bit first."""
    lanes = (
        np.pad(ids, (0, -len(ids) % GROUP))
        .reshape(-1, GROUP)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_idx, shift = divmod(lane * width, 64)
        words[word_idx] |= values << shift
        if shift + width > 64:
            words[word_idx + 1] |= values >> (64 - shift)
    return words.T.tobytes()


def unpack_ids(packed: bytes, width: int) -> np.ndarray:
    """Unpack complete groups of bit-packed ids, including any padding."""
    words = np.frombuffer(packed, "<u8").reshape(-1, width).T.copy()
    lanes = np.empty((GROUP, words.shape[1]), "<u4")
    for lane in range(GROUP):
        word_idx, shift = divmod(lane * width, 64)
        values = words[word_idx] >> shift
        if shift + width > 64:
            values |= words[word_idx + 1] << (64 - shift)
        lanes[lane] = values & (2**width - 1)
    return lanes.T.ravel()


class ShardWriter:
    """Streams blocks of documents to a file, keeping only the index in memory."""

    def __init__(self, file: pa.NativeFile, width: int):
        self.n_tokens = 0
        self._file, self._width = file, width
        self._block_offsets, self._block_starts = [0], [0]
        self._doc_ids: list[np.ndarray] = []
        self._doc_lengths: list[np.ndarray] = []

    def add_block(
        self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.n_tokens += len(ids)
        self._block_offsets.append(
            self._block_offsets[-1] + self._file.write(pack_ids(ids, self._width))
        )
        self._block_starts.append(self.n_tokens)
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._doc_lengths.append(np.diff(offsets))

    def finish(self) -> dict:
        """Write the index and trailer, and return the shard's metadata."""
        doc_ids = np.concatenate(self._doc_ids)
        lengths = np.concatenate(self._doc_lengths)
        for section in (
            self._block_offsets,
            self._block_starts,
            prefix_sums(lengths),
            doc_ids,
        ):
            self._file.write(np.asarray(section, "<i8").tobytes())
        self._file.write(
            _TRAILER.pack(
                self._width, len(self._doc_ids), len(lengths), len(doc_ids), MAGIC
            )
        )
        first, last = doc_ids[[0, -1]].tolist() if len(doc_ids) else (None, None)
        return {
            "n_documents": len(lengths),
            "n_tokens": self.n_tokens,
            "first_doc_id": first,
            "last_doc_id": last,
        }


class ShardReader:
    """Random-access reader for an open shard. Each read fetches only the groups of 64 token ids that it needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - _TRAILER.size
        if index_end < 0 or not (
            trailer := file.read_at(_TRAILER.size, index_end)
        ).endswith(MAGIC):
            raise ValueError("This is not a complete token shard.")
        self.width, n_blocks, n_documents, n_doc_ids, _ = _TRAILER.unpack(trailer)
        *split_points, n_entries = np.cumsum(
            [n_blocks + 1, n_blocks + 1, n_documents + 1, n_doc_ids]
        ).tolist()
        index = np.frombuffer(
            file.read_at(8 * n_entries, index_end - 8 * n_entries), "<i8"
        )
        self._block_offsets, self._block_starts, self._doc_starts, self._doc_ids = (
            np.split(index, split_points)
        )
        self._unnamed = n_documents - n_doc_ids
        self.n_tokens = int(self._doc_starts[-1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`) of this shard."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start}:{stop} is not within the {self.n_tokens} ids of this shard."
            )
        parts = [np.empty(0, "<u4")]
        group_bytes = 8 * self.width
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = min(stop, self._block_starts[block + 1]) - start
            group, offset_in_group = divmod(start - self._block_starts[block], GROUP)
            n_groups = -(-(offset_in_group + count) // GROUP)
            packed = self._file.read_at(
                n_groups * group_bytes, self._block_offsets[block] + group * group_bytes
            )
            parts.append(
                unpack_ids(packed, self.width)[
                    offset_in_group : offset_in_group + count
                ]
            )
            start += count
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given `doc_id`."""
        doc_idx = np.searchsorted(self._doc_ids, doc_id)
        if doc_idx == len(self._doc_ids) or self._doc_ids[doc_idx] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(*self._doc_starts[self._unnamed + doc_idx :][:2])

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, their token offsets within the shard, and their token ids."""
        doc_ids = pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(self._doc_ids)]
        )
        first_doc_indices = np.searchsorted(self._doc_starts, self._block_starts)
        for start, end in zip(first_doc_indices, first_doc_indices[1:]):
            offsets = self._doc_starts[start : end + 1]
            yield doc_ids[start:end], offsets, self.tokens(offsets[0], offsets[-1])
