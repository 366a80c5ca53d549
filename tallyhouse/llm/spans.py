"""Words, lines and other substrings of a batch of texts, represented as offsets into one UTF-8 byte buffer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Zero padding after the last text, so that a fixed-width read starting anywhere in it stays in bounds.
PADDING_BYTES = 32

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)], "u1"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading 0: the start offset of each segment, then the end of the last."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by `bounds`."""
    return np.diff(prefix_sums(values)[bounds])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position before the last bound."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = prefix_sums(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_padded_bytes(
    texts: pa.Array, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded buffer of the texts, each followed by `terminator`, and their bounds. Texts must be non-null."""
    texts = texts.cast(pa.large_string())
    if terminator:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(terminator, texts.type)
        )
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    return np.concatenate([data, np.zeros(PADDING_BYTES, np.uint8)]), bounds - bounds[0]


@dataclass(frozen=True)
class Spans:
    """Byte ranges within `data`, a buffer padded as by `to_padded_bytes`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Spans":
        """Create one span covering each text."""
        data, bounds = to_padded_bytes(texts)
        return cls(data, bounds[:-1], np.diff(bounds))

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> "Spans":
        return Spans(self.data, self.starts[index], self.lengths[index])

    def strings(self) -> pa.Array:
        content = pa.py_buffer(self.data[concat_ranges(self.starts, self.lengths)])
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(prefix_sums(self.lengths)), content
        )

    def read(self, dtype: str, offsets: np.ndarray) -> np.ndarray:
        """Read a value of a fixed-width type at each byte offset."""
        return np.ndarray(
            len(self.data) - PADDING_BYTES + 1, dtype, self.data, strides=(1,)
        )[offsets]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents, reading eight bytes at a time."""
        head = (
            self.read("<u8", self.starts) & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = mix64(head - self.lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_spans = np.flatnonzero(self.lengths > 8)
        if len(long_spans):
            n_reads = (self.lengths[long_spans] - 1) // 8
            span_ids = np.repeat(long_spans, n_reads)
            offsets = 8 * concat_ranges(1, n_reads)
            tail = self.read("<u8", self.starts[span_ids] + offsets)
            tail &= _LOW_BYTE_MASKS[np.minimum(self.lengths[span_ids] - offsets, 8)]
            tail_hashes = mix64(tail + offsets.astype(np.uint64) * GOLDEN_GAMMA)
            hashes[long_spans] += np.add.reduceat(
                tail_hashes, prefix_sums(n_reads)[:-1]
            )
        return hashes


def split_words(data: np.ndarray, text_bounds: np.ndarray) -> tuple[Spans, np.ndarray]:
    """Split on ASCII whitespace, returning word spans and each text's word bounds. Texts must end in whitespace."""
    content = data[: text_bounds[-1]]
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[0::2].copy()
    return Spans(data, starts, edges[1::2] - starts), np.searchsorted(
        starts, text_bounds
    )


def split_lowercase_words(texts: pa.Array) -> tuple[Spans, np.ndarray]:
    return split_words(*to_padded_bytes(pc.utf8_lower(texts), " "))


def split_normalized_words(texts: pa.Array) -> tuple[Spans, np.ndarray]:
    """Lowercase the texts and split them on ASCII whitespace and punctuation."""
    data, bounds = to_padded_bytes(pc.utf8_lower(texts), " ")
    return split_words(_PUNCTUATION_TO_SPACE.take(data), bounds)


def window_hashes(
    words: Spans, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of `width` words, returning the hashes and each text's window bounds.

    A text with fewer than `width` words produces a single window.
    """
    n_words = np.diff(bounds)
    text_starts = bounds[:-1] + width * np.arange(len(n_words))
    padded_hashes = np.zeros(len(words) + width * len(bounds), np.uint64)
    padded_hashes[concat_ranges(text_starts, n_words)] = words.hashes()
    rolling_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes ^= padded_hashes[offset : offset - width]
    n_windows = np.maximum(n_words - width + 1, 1)
    return mix64(rolling_hashes[concat_ranges(text_starts, n_windows)]), prefix_sums(
        n_windows
    )


def salt_hashes_by_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index, so that equal values match only within the same text."""
    return hashes + text_ids.astype(np.uint64) * GOLDEN_GAMMA
