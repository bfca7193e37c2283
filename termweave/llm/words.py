"""Vectorized tokenization of text batches into NumPy arrays, avoiding a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from termweave.llm.batches import concat_ranges, unpack_binary

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordBatch:
    """A batch of texts split on ``separators``, with words indexed across the whole batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``bounds[t]`` and at word ``offsets[t]``.
    ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        raw_bytes, bounds = unpack_binary(texts)
        # Append a newline to each text so that its last word does not merge with the next text's first word.
        data = np.insert(raw_bytes, bounds[1:], ord("\n")).tobytes()
        self.data = data.lower() if lower else data
        self.bounds = bounds + np.arange(len(bounds))
        word_boundaries = np.flatnonzero(
            np.diff(self._is_among(separators), prepend=True)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data) + 8, "<u8", self.data + bytes(16), strides=1
        )
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = (
            uint64_view[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
        )
        long_words = np.flatnonzero(lengths > 16)
        tail[long_words] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.passages(long_words, long_words + 1)),
            np.uint64,
        )
        return mix64(mix64(head + lengths.astype(np.uint64) * _HASH_MULTIPLIER) ^ tail)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window of ``width`` words starting at each word, truncated at the end of its text."""
        padded_indices = np.arange(len(self)) + self.text_of * (width - 1)
        n_positions = len(self) + len(self.counts) * (width - 1)
        padded = np.zeros(n_positions + width, np.uint64)
        padded[padded_indices] = self.hashes
        combined = padded[:n_positions].copy()
        for shift in range(1, width):
            combined *= _HASH_MULTIPLIER
            combined += padded[shift : shift + n_positions]
        return mix64(combined[padded_indices])

    def passages(self, span_starts: np.ndarray, span_ends: np.ndarray) -> list[bytes]:
        """Return the text of each half-open word span ``[start, end)``."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[span_starts].tolist(), self.ends[span_ends - 1].tolist()
            )
        ]

    def covered(self, span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any of the given half-open word spans."""
        n = len(self) + 1
        return (
            np.cumsum(
                np.bincount(span_starts, minlength=n)
                - np.bincount(span_ends, minlength=n)
            )[:-1]
            > 0
        )

    def count_words(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.text_of[selection], minlength=len(self.counts))

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count occurrences of the given bytes in each text, including its appended newline."""
        return np.add.reduceat(
            self._is_among(byte_values), self.bounds[:-1], dtype=np.int32
        ).astype(np.int64)

    def _is_among(self, byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            self.data.translate(bytes(code in byte_values for code in range(256))), bool
        )
