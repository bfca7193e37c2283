"""Per-document stem, bigram and trigram counts for a single Arrow batch.

Stems are dictionary-encoded as integers in code point order. Counting then reduces to an integer sort, each distinct
word is stemmed only once, and results are ordered by document and then alphabetically.
"""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termweave.functions import porter


class StemBatch:
    """The flattened stems of a batch of normalized texts. ``doc`` and ``code`` have one entry per token position."""

    def __init__(self, texts: pa.Array, stop_words: Iterable[str], stem: bool):
        token_lists = pc.ascii_split_whitespace(texts)
        words = token_lists.flatten().dictionary_encode()
        drop_mask = pc.is_in(words.dictionary, pa.array(["", *stop_words]))
        stems = pc.if_else(
            drop_mask, None, porter.stem(words.dictionary) if stem else words.dictionary
        )
        self.n_docs = len(texts)
        self.alphabet = stems.drop_null().unique().sort()
        stem_codes = (
            pc.index_in(stems, self.alphabet)
            .fill_null(-1)
            .to_numpy()[words.indices.to_numpy()]
        )
        self.doc = pc.list_parent_indices(token_lists).to_numpy()[stem_codes >= 0]
        self.code = stem_codes[stem_codes >= 0]

    def stems_at(self, positions: np.ndarray) -> pa.Array:
        return self.alphabet.take(self.code[positions])

    def offsets(self, positions: np.ndarray) -> pa.Array:
        """Return Arrow list offsets that group ``positions`` by document. Positions must be ordered by document."""
        return pa.array(
            np.searchsorted(self.doc[positions], np.arange(self.n_docs + 1)), pa.int32()
        )

    @cached_property
    def singles(self) -> "Grams":
        return Grams(
            self.doc, self.code, np.arange(len(self.code)), self.doc, distance=0
        )

    @cached_property
    def pairs(self) -> "Grams":
        return self.singles.followed_by(distance=1)

    def best_pairs(self, limit: int | None, min_count: int) -> np.ndarray:
        """Return the start positions of each document's top bigrams, by descending PMI and then alphabetically."""
        starts = self.pairs.at_least(min_count)
        ratio = self.pairs.count[starts] / (
            self.singles.count[starts] * self.singles.count[starts + 1]
        )
        starts = starts[np.lexsort((-ratio, self.doc[starts]))]
        if limit is None:
            return starts
        return starts[
            np.arange(len(starts)) - self.offsets(starts).to_numpy()[self.doc[starts]]
            < limit
        ]

    def describe(
        self, starts: np.ndarray, length: int, **counts: np.ndarray
    ) -> pa.ListArray:
        """Build a per-document list of the n-grams at ``starts``, with the counts needed to score them."""
        fields = {f"w{i + 1}": self.stems_at(starts + i) for i in range(length)}
        fields |= {f"n{i + 1}": self.singles.count[starts + i] for i in range(length)}
        fields |= {"n": np.bincount(self.doc)[self.doc[starts]], **counts}
        return pa.ListArray.from_arrays(
            self.offsets(starts),
            pa.StructArray.from_arrays(fields.values(), list(fields)),
        )

    def bags(self, ngrams: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.MapArray:
        """Build a per-document map of n-gram to count from ``(length, start positions, counts)`` entries."""
        _, starts, counts = zip(*ngrams)
        terms = [
            pc.binary_join_element_wise(
                *(self.stems_at(positions + i) for i in range(n)), " "
            )
            for n, positions, _ in ngrams
        ]
        starts = np.concatenate(starts)
        counts = np.concatenate(counts).astype(np.int32)
        order = np.argsort(self.doc[starts], kind="stable")
        return pa.MapArray.from_arrays(
            self.offsets(starts[order]),
            pa.concat_arrays(terms).take(order),
            counts[order],
        )


class Grams:
    """The distinct n-grams per document, each formed from a prefix and the stem ``distance`` positions ahead.

    ``first`` holds one start position per distinct n-gram; ``count[p]`` is the frequency of the n-gram at ``p``.

    This class takes the batch's arrays rather than the batch, which caches it, to avoid a reference cycle. A worker
    allocates so few Python objects that dozens of finished batches would accumulate before garbage collection runs.
    """

    def __init__(
        self,
        doc_indices: np.ndarray,
        stem_codes: np.ndarray,
        starts: np.ndarray,
        prefix: np.ndarray,
        distance: int,
    ):
        self._doc = doc_indices
        self._code = stem_codes
        self._starts = starts
        keys = (
            prefix * (int(stem_codes.max(initial=0)) + 1)
            + stem_codes[starts + distance]
        )
        _, self._ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        self.first = np.empty(len(counts), np.int64)
        self.first[self._ids] = starts
        self.count = np.zeros(len(stem_codes), np.int64)
        self.count[starts] = counts[self._ids]

    def followed_by(self, distance: int) -> "Grams":
        padded_doc_indices = np.append(self._doc, [-1] * distance)
        in_same_doc = (
            padded_doc_indices[self._starts]
            == padded_doc_indices[self._starts + distance]
        )
        return Grams(
            self._doc,
            self._code,
            self._starts[in_same_doc],
            self._ids[in_same_doc],
            distance,
        )

    def at_least(self, min_count: int) -> np.ndarray:
        return self.first[self.count[self.first] >= min_count]
