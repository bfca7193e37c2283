"""Exact substring deduplication using super-k-mer partitioning.

The minimiser of a word window is the smallest hash of the short n-grams inside it. Identical windows share a
minimiser, and adjacent windows usually do too, so a run of them is shuffled as one string, a super-k-mer, to its
minimiser's bucket. There the windows are sorted by their words to find exact duplicates; hashes are only used for
partitioning.

Three optimisations reduce shuffle size and skew. Runs whose minimiser occurs only once are not shuffled. Identical runs
within a block send their words only once. Windows with a hot minimiser are partitioned individually by their own hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.llm.batches import (
    Columns,
    group_start_mask,
    map_batches,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
)
from termweave.llm.blocks import BLOCK_BYTES, Blocks, KeyCounts
from termweave.llm.words import WordBatch, mix64

WINDOWS_PER_RUN = 64


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    phrase: int = 6,
    hot_count: int = 500,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every word covered by a ``window``-word sequence that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by position in the text. Duplicates are detected on the original input.
    Words are separated by ASCII whitespace and compared exactly; a word is removed with its trailing whitespace.
    Minimisers span ``phrase`` words and are hot keys above ``hot_count`` occurrences; neither changes the result.

    Returns the documents with ``n_words`` (before removal) and ``n_removed`` added or replaced. Null, empty and
    short texts are unchanged. Rows with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` are
    deduplicated, keeping the greatest text. An empty input produces an empty result.
    """
    deduplicator = _SubstringDeduplicator(window, min(phrase, window), hot_count)
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    blocks = Blocks.deal(
        docs.select("doc_id", F.col("text").cast("string"), passthrough), block_bytes
    )

    runs_df = blocks.with_key_counts(
        deduplicator.minimisers,
        deduplicator.super_kmers,
        "bucket long, doc_id long, first int, stop int, words binary",
    )
    sorted_runs_df = runs_df.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "first"
    )
    spans_df = map_batches(
        sorted_runs_df, deduplicator.repeated_spans, "doc_id long, first int, stop int"
    )

    schema = StructType.fromDDL("text string, n_words long, n_removed long").add(
        blocks.rows.schema["row"]
    )
    row = F.col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, F.col(name))
    return (
        blocks.with_rows(spans_df, _remove_spans, schema)
        .select(row.alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _SubstringDeduplicator:
    window: int
    phrase: int
    hot_count: int

    def minimisers(self, docs: pa.Table) -> np.ndarray:
        """Return one key for each n-gram occurrence that is the minimiser of some window."""
        return self._minimise(WordBatch(docs["text"]))[2]

    def super_kmers(self, docs: pa.Table, lookup_counts: KeyCounts) -> Columns:
        """Return the runs that may contain a duplicate window. Runs known to be full duplicates have null ``words``."""
        words = WordBatch(docs["text"])
        window_starts, min_hashes, keys = self._minimise(words)
        keys = np.sort(keys)

        run_offsets = np.flatnonzero(
            group_start_mask(min_hashes, words.text_of[window_starts])
        )
        pos_in_run = concat_ranges(
            np.zeros_like(run_offsets), np.diff(run_offsets, append=len(window_starts))
        )
        run_offsets = np.flatnonzero(pos_in_run % WINDOWS_PER_RUN == 0)
        starts, buckets = window_starts[run_offsets], mix64(min_hashes[run_offsets])
        stops = (
            starts + np.diff(run_offsets, append=len(window_starts)) + self.window - 1
        )
        counts = lookup_counts(keys)[np.searchsorted(keys, buckets)]
        starts, stops, buckets, counts = (
            column[counts > 1] for column in (starts, stops, buckets, counts)
        )

        is_first = _first_occurrence_mask(words.passages(starts, stops))
        is_hot = is_first & (counts > self.hot_count)
        if is_hot.any():
            hot_starts = concat_ranges(
                starts[is_hot], (stops - starts)[is_hot] - self.window + 1
            )
            starts = np.concatenate([starts[~is_hot], hot_starts])
            stops = np.concatenate([stops[~is_hot], hot_starts + self.window])
            buckets = np.concatenate(
                [buckets[~is_hot], words.window_hashes(self.window)[hot_starts]]
            )
            is_first = np.concatenate(
                [
                    is_first[~is_hot],
                    _first_occurrence_mask(
                        words.passages(hot_starts, hot_starts + self.window)
                    ),
                ]
            )
            order = np.argsort(starts)
            starts, stops, buckets, is_first = (
                column[order] for column in (starts, stops, buckets, is_first)
            )

        payloads = pa.array(
            words.passages(starts[is_first], stops[is_first]), pa.binary()
        )
        dup_starts, dup_stops = _merge_spans(words, starts[~is_first], stops[~is_first])
        starts, stops = np.concatenate([starts[is_first], dup_starts]), np.concatenate(
            [stops[is_first], dup_stops]
        )
        text_idx = words.text_of[starts]
        doc_ids = docs["doc_id"].to_numpy()[text_idx]
        return {
            "bucket": np.concatenate(
                [buckets[is_first].view(np.int64), doc_ids[len(payloads) :]]
            ),
            "doc_id": doc_ids,
            "first": starts - words.offsets[text_idx],
            "stop": stops - words.offsets[text_idx],
            "words": pa.concat_arrays(
                [payloads, pa.nulls(len(dup_starts), pa.binary())]
            ),
        }

    def repeated_spans(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the word spans to remove. The input runs must be sorted by bucket and corpus position."""
        carryover: list[pa.RecordBatch] = []
        for batch in batches:
            known_duplicates = batch.filter(batch["words"].is_null())
            yield {name: known_duplicates[name] for name in ("doc_id", "first", "stop")}
            runs = pa.Table.from_batches(
                [*carryover, batch.filter(batch["words"].is_valid())]
            )
            if not len(runs):
                continue
            words = WordBatch(runs["words"])
            window_starts = words.window_starts(self.window)
            windows = sliding_window_view(_encode_words(words), self.window)[
                window_starts
            ]
            _, first_idx = np.unique(
                windows.view(f"S{windows.itemsize * self.window}"), return_index=True
            )
            dup_starts = np.delete(window_starts, first_idx)
            starts, stops = _merge_spans(words, dup_starts, dup_starts + self.window)
            run_idx = words.text_of[starts]
            shift = runs["first"].to_numpy()[run_idx] - words.offsets[run_idx]
            yield {
                "doc_id": runs["doc_id"].to_numpy()[run_idx],
                "first": starts + shift,
                "stop": stops + shift,
            }
            # The last bucket may continue in the next batch, so carry over its runs that contain a first occurrence.
            buckets = runs["bucket"].to_numpy()
            carryover = runs.filter(
                (buckets == buckets[-1])
                & (words.count_words(window_starts[first_idx]) > 0)
            ).to_batches()

    def _minimise(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window start positions, each window's minimiser, and the keys for :meth:`minimisers`."""
        ngrams_per_window = self.window - self.phrase + 1
        ngram_hashes = words.window_hashes(self.phrase)
        window_starts = words.window_starts(self.window)
        min_hashes = _sliding_extremum(np.minimum, ngram_hashes, ngrams_per_window)[
            window_starts
        ]
        min_hash_by_start = np.zeros(len(words), np.uint64)
        min_hash_by_start[window_starts] = min_hashes
        is_minimiser = (
            ngram_hashes
            == _sliding_extremum(
                np.maximum, min_hash_by_start[::-1], ngrams_per_window
            )[::-1]
        )
        return window_starts, min_hashes, mix64(ngram_hashes[is_minimiser])


def _sliding_extremum(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum of the ``width`` values starting at each position, by doubling."""
    values, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[:-step] = op(values[:-step], values[step:])
        current_width += step
    return values


def _first_occurrence_mask(passages: list[bytes]) -> np.ndarray:
    seen: dict[bytes, int] = {}
    return np.array(
        [seen.setdefault(passage, i) == i for i, passage in enumerate(passages)], bool
    )


def _encode_words(words: WordBatch) -> np.ndarray:
    """Dictionary-encode the words as collision-free integer ids."""
    words_and_gaps = pack_binary(
        np.frombuffer(words.data, np.uint8),
        np.column_stack([words.starts, words.ends]).ravel(),
    )
    return (
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _merge_spans(
    words: WordBatch, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that are adjacent or overlap within a text."""
    is_group_start = group_start_mask(words.text_of[starts])
    is_group_start[1:] |= starts[1:] > stops[:-1]
    return starts[is_group_start], stops[np.roll(is_group_start, -1)]


def _remove_spans(docs: pa.Table, spans: pa.Table) -> Columns:
    words = WordBatch(docs["text"])
    doc_offsets = words.offsets[
        np.searchsorted(docs["doc_id"].to_numpy(), spans["doc_id"].to_numpy())
    ]
    removed_idx = np.flatnonzero(
        words.covered(
            spans["first"].to_numpy() + doc_offsets,
            spans["stop"].to_numpy() + doc_offsets,
        )
    )
    starts, stops = _merge_spans(words, removed_idx, removed_idx + 1)

    text_idx = words.text_of[starts]
    text_ends = words.bounds[1:] - 1
    cut_starts = words.starts[starts]
    cut_ends = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends[text_idx]
    )
    retained_ranges = zip(
        np.sort(np.append(words.bounds[:-1], cut_ends)),
        np.sort(np.append(text_ends, cut_starts)),
    )
    data = np.frombuffer(
        b"".join(words.data[a:b] for a, b in retained_ranges), np.uint8
    )
    byte_lengths = text_ends - words.bounds[:-1]
    np.subtract.at(byte_lengths, text_idx, cut_ends - cut_starts)
    nullable_idx = pa.array(
        np.arange(len(docs)), mask=docs["text"].is_null().to_numpy()
    )
    return {
        "text": pack_binary(data, lengths_to_offsets(byte_lengths))
        .view(pa.string())
        .take(nullable_idx),
        "n_words": words.counts,
        "n_removed": words.count_words(removed_idx),
        "row": docs["row"],
    }
