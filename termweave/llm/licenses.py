"""Detect license names and license texts in documents, in a single pass without a shuffle.

Each document is streamed through one suffix automaton built from all templates, which yields the longest match ending
at each word. Long matches that advance in both the template and the document are chained, so a notice is still
detected when names, dates or a few other words differ.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.batches import Columns, apply_batch_udf
from termweave.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from termweave.llm.suffix_automaton import ROOT, SuffixAutomaton
from termweave.llm.words import NOT_ALPHANUMERIC, WordBatch

MENTION_SCORE = 0.5
UNKNOWN = -1
FINDINGS_SCHEMA = (
    "n_words long, mentions array<struct<label: string, start: long>>,"
    " spans array<struct<label: string, start: long, stop: long, coverage: double>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.85,
) -> DataFrame:
    """Scan the ``text`` column and add ``n_words``, ``mentions``, ``spans``, ``labels`` and ``score`` to every row.

    ``mentions`` lists all occurrences of ``phrases``. ``spans`` lists non-overlapping ranges that cover at least
    ``min_coverage`` of one of the labeled ``templates``, using matches of at least ``min_match`` words that are at
    most ``max_gap`` apart. Positions are 0-based word offsets; a word is a run of ASCII letters, digits and non-ASCII
    characters. ``labels`` is the sorted union of mention and span labels. ``score`` is the greater of the best span
    coverage and the mention score (0.5 if there is a mention, otherwise 0).

    Null or empty text yields no findings. Rows are scanned independently, existing columns with these names are
    overwritten, and an empty input returns an empty result.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        _LicenseScanner(phrases, templates, min_match, max_gap, min_coverage)
    )
    scanned = docs.withColumns(
        apply_batch_udf(
            lambda texts: scanner.value.scan(texts),
            FINDINGS_SCHEMA,
            F.col("text").cast("string"),
        )
    )
    labels = F.sort_array(F.array_union("mentions.label", "spans.label"))
    mention_score = F.when(F.size("mentions") > 0, MENTION_SCORE).otherwise(0.0)
    return scanned.withColumns(
        {
            "labels": labels,
            "score": F.greatest(F.array_max("spans.coverage"), mention_score),
        }
    )


class _MatchChain(NamedTuple):
    """Chained matches in document range [start, stop) covering ``n_covered`` template words up to ``template_stop``."""

    start: int
    stop: int
    template_stop: int
    n_covered: int


class _LicenseScanner:
    def __init__(
        self,
        phrases: Mapping[str, str],
        templates: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.n_phrases = len(phrases)
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        words = _split_words(
            pa.array([*phrases, *(text for _, text in templates)], pa.string())
        )
        if not len(words) or not words.counts.all():
            raise ValueError(
                "there must be a phrase or template, and each must have a word"
            )
        self.vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
        self.sizes = words.counts.tolist()
        self.least = [min(size, min_match) for size in self.sizes]
        self.automaton = SuffixAutomaton(
            [tokens[start:stop].tolist() for start, stop in pairwise(words.offsets)]
        )

    def scan(self, texts: pa.Array) -> Columns:
        words = _split_words(texts)
        tokens = (
            pc.index_in(words.hashes, pa.array(self.vocabulary))
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        mentions = [[] for _ in range(len(texts))]
        matches = [defaultdict(list) for _ in range(len(texts))]
        for start, stop in self._known_stretches(words, tokens):
            text_idx = words.text_of[start]
            word_offset = start - int(words.offsets[text_idx])
            self._match(
                tokens[start:stop].tolist(),
                word_offset,
                mentions[text_idx],
                matches[text_idx],
            )
        return {
            "n_words": words.counts,
            "mentions": mentions,
            "spans": list(map(self._spans, matches)),
        }

    def _known_stretches(
        self, words: WordBatch, tokens: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the runs of in-vocabulary words long enough to match; other words would only reset the automaton."""
        in_vocab = tokens != UNKNOWN
        continues_run = np.zeros(len(words) + 1, bool)
        continues_run[1:-1] = in_vocab[:-1] & in_vocab[1:]
        continues_run[words.offsets] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        stops = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        long_enough = stops - starts >= min(self.least)
        return zip(starts[long_enough].tolist(), stops[long_enough].tolist())

    def _match(
        self,
        tokens: list[int],
        word_offset: int,
        mentions: list,
        matches: dict[int, list[_MatchChain]],
    ) -> None:
        """Append complete phrase matches to ``mentions`` and each template's maximal matches to ``matches``."""
        automaton = self.automaton
        min_length = min(self.least)
        matching_stats = [*automaton.matching_statistics(tokens), (ROOT, 0)]
        for stop, ((state, length), (_, next_length)) in enumerate(
            pairwise(matching_stats), word_offset + 1
        ):
            if length < min_length:
                continue
            seen = set()
            for suffix in automaton.suffixes(state):
                match_length = min(length, automaton.longest[suffix])
                if match_length < min_length:
                    break
                for pattern_id, pattern_stop in sorted(
                    set(automaton.ends[suffix]) - seen
                ):
                    if pattern_id < self.n_phrases:
                        if match_length == self.sizes[pattern_id]:
                            mentions.append(
                                (self.labels[pattern_id], stop - match_length)
                            )
                    elif match_length >= self.least[pattern_id] and (
                        next_length <= length or pattern_stop == self.sizes[pattern_id]
                    ):
                        matches[pattern_id].append(
                            _MatchChain(
                                stop - match_length, stop, pattern_stop, match_length
                            )
                        )
                seen.update(automaton.ends[suffix])

    def _spans(
        self, matches: dict[int, list[_MatchChain]]
    ) -> list[tuple[str, int, int, float]]:
        """Return the spans that reach ``min_coverage``, resolving overlaps by highest matched minus missing words."""
        candidates = [
            (
                self.sizes[pattern_id] - 2 * chain.n_covered,
                chain.stop - chain.start,
                chain,
                pattern_id,
            )
            for pattern_id, template_matches in matches.items()
            for chain in self._chains(template_matches)
            if chain.n_covered >= self.min_coverage * self.sizes[pattern_id]
        ]
        spans, used_positions = [], set()
        for _, _, chain, pattern_id in sorted(candidates):
            if used_positions.isdisjoint(positions := range(chain.start, chain.stop)):
                used_positions.update(positions)
                spans.append(
                    (
                        self.labels[pattern_id],
                        chain.start,
                        chain.stop,
                        chain.n_covered / self.sizes[pattern_id],
                    )
                )
        return sorted(spans, key=lambda span: span[1])

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain ending at each match, given one template's matches in document order."""
        chains: list[_MatchChain] = []
        for match in matches:
            best = match
            max_advance = match.n_covered + self.max_gap
            for prev_chain in reversed(chains):
                doc_advance = match.stop - prev_chain.stop
                template_advance = match.template_stop - prev_chain.template_stop
                if doc_advance > max_advance:
                    break
                gain = min(match.n_covered, doc_advance, template_advance)
                if (
                    gain > 0
                    and template_advance <= max_advance
                    and prev_chain.n_covered + gain > best.n_covered
                ):
                    best = match._replace(
                        start=prev_chain.start, n_covered=prev_chain.n_covered + gain
                    )
            chains.append(best)
        return chains


def _split_words(texts: pa.Array) -> WordBatch:
    return WordBatch(texts, NOT_ALPHANUMERIC, lower=True)
