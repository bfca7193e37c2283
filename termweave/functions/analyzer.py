"""From raw text to the stems, phrases and terms that the classifier works with."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, wraps
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from termweave.functions import porter
from termweave.functions.slices import bounded_slices
from termweave.functions.statistics import triple_chi2
from termweave.functions.stem_batch import Grams, StemBatch
from termweave.functions.text import strip_non_words, normalize_text, null_to_empty

# English function words, then the pieces that cleaning leaves of contractions.
ENGLISH_STOP_WORDS = frozenset("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is are
    was were be been being have has had having do does did doing a an the and but if or because as until while
    of at by for with about against between into through during before after above below to from up down in out
    on off over under again further then once here there when where why how all any both each few more most
    other some such no nor not only own same so than too very s t can will just don should now
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn
    weren won wouldn
    """.split())

# Counting takes about twenty times the memory of the text, so a batch is analysed in pieces of this size.
PIECE_BYTES = 4 << 20

_PAIRS_TYPE = "array<struct<w1 string, w2 string, n1 long, n2 long, n long, n12 long>>"
_TRIPLES_TYPE = (
    "array<struct<w1 string, w2 string, w3 string, n1 long, n2 long, n3 long, n long,"
    " n12 long, n13 long, n23 long, n123 long>>"
)


@dataclass(frozen=True)
class Analyzer:
    """Decides what a document's terms are. The default is every stem plus the 20 best pairs.

    Spark has no stemmer, so words must pass through Python once. Counting within the document happens in that
    same Arrow pass, which spares a shuffle and three sorts of every word of the corpus.

    Attributes:
        stop_words: lower-case words to drop before stemming.
        clean: whether to remove tags, digits and punctuation first.
        stem: whether to replace words by their Porter stems.
        n_pairs: pairs kept per document, by pointwise mutual information; ``None`` keeps all.
        n_triples: triples kept per document, by chi-squared.
        min_count: how often a document must use a pair or triple for it to qualify.
    """

    stop_words: frozenset[str] = ENGLISH_STOP_WORDS
    clean: bool = True
    stem: bool = True
    n_pairs: int | None = 20
    n_triples: int = 0
    min_count: int = 1

    def stems(self, text: Column | str) -> Column:
        """``array<string>``: the stems in reading order."""
        return self._per_document(text, _stems, "array<string>")

    def pairs(self, text: Column | str) -> Column:
        """``array<struct<w1, w2, n1, n2, n, n12>>``: the kept pairs, best first, with their counts."""
        return self._per_document(
            text,
            partial(_pairs, limit=self.n_pairs, min_count=self.min_count),
            _PAIRS_TYPE,
        )

    def triples(self, text: Column | str) -> Column:
        """``array<struct<w1, w2, w3, n123, chi2>>``: the kept triples, best first to nine significant digits."""
        return self._best_triples(
            self._per_document(
                text, partial(_triples, min_count=self.min_count), _TRIPLES_TYPE
            )
        )

    def ngrams(
        self, text: Column | str, lengths: tuple[int, ...], streamed: bool = False
    ) -> Column:
        """``map<string, int>``: every run of stems of these lengths, with its count.

        ``streamed`` is as in :func:`terms_under_each`.
        """
        return self._per_document(
            text, partial(_ngrams, lengths=lengths), "map<string, int>", streamed
        )

    def terms(self, text: Column | str) -> Column:
        """``map<string, int>``: every stem with its count, and each kept pair and triple with a count of one."""
        return extract_terms_per_analyzer([self], text)[0]

    def _normalized(self, text: Column | str) -> Column:
        return normalize_text(
            null_to_empty(strip_non_words(text) if self.clean else text)
        )

    def _per_document(
        self,
        text: Column | str,
        extract: Callable[[StemBatch], pa.Array],
        result: str,
        streamed: bool = False,
    ) -> Column:
        stop_words, stem = self.stop_words, self.stem
        piecewise = _piece_by_piece if streamed else _in_pieces

        @piecewise
        def analyze(texts: pa.Array) -> pa.Array:
            return extract(StemBatch(texts, stop_words, stem))

        return F.arrow_udf(analyze, result)(self._normalized(text))

    def _best_triples(self, counted: Column) -> Column:
        fields = ("w1", "w2", "w3", "n123")
        scored = F.transform(
            counted,
            lambda t: F.struct(
                *(t[name].alias(name) for name in fields), triple_chi2(t).alias("chi2")
            ),
        )
        keyed = F.transform(
            scored,
            lambda t: F.struct(
                -F.format_string("%.8e", t["chi2"]).cast("double"), t.alias("triple")
            ),
        )
        return F.slice(F.sort_array(keyed), 1, self.n_triples)["triple"]

    def _with_triples(self, terms: Column, counted: Column) -> Column:
        phrases = F.transform(
            self._best_triples(counted),
            lambda t: F.struct(F.concat_ws(" ", t["w1"], t["w2"], t["w3"]), F.lit(1)),
        )
        return F.map_concat(terms, F.map_from_entries(phrases))


def extract_terms_per_analyzer(
    analyzers: Sequence[Analyzer], text: Column | str, streamed: bool = False
) -> list[Column]:
    """The :meth:`Analyzer.terms` of several analyzers from one pass, in which those with the same stems share them.

    ``streamed`` is for results several times the size of the text: each piece's go back to Spark at once, so a worker
    never holds those of a whole batch. Such a pass cannot share its Python worker with other columns.
    """
    readings = {each.clean: each._normalized(text) for each in analyzers}
    cleanings = list(readings)
    piecewise = _piece_by_piece if streamed else _in_pieces

    @piecewise
    def analyze(*texts: pa.Array) -> pa.Array:
        kinds = [
            (cleanings.index(each.clean), each.stop_words, each.stem)
            for each in analyzers
        ]
        batches = {kind: StemBatch(texts[kind[0]], *kind[1:]) for kind in set(kinds)}
        shares = [(each, batches[kind]) for each, kind in zip(analyzers, kinds)]
        terms = [
            _extract_terms(batch, each.n_pairs, each.min_count)
            for each, batch in shares
        ]
        triples = [
            _triples(batch, each.min_count) for each, batch in shares if each.n_triples
        ]
        return pa.StructArray.from_arrays(terms + triples, list(fields))

    fields = {f"terms{i}": "map<string, int>" for i in range(len(analyzers))}
    fields |= {
        f"triples{i}": _TRIPLES_TYPE
        for i, each in enumerate(analyzers)
        if each.n_triples
    }
    found = F.arrow_udf(analyze, ", ".join(map(" ".join, fields.items())))(
        *readings.values()
    )
    return [
        (
            each._with_triples(found[f"terms{i}"], found[f"triples{i}"])
            if each.n_triples
            else found[f"terms{i}"]
        )
        for i, each in enumerate(analyzers)
    ]


def porter_stem(word: Column | str) -> Column:
    """The stem of each lower-case word in a column."""

    def stem(words: pa.Array) -> pa.Array:
        return porter.stem(words)

    return F.arrow_udf(stem, "string")(word)


def _in_pieces(analyze: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Let a function of text columns see whole documents of at most :data:`PIECE_BYTES` in all, or a single one."""

    @wraps(analyze)
    def piecewise(*texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [analyze(*piece) for piece in _iter_chunks(texts)] or [analyze(*texts)]
        )

    return piecewise


def _piece_by_piece(
    analyze: Callable[..., pa.Array],
) -> Callable[..., Iterator[pa.Array]]:
    """As :func:`_in_pieces`, but over all batches of a task, yielding each piece's result as soon as it is ready."""

    def piecewise(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts in batches:
            # Spark passes a single column without a tuple around it.
            for piece in _iter_chunks(texts if isinstance(texts, tuple) else [texts]):
                yield analyze(*piece)

    # Query plans show this name. ``wraps`` would also replace the type hints by which Spark knows an iterator.
    piecewise.__name__ = analyze.__name__
    return piecewise


def _iter_chunks(texts: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    for piece in bounded_slices(
        sum(pc.binary_length(each).to_numpy() for each in texts), PIECE_BYTES
    ):
        yield [each[piece] for each in texts]


def _stems(batch: StemBatch) -> pa.Array:
    everywhere = np.arange(len(batch.code))
    return pa.ListArray.from_arrays(
        batch.offsets(everywhere), batch.stems_at(everywhere)
    )


def _pairs(batch: StemBatch, limit: int | None, min_count: int) -> pa.Array:
    at = batch.best_pairs(limit, min_count)
    return batch.describe(at, 2, n12=batch.pairs.count[at])


def _triples(batch: StemBatch, min_count: int) -> pa.Array:
    pairs = batch.pairs
    skips = batch.singles.followed_by(2)
    triples = batch.pairs.followed_by(2)
    at = triples.at_least(min_count)
    return batch.describe(
        at,
        3,
        n12=pairs.count[at],
        n13=skips.count[at],
        n23=pairs.count[at + 1],
        n123=triples.count[at],
    )


def _ngrams(batch: StemBatch, lengths: tuple[int, ...]) -> pa.Array:
    runs = list(
        accumulate(range(1, max(lengths)), Grams.followed_by, initial=batch.singles)
    )
    return batch.bags(
        [(n, runs[n - 1].first, runs[n - 1].count[runs[n - 1].first]) for n in lengths]
    )


def _extract_terms(batch: StemBatch, limit: int | None, min_count: int) -> pa.Array:
    stem_at = batch.singles.first
    pair_at = stem_at[:0] if limit == 0 else batch.best_pairs(limit, min_count)
    return batch.bags(
        [
            (1, stem_at, batch.singles.count[stem_at]),
            (2, pair_at, np.ones_like(pair_at)),
        ]
    )
