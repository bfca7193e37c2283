"""Worker memory usage must not grow with the number or size of the batches analysed. Uses synthetic text."""

import gc
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termweave.functions import analyzer
from termweave.functions.analyzer import Analyzer, extract_terms_per_analyzer

ANALYSES = {
    "terms": Analyzer().terms,
    "raw_terms": Analyzer(clean=False).terms,
    "stem_counts": Analyzer(n_pairs=0).terms,
    "word_counts": Analyzer(stem=False, n_pairs=0).terms,
    "term_sets": lambda text: extract_terms_per_analyzer(
        [Analyzer(clean=False), Analyzer(n_triples=5)], text
    ),
    "stems": Analyzer().stems,
    "pairs": Analyzer().pairs,
    "triples": Analyzer(n_triples=5).triples,
    "ngrams": lambda text: Analyzer().ngrams(text, (1, 2, 3)),
}
PHRASE = "red foxes jumped over sleeping dogs "


@pytest.fixture
def on_worker(spark, monkeypatch):
    """Return a helper that captures an analysis's Arrow UDF so it can be called directly on a batch of texts."""

    def capture_udf(name):
        calls = []

        def fake_arrow_udf(func, return_type):
            return lambda *columns: calls.append((func, len(columns))) or F.col(
                "result"
            )

        monkeypatch.setattr(F, "arrow_udf", fake_arrow_udf)
        ANALYSES[name]("text")
        ((func, n_columns),) = calls
        return lambda texts: func(*[pa.array(texts, pa.string())] * n_columns)

    return capture_udf


def measure_retained_and_peak_bytes(analyze, batches):
    gc.disable()
    tracemalloc.start()
    try:
        for texts in batches:
            analyze(texts)
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()


@pytest.mark.parametrize("name", ANALYSES)
def test_processed_batches_are_freed_with_gc_disabled(on_worker, name):
    analyze = on_worker(name)
    texts = [PHRASE * 50] * 300
    analyze(texts)
    retained_bytes, _ = measure_retained_and_peak_bytes(analyze, [texts] * 3)
    assert retained_bytes < sum(map(len, texts))


def test_peak_memory_does_not_scale_with_batch_size(on_worker):
    analyze = on_worker("terms")
    texts = [PHRASE * 2000] * 60
    (_, small_peak), (_, large_peak) = (
        measure_retained_and_peak_bytes(analyze, [texts * scale]) for scale in (1, 3)
    )
    assert large_peak < 1.5 * small_peak


@pytest.mark.parametrize("name", ANALYSES)
def test_chunked_analysis_matches_unchunked(on_worker, monkeypatch, name):
    analyze = on_worker(name)
    texts = [
        "",
        PHRASE * 9,
        "the of",
        PHRASE * 3,
        "café naïve",
        PHRASE,
        PHRASE * 2,
        " ",
    ]
    expected = analyze(texts)
    monkeypatch.setattr(analyzer, "PIECE_BYTES", 50)
    assert analyze(texts).equals(expected)
    assert analyze([]).equals(expected[:0])
