"""UDF results larger than their input text must be streamed from the worker in chunks. Uses synthetic text."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import ArrowUDFType

from termweave.functions import analyzer
from termweave.functions.analyzer import Analyzer, extract_terms_per_analyzer
from termweave.operators.collocations import corpus_collocations

PHRASE = "red foxes jumped over sleeping dogs "


class UdfIntercepted(Exception):
    """Raised to abort a job when it creates its first Arrow UDF. The UDF is the exception's only argument."""


@pytest.fixture
def docs(spark):
    """Return documents that form a single Arrow batch spanning multiple chunks."""
    texts = [
        None,
        PHRASE * 4,
        "the of",
        PHRASE + " " * analyzer.PIECE_BYTES,
        "",
        "<b>café</b> naïve 12",
        PHRASE,
    ]
    return spark.createDataFrame(
        pa.table({"doc_id": range(7), "label": [1] * 7, "text": texts})
    ).coalesce(1)


def measure_max_output_bytes(monkeypatch, job):
    """Return the size in bytes of the largest output batch of the job's UDF, for inputs of 50 and 500 texts."""
    arrow_udf = F.arrow_udf

    def intercept_udf(func, return_type):
        raise UdfIntercepted(arrow_udf(func, return_type))

    monkeypatch.setattr(F, "arrow_udf", intercept_udf)
    monkeypatch.setattr(analyzer, "PIECE_BYTES", 1000)
    with pytest.raises(UdfIntercepted) as exc_info:
        job()
    (udf,) = exc_info.value.args

    def run_udf(texts):
        return (
            udf.func(iter([texts]))
            if udf.evalType == ArrowUDFType.SCALAR_ITER
            else [udf.func(texts)]
        )

    return [
        max(batch.nbytes for batch in run_udf(pa.array([PHRASE] * n)))
        for n in (50, 500)
    ]


@pytest.mark.parametrize("clean", [True, False])
def test_streamed_term_sets_preserve_row_alignment(docs, clean):
    analyzers = [Analyzer(clean=clean), Analyzer(n_triples=5)]
    batch_df, streamed_df = (
        docs.select("doc_id", *extract_terms_per_analyzer(analyzers, "text", stream))
        for stream in (False, True)
    )
    assert streamed_df.collect() == batch_df.collect()


def test_ngram_output_batch_size_is_independent_of_input_size(docs, monkeypatch):
    small_max_bytes, large_max_bytes = measure_max_output_bytes(
        monkeypatch, lambda: corpus_collocations(docs, Analyzer())
    )
    assert large_max_bytes == small_max_bytes


def test_streamed_ngrams_preserve_row_alignment(docs):
    batch_df, streamed_df = (
        docs.select("doc_id", Analyzer().ngrams("text", (1, 2), stream))
        for stream in (False, True)
    )
    assert streamed_df.collect() == batch_df.collect()
