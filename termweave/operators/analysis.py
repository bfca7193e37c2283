"""DataFrame transformations for each stage from raw text to terms. None of them triggers a shuffle.

The input has a ``text`` column; all other columns are passed through.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions import text
from termweave.functions.analyzer import ENGLISH_STOP_WORDS, Analyzer


def split_sentences(docs: DataFrame) -> DataFrame:
    """Return one row per ``sentence`` of the cleaned text, with its zero-based position ``sent_pos``."""
    sentences = F.posexplode(text.split_into_sentences(text.clean_text("text")))
    return docs.select("*", sentences.alias("sent_pos", "sentence")).drop("text")


def tokenize(
    docs: DataFrame, stop_words: Iterable[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Return one row per lowercase ``token``, excluding stop words, with its zero-based position ``pos``."""
    tokens = text.remove_stop_words(
        text.tokens(text.strip_non_words("text")), stop_words
    )
    return docs.select("*", F.posexplode(tokens).alias("pos", "token")).drop("text")


def with_stems(docs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Replace ``text`` with the array column ``stems``."""
    return docs.withColumn("stems", analyzer.stems("text")).drop("text")


def with_terms(docs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Replace ``text`` with ``terms``, a map from each term to its frequency."""
    return docs.withColumn("terms", analyzer.terms("text")).drop("text")


def term_counts(docs: DataFrame) -> DataFrame:
    """Explode ``terms`` into rows of ``term`` and ``tf``."""
    # For a plain ``explode``, Catalyst adds a filter on the map's size, which would run the analyzer twice.
    return (
        term_counts_with_empty(docs).filter(F.col("term").isNotNull()).drop("is_first")
    )


def term_counts_with_empty(docs: DataFrame) -> DataFrame:
    """Like :func:`term_counts`, but emit a null term for empty documents. ``is_first`` flags one row per document."""
    exploded = docs.select(
        "*", F.posexplode_outer("terms").alias("_place", "term", "tf")
    )
    return exploded.withColumn("is_first", F.expr("coalesce(_place, 0) = 0")).drop(
        "terms", "_place"
    )
