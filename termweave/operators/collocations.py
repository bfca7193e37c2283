"""Collocations and n-gram counts over stems, per document and across the corpus."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.functions.statistics import pmi
from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import checkpoint, materialize


def document_pairs(
    docs: DataFrame, analyzer: Analyzer, n: int | None = None, min_count: int = 1
) -> DataFrame:
    """Return ``(doc_id, rank, w1, w2, n12, pmi)`` for each document's stem bigrams, scored on per-document counts.

    Keeps the top ``n`` bigrams that occur at least ``min_count`` times, or all of them if ``n`` is None.
    """
    bigrams = replace(analyzer, n_pairs=n, min_count=min_count).pairs("text")
    ranked = docs.select("doc_id", F.posexplode(bigrams)).select(
        "doc_id", (F.col("pos") + 1).alias("rank"), "col.*"
    )
    score = pmi(F.col("n12"), F.col("n1"), F.col("n2"), F.col("n"))
    return ranked.select("doc_id", "rank", "w1", "w2", "n12", score.alias("pmi"))


def document_triples(
    docs: DataFrame, analyzer: Analyzer, n: int = 200, min_count: int = 3
) -> DataFrame:
    """Return ``(doc_id, w1, w2, w3, n123, chi2)`` for each document's top ``n`` repeated stem trigrams."""
    return docs.select(
        "doc_id",
        F.inline(replace(analyzer, n_triples=n, min_count=min_count).triples("text")),
    )


def ngram_counts(
    docs: DataFrame, analyzer: Analyzer, lengths: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """Return ``(n, ngram, occurrences, n_docs)`` for every stem n-gram of the given lengths.

    Each document emits an n-gram once, with its count, so a single shuffle yields both aggregates.
    """
    ngrams = docs.select(
        F.explode(analyzer.ngrams("text", lengths, streamed=True)).alias(
            "ngram", "count"
        )
    )
    counts = ngrams.groupBy("ngram").agg(
        F.sum("count").alias("occurrences"), F.count("*").alias("n_docs")
    )
    n_spaces = F.octet_length("ngram") - F.octet_length(F.replace("ngram", F.lit(" ")))
    return counts.select((n_spaces + 1).alias("n"), "*")


def corpus_collocations(
    docs: DataFrame, analyzer: Analyzer, min_count: int = 3
) -> DataFrame:
    """Return ``(w1, w2, n12, n_docs, pmi)`` for bigrams seen at least ``min_count`` times, scored on corpus counts."""
    counts = checkpoint(
        ngram_counts(docs, analyzer, (1, 2)).filter(
            f"n = 1 OR occurrences >= {min_count}"
        )
    )
    unigrams = materialize(
        counts.filter("n = 1").select(F.col("ngram").alias("stem"), "occurrences"),
        total=F.sum("occurrences"),
    )
    bigrams = counts.filter("n = 2").select(
        "ngram", F.col("occurrences").alias("n12"), "n_docs"
    )
    for position, side in ((1, 1), (2, -1)):
        bigrams = skew_aware_join(
            bigrams.withColumn("stem", F.substring_index("ngram", " ", side)),
            unigrams,
            ["stem"],
        )
        bigrams = bigrams.withColumnsRenamed(
            {"stem": f"w{position}", "occurrences": f"n{position}"}
        )
    score = pmi(F.col("n12"), F.col("n1"), F.col("n2"), unigrams.totals["total"] or 0)
    return bigrams.select("w1", "w2", "n12", "n_docs", score.alias("pmi"))
