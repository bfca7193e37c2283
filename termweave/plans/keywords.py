"""Keyword extraction: human-readable lists of the most discriminative terms."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.operators.analysis import with_terms
from termweave.operators.joins import skew_aware_join
from termweave.operators.labels import group_class_sizes, filter_valid_labels
from termweave.operators.ranking import top_k
from termweave.operators.selection import (
    feature_sort_order,
    chi2_scores,
    sum_weights_by_class,
    with_chi2,
)
from termweave.operators.tfidf import Corpus, tfidf_fit_transform
from termweave.plans.classifier import analyze


def top_separating_words(
    texts: DataFrame, labels: DataFrame, analyzer: Analyzer = Analyzer(), n: int = 20
) -> DataFrame:
    """Return ``(rank, word, df, chi2)`` for the top ``n`` unstemmed words by chi-squared score.

    ``texts`` has the schema ``(doc_id, text)`` and ``labels`` has ``(doc_id, label)``.
    """
    corpus = analyze(
        texts.join(filter_valid_labels(labels), "doc_id"),
        replace(analyzer, stem=False, n_pairs=0),
    )
    top_words = top_k(chi2_scores(corpus), n, feature_sort_order())
    return top_words.select("rank", F.col("term").alias("word"), "df", "chi2")


def extract_keywords_by_group(
    labeled: DataFrame, group_col: str, analyzer: Analyzer = Analyzer(), n: int = 20
) -> DataFrame:
    """Return ``(<group_col>, label, rank, term, chi2)`` for the top ``n`` terms of each class within each group.

    TF-IDF weights are fitted on the whole corpus; weight sums and class proportions are computed per group.
    """
    corpus = Corpus.of(
        with_terms(labeled.select(group_col, "doc_id", "label", "text"), analyzer)
    )
    weights = tfidf_fit_transform(corpus).select(group_col, "term", "label", "weight")
    weights_with_sizes = skew_aware_join(
        weights, group_class_sizes(corpus.docs, [group_col]), [group_col]
    )
    scores = with_chi2(
        sum_weights_by_class(weights_with_sizes, [group_col, "term"])
    ).filter("merit > 0")
    class_terms = scores.withColumn(
        "label", F.expr("int(weight_pos * n_neg > weight_neg * n_pos)")
    )
    return top_k(class_terms, n, feature_sort_order(), [group_col, "label"]).select(
        group_col, "label", "rank", "term", "chi2"
    )
