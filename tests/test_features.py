"""Tests for TF-IDF, scoring and feature selection against hand-computed values, and for sketch error bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from termweave.operators import selection, tfidf, vocabulary_reports
from termweave.operators.features import fit_features
from termweave.operators.measured import materialize
from termweave.operators.scoring import LinearModel, predict
from termweave.operators.tfidf import Corpus
from termweave.queries import features
from tests import plain_classifier as plain
from tests.support import assert_same_rows, sample_dir


def documents(spark, *rows):
    return spark.createDataFrame(
        [(doc_id, label, dict(Counter(terms))) for doc_id, label, terms in rows],
        "doc_id long, label int, terms map<string, int>",
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, (1, 1, "aab"), (2, 1, "ac"), (3, 0, "bd"), (4, 0, "ddcb"))


def test_chi2_sums_weights_per_class(docs):
    scores = {
        row.term: row.chi2 for row in selection.chi2_scores(Corpus.of(docs)).collect()
    }
    assert scores == pytest.approx(
        {"a": 1.634044, "b": 0.262746, "c": 0.072847, "d": 1.618223}, abs=1e-6
    )


def test_selected_weights_are_not_renormalised(docs):
    fitted = fit_features(Corpus.of(docs), k=2)
    assert fitted.figures == pytest.approx(
        {
            "n_features": 4,
            "n_selected": 2,
            "chi2_total": 3.587860,
            "chi2_selected": 3.252267,
        },
        abs=1e-6,
    )
    example = fitted.examples().filter("doc_id = 1").first()
    assert (example.indices, example.weights) == (
        [0],
        pytest.approx([0.926937], abs=1e-6),
    )


def test_transform_with_fitted_vocabulary_matches_fit_transform(docs):
    corpus = Corpus.of(docs)
    transformed_df = tfidf.tfidf_transform(
        docs, materialize(tfidf.fit_vocabulary(corpus))
    )
    columns = ["doc_id", "term", "weight"]
    assert_same_rows(
        transformed_df.select(columns),
        tfidf.tfidf_fit_transform(corpus).select(columns),
    )


def test_holdout_documents_are_transformed_without_leaking_into_fit(spark, docs):
    holdout_df = documents(spark, (5, 0, "abz"), (6, 0, "z"), (7, 1, "y"))
    train_only = fit_features(Corpus.of(docs))
    with_holdout = fit_features(Corpus.of(docs.union(holdout_df), F.col("doc_id") < 5))
    assert_same_rows(with_holdout.selected.rows, train_only.selected.rows)
    vectors = {
        row.doc_id: row.weights
        for row in with_holdout.examples().filter("NOT is_train").collect()
    }
    assert vectors == {5: pytest.approx([0.777221, 0.629228], abs=1e-6), 6: [], 7: []}


def test_zero_margin_predicts_class_zero(spark, docs):
    terms_df = tfidf.fit_vocabulary(Corpus.of(docs)).withColumn(
        "coef", F.expr("map('a', 2D, 'd', -2D)[term]")
    )
    scored_df = predict(
        docs.union(documents(spark, (5, 1, "z"))),
        LinearModel(materialize(terms_df), 0.0),
    )
    rows = sorted(scored_df.collect())
    assert [row.margin for row in rows] == pytest.approx(
        [1.853874, 1.414214, -1.554442, -1.682005, 0], abs=1e-6
    )
    assert [row.prediction for row in rows] == [1, 1, 0, 0, 0]


def test_dense_size_is_exact_beyond_64_bits(spark):
    shape_df = spark.createDataFrame([(10**13 + 7, 10**12 + 9)], "a long, b long")
    assert (
        shape_df.select(tfidf.dense_gib("a", "b")).first()[0]
        == (10**13 + 7) * (10**12 + 9) * 8 // 2**30
    )


@pytest.mark.parametrize("size", ["sf0.01", None])
def test_approx_vocabulary_size_is_within_tolerance(spark, awkward_dir, size):
    data_dir = sample_dir(size) if size else awkward_dir
    corpus = plain.labeled_docs(data_dir)
    rows = features.approx_vocabulary_size(spark, data_dir).collect()
    assert sorted((row.scope, row.site) for row in rows) == sorted(
        {("all", ""), *(("site", d.site) for d in corpus)}
    )
    for row in rows:
        scope_docs = [
            doc for doc in corpus if row.scope == "all" or doc.site == row.site
        ]
        assert row.n_docs == len(scope_docs)
        assert row.n_terms == pytest.approx(
            len({term for doc in scope_docs for term in doc.terms}), rel=0.03
        )


def test_frequent_stems_stay_within_error_bounds_on_sketch_overflow(spark):
    n_total = 400_000
    true_counts = {"third": 133_000, "edge": 400, "between": 300, "rare": 199}
    # Interleave the stems of known frequency with stems that occur only once.
    position_expr = f"pmod(id * 7919, {n_total})"
    when_clauses = ""
    upper_bound = 0
    for stem, count in true_counts.items():
        upper_bound += count
        when_clauses += f" WHEN {position_expr} < {upper_bound} THEN '{stem}'"
    docs_df = spark.range(n_total).selectExpr(
        "1 AS label", f"array(CASE {when_clauses} ELSE string(id) END) AS stems"
    )
    rows = vocabulary_reports.approx_frequent_stems(
        docs_df.union(spark.sql("SELECT 0, array()"))
    ).collect()
    assert (
        {"third", "edge"} <= {row.stem for row in rows} <= {"third", "edge", "between"}
    )
    for row in rows:
        assert (row.label, row.n_total) == (1, n_total)
        assert abs(row.n_estimate - true_counts[row.stem]) <= 0.00025 * n_total


def test_frequent_stems_on_sample_corpus(spark):
    rows = features.approx_frequent_stems(spark, sample_dir("sf0.01")).collect()
    for label in (0, 1):
        class_docs = [
            doc
            for doc in plain.labeled_docs(sample_dir("sf0.01"))
            if doc.label == label
        ]
        counts = Counter(
            plain.stem(token)
            for doc in class_docs
            for token in plain.tokenize(doc.text)
        )
        freqs = {
            stem: count / counts.total() for stem, count in counts.most_common(2000)
        }
        reported = {
            row.stem
            for row in rows
            if row.label == label and row.n_total == counts.total()
        }
        assert (
            {s for s in freqs if freqs[s] >= 0.001}
            <= reported
            <= {s for s in freqs if freqs[s] >= 0.0005}
        )


def test_approx_selection_keeps_top_decile_including_ties(spark):
    scores = {
        t: round(chi2, 9)
        for t, chi2 in plain.FeatureSpace(
            plain.labeled_docs(sample_dir("sf0.01"))
        ).chi2.items()
    }
    rows = features.approx_select_features(spark, sample_dir("sf0.01")).collect()
    (cutoff,) = {row.cutoff for row in rows}
    assert cutoff in scores.values()
    assert {row.term for row in rows} == {
        term for term, score in scores.items() if score >= cutoff
    }
    assert sum(score > cutoff for score in scores.values()) <= 0.101 * len(scores) + 1
    assert len(rows) >= 0.099 * len(scores)
