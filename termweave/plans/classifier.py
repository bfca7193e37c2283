"""Training, evaluation and inference pipelines for the text classifier.

Labelled documents have the schema ``(doc_id, label, text)``; unlabelled documents have ``(doc_id, name, text)``.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.functions.statistics import predicted_class
from termweave.operators.analysis import with_terms
from termweave.operators.features import Features, fit_features
from termweave.operators.joins import (
    skew_aware_join,
    checkpoint_if_reused,
    with_join_hint,
)
from termweave.operators.labels import TRAIN_SHARE, in_train_split
from termweave.operators.measured import materialize
from termweave.operators.scoring import LinearModel, predict, predict_with_models
from termweave.operators.selection import N_FEATURES
from termweave.operators.similar_documents import nearest_documents
from termweave.operators.tfidf import (
    Corpus,
    fit_vocabulary,
    compute_matrix_stats,
    tfidf_fit_transform,
    tfidf_transform,
)
from termweave.operators.training import REGULARIZATION, Examples, train_logistic
from termweave.sources.tables import create_small_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Configuration of the classifier and its train/test split.

    Attributes:
        analyzer: the analyzer that extracts terms from text.
        k: the number of features to select.
        reg: the L2 regularization strength.
        train_share: the fraction of documents used for training during evaluation.
        seed: the seed for the train/test split.
    """

    analyzer: Analyzer = Analyzer()
    k: int = N_FEATURES
    reg: float = REGULARIZATION
    train_share: float = TRAIN_SHARE
    seed: int = 0

    def is_train(self, key: str = "doc_id") -> Column:
        return in_train_split(key, self.train_share, self.seed)


def analyze(
    labeled: DataFrame, analyzer: Analyzer, is_train: Column | None = None
) -> Corpus:
    """Extract the terms of labelled documents and materialize them as a corpus."""
    return Corpus.of(
        with_terms(labeled.select("doc_id", "label", "text"), analyzer), is_train
    )


def select_features(corpus: Corpus, k: int) -> Features:
    """Fit the vocabulary and feature selection on the training set, and log their statistics."""
    features = fit_features(corpus, k)
    log.info(
        "selected %(n_selected)d of %(n_features)d terms, with chi-squared %(chi2_selected).6f of %(chi2_total).6f",
        features.figures,
    )
    return features


def drop_empty_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.size("indices") > 0)


def profile_corpus(labeled: DataFrame, analyzer: Analyzer = Analyzer()) -> DataFrame:
    """Compute size statistics of the document-term matrix ahead of training."""
    return compute_matrix_stats(analyze(labeled, analyzer))


def evaluate_classifier(
    labeled: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Select features on all documents, then fit on the training set and report accuracy on the test set.

    Documents without a selected term are dropped. Test labels leak into feature selection, so the accuracy is
    optimistic; use :func:`evaluate_split_first` for an unbiased estimate.
    """
    corpus = analyze(labeled, settings.analyzer)
    features = select_features(corpus, settings.k)
    examples = _split_after_selection(features, settings)
    holdout_metrics = examples.evaluate(train_logistic(examples, settings.reg))
    return create_small_df(
        labeled.sparkSession,
        [{"n_docs": corpus.n_docs, **features.figures, **holdout_metrics}],
        "n_docs long, n_features long, n_selected long, chi2_total double, chi2_selected double,"
        " n_train long, n_test long, n_correct long, accuracy double, majority_share double",
    )


def holdout_predictions(
    labeled: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``(doc_id, label, margin, prediction)`` for the test set of :func:`evaluate_classifier`."""
    examples = _split_after_selection(
        select_features(analyze(labeled, settings.analyzer), settings.k), settings
    )
    margin = train_logistic(examples, settings.reg).margin()
    test_rows = examples.rows.filter("NOT is_train")
    return test_rows.select(
        "doc_id",
        "label",
        margin.alias("margin"),
        predicted_class(margin).alias("prediction"),
    )


def evaluate_split_first(
    labeled: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Report hold-out accuracy with the vocabulary, feature selection and model fitted on the training set only.

    Documents without a selected term are kept as zero vectors.
    """
    features = select_features(
        analyze(labeled, settings.analyzer, settings.is_train()), settings.k
    )
    examples = Examples.of(features.examples(), features.selected.n_rows)
    holdout_metrics = examples.evaluate(train_logistic(examples, settings.reg))
    return create_small_df(
        labeled.sparkSession,
        [features.figures | holdout_metrics],
        "n_train long, n_test long, n_features long, n_selected long, chi2_selected double,"
        " n_correct long, accuracy double",
    )


def train_classifier(
    labeled: DataFrame, settings: Settings = Settings()
) -> LinearModel:
    """Fit the classifier on all documents that have a selected term."""
    features = select_features(analyze(labeled, settings.analyzer), settings.k)
    fitted = train_logistic(
        Examples.of(drop_empty_vectors(features.examples()), features.selected.n_rows),
        settings.reg,
    )
    coefs = features.selected.rows.join(
        fitted.to_table(labeled.sparkSession), "feature"
    ).select("term", "coef")
    terms = features.vocabulary.rows.join(
        with_join_hint(replace(features.selected, rows=coefs)), "term", "left"
    )
    return LinearModel(
        materialize(terms.select("term", "idf", "coef")), fitted.intercept
    )


def score_documents(
    docs: DataFrame, model: LinearModel, analyzer: Analyzer = Analyzer()
) -> DataFrame:
    """Score documents, replacing ``text`` with ``n_known``, ``margin``, ``probability`` and ``prediction``."""
    return predict(with_terms(docs, analyzer), model)


def classify_corpus(
    labeled: DataFrame,
    unlabeled: DataFrame,
    settings: Settings = Settings(),
    clean_input: bool = False,
    keep_unknown: bool = False,
) -> DataFrame:
    """Train on all labelled documents and return ``(doc_id, name, prediction)`` for the unlabelled ones.

    Args:
        clean_input: clean the unlabelled text like the training text. By default the raw text is scored;
            :func:`measure_cleaning_effect` quantifies the difference.
        keep_unknown: also classify documents with no in-vocabulary term, using only the intercept.
    """
    model = train_classifier(labeled, settings)
    scored = score_documents(
        unlabeled, model, replace(settings.analyzer, clean=clean_input)
    )
    return (scored if keep_unknown else scored.filter("n_known > 0")).select(
        "doc_id", "name", "prediction"
    )


def measure_cleaning_effect(
    docs: DataFrame, model: LinearModel, analyzer: Analyzer, group_col: str
) -> DataFrame:
    """Per group, report flipped predictions and the mean absolute margin shift when text cleaning is skipped."""
    term_variants = F.array(
        *(replace(analyzer, clean=clean).terms("text") for clean in (True, False))
    )
    scored = predict(
        docs.select(
            group_col, "doc_id", F.posexplode(term_variants).alias("is_raw", "terms")
        ),
        model,
    )
    margins = scored.groupBy(group_col, "doc_id").agg(
        F.expr("min_by(margin, is_raw) AS cleaned"),
        F.expr("max_by(margin, is_raw) AS raw"),
    )
    return margins.groupBy(group_col).agg(
        F.expr("count(*) AS n_docs"),
        F.expr("count_if(cleaned <= 0 AND raw > 0) AS n_to_positive"),
        F.expr("count_if(cleaned > 0 AND raw <= 0) AS n_to_negative"),
        F.expr("avg(abs(cleaned - raw)) AS mean_shift"),
    )


def compare_latest_models(
    docs: DataFrame, models: DataFrame, model_terms: DataFrame, group_col: str
) -> DataFrame:
    """Per group, report how often the two latest models disagree.

    ``docs`` must have a ``terms`` column. The result is empty if there are fewer than two models.
    """
    latest_ids = [row.model_id for row in models.orderBy(F.desc("model_id")).take(2)]
    model_filter = F.col("model_id").isin(latest_ids if len(latest_ids) == 2 else [])
    scored = predict_with_models(
        docs, models.filter(model_filter), model_terms.filter(model_filter)
    )
    prediction_diffs = scored.groupBy(group_col, "doc_id").agg(
        F.expr("max_by(prediction, model_id) - min_by(prediction, model_id) AS shift")
    )
    return prediction_diffs.groupBy(group_col).agg(
        F.expr("count(*) AS n_docs"),
        F.expr("count_if(shift > 0) AS n_to_positive"),
        F.expr("count_if(shift < 0) AS n_to_negative"),
        F.expr("count_if(shift != 0) AS n_disagree"),
        F.expr("avg(abs(shift)) AS disagree_share"),
    )


def find_nearest_labeled_documents(
    labeled: DataFrame, unlabeled: DataFrame, analyzer: Analyzer, n: int = 10
) -> DataFrame:
    """Find the ``n`` most similar labelled documents for each unlabelled document.

    Returns ``(doc_id, rank, neighbor_id, label, similarity)``.
    """
    corpus = analyze(labeled, analyzer)
    vocabulary = materialize(fit_vocabulary(corpus).drop("df"))
    query_weights = tfidf_transform(
        with_terms(unlabeled.select("doc_id", "text"), analyzer), vocabulary
    )
    labels = materialize(corpus.docs.selectExpr("doc_id AS neighbor_id", "label"))
    nearest = checkpoint_if_reused(
        nearest_documents(query_weights, tfidf_fit_transform(corpus), n), labels
    )
    return skew_aware_join(nearest, labels, ["neighbor_id"]).select(
        "doc_id", "rank", "neighbor_id", "label", "similarity"
    )


def _split_after_selection(features: Features, settings: Settings) -> Examples:
    vectors = drop_empty_vectors(features.examples()).withColumn(
        "is_train", settings.is_train()
    )
    return Examples.of(vectors, features.selected.n_rows)
