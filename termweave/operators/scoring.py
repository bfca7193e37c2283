"""Score analysed documents with a fitted classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.statistics import predicted_class, ranking_key, sigmoid
from termweave.operators.analysis import term_counts_with_empty
from termweave.operators.joins import (
    skew_aware_join,
    checkpoint_if_reused,
    with_member_list,
)
from termweave.operators.measured import Measured, materialize
from termweave.operators.ranking import top_k
from termweave.operators.tfidf import tfidf_transform


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier over TF-IDF weights.

    ``terms`` holds ``(term, idf, coef)`` for the whole vocabulary. Unselected terms are kept with a null ``coef``,
    because they contribute to a document's norm. ``model_id`` is set only for saved models.
    """

    terms: Measured
    intercept: float
    model_id: int | None = None


def predict(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Score each document, replacing ``terms`` with ``n_known``, ``margin``, ``probability`` and ``prediction``.

    The remaining columns must uniquely identify a document. If it has no known terms, its margin is the intercept.
    """
    return _predict(
        docs.withColumn("intercept", F.lit(model.intercept)), model.terms, by=()
    )


def predict_with_models(
    docs: DataFrame, models: DataFrame, terms: DataFrame
) -> DataFrame:
    """Score documents like :func:`predict` for every ``(model_id, intercept)``, analysing the text only once."""
    docs_with_models = with_member_list(
        docs, materialize(models), F.struct("model_id", "intercept")
    )
    return _predict(
        docs_with_models.select(*docs.columns, F.inline("roster")),
        materialize(terms),
        by=["model_id"],
    )


def _predict(docs: DataFrame, terms: Measured, by: Sequence[str]) -> DataFrame:
    cells = skew_aware_join(
        term_counts_with_empty(checkpoint_if_reused(docs, terms)),
        terms,
        [*by, "term"],
        "left",
    )
    dot_product = "try_divide(sum(tf * idf * coef), sqrt(sum(tf * idf * tf * idf)))"
    scored = cells.groupBy(*docs.drop("terms", "intercept").columns).agg(
        F.expr("count(idf) AS n_known"),
        F.expr(f"max(intercept) + coalesce({dot_product}, 0) AS margin"),
    )
    margin = F.col("margin")
    return scored.withColumns(
        {"probability": sigmoid(margin), "prediction": predicted_class(margin)}
    )


def explain_predictions(docs: DataFrame, model: LinearModel, n: int = 5) -> DataFrame:
    """Return ``(doc_id, rank, term, contribution)`` for each document's top ``n`` terms by absolute contribution."""
    weights = tfidf_transform(docs, model.terms).filter("coef != 0")
    contributions = weights.selectExpr(
        "doc_id", "term", "weight * coef AS contribution"
    )
    with_magnitude = contributions.withColumn(
        "size", ranking_key(F.abs("contribution"))
    )
    return top_k(with_magnitude, n, [F.desc("size"), "term"], ["doc_id"]).select(
        "doc_id", "rank", "term", "contribution"
    )
