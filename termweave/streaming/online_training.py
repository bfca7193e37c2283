"""Update a logistic regression model from a stream of labelled files, with a fixed vocabulary and feature selection.

This is online Bayesian logistic regression with a diagonal Laplace approximation (Chapelle and Li, 2011). Each
coefficient has a ``precision`` that grows with the data observed. Each batch minimizes its log loss plus
``precision / 2 * change^2``, so early batches are weakly regularized and later ones do not overwrite what was learned.
Iteration stops when a step's guaranteed loss reduction per document falls below :data:`TOLERANCE`.

Every version of the job's ``output`` folder is a saved model that can be used for scoring while the job is running.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.functions.statistics import sigmoid
from termweave.operators.analysis import with_terms
from termweave.operators.joins import skew_aware_join, with_join_hint
from termweave.operators.labels import labeled
from termweave.operators.measured import Measured, checkpoint, materialize
from termweave.operators.scoring import LinearModel
from termweave.operators.tfidf import DOC_COUNT_SENTINEL, tfidf_transform
from termweave.sources.models import build_model_tables
from termweave.sources.tables import repartition_if_needed
from termweave.streaming.job import UpsertJob

INITIAL_PRECISION = 0.25
TOLERANCE = 5e-4


class UpdateClassifierJob(UpsertJob):
    """Incrementally updates the coefficients of ``base``. The intercept is stored as the empty term's coefficient."""

    keys = ("term",)

    def __init__(
        self, files: DataFrame, base: LinearModel, analyzer: Analyzer, location: str
    ):
        super().__init__(labeled(files).select("doc_id", "label", "text"), location)
        self.base, self.analyzer = base, analyzer

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        docs = checkpoint(with_terms(repartition_if_needed(batch), self.analyzer))
        weights = (
            tfidf_transform(docs, self.base.terms)
            .filter("coef IS NOT NULL")
            .drop("coef")
        )
        intercept_feature = docs.select(
            "doc_id",
            "label",
            F.lit(DOC_COUNT_SENTINEL).alias("term"),
            F.lit(1.0).alias("weight"),
        )
        features = checkpoint(weights.unionByName(intercept_feature))

        prior = current = materialize(
            self._coefficients().withColumn("ahead", F.col("coef"))
        )
        for step in count():
            updated = _gradient_step(
                features, current, prior, momentum=step / (step + 3)
            )
            current = materialize(
                updated, gain=F.expr("coalesce(sum(gain) / max(n_new), 0)")
            )
            if not current.totals["gain"] >= TOLERANCE:
                return current.rows.select("term", "coef", "precision", "n_docs")

    def derived_tables(self, changed: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        coefs = (
            self._coefficients().join(changed, "term", "left_anti").unionByName(changed)
        )
        intercept = coefs.filter(F.col("term") == DOC_COUNT_SENTINEL).first().coef
        terms = self.base.terms.rows.drop("coef").join(
            coefs.select("term", "coef"), "term", "left"
        )
        return build_model_tables(
            LinearModel(materialize(terms), intercept), self.analyzer, batch_id
        )

    def result(self) -> DataFrame:
        """Return ``(term, idf, coef_before, coef, n_docs, intercept)``; ``n_docs`` counts training files per term."""
        coefs = self._coefficients()
        intercept = (
            coefs.filter(F.col("term") == DOC_COUNT_SENTINEL).select("coef").scalar()
        )
        terms = self.base.terms.rows.withColumnRenamed("coef", "coef_before").join(
            coefs, "term", "left"
        )
        return terms.select(
            "term", "idf", "coef_before", "coef", "n_docs", intercept.alias("intercept")
        )

    def _coefficients(self) -> DataFrame:
        """Return ``(term, coef, precision, n_docs)``, falling back to the base model for terms with no stored row."""
        spark = self.output.spark
        intercept = spark.range(1, numPartitions=1).select(
            F.lit(DOC_COUNT_SENTINEL), F.lit(self.base.intercept)
        )
        selected = self.base.terms.rows.filter(
            F.col("coef").isNotNull() & (F.col("term") != DOC_COUNT_SENTINEL)
        )
        initial = selected.select("term", "coef").union(intercept)
        initial = initial.withColumns(
            {"precision": F.lit(INITIAL_PRECISION), "n_docs": F.lit(0).cast("long")}
        )
        if self.output.is_empty():
            return initial
        stored = self.stored()
        return initial.join(stored, "term", "left_anti").unionByName(stored)


def _gradient_step(
    features: DataFrame, current: Measured, prior: Measured, momentum: float
) -> DataFrame:
    """Update all coefficients simultaneously, dividing each gradient by an upper bound on its curvature.

    The bound distributes each document's curvature across its terms, so a step cannot overshoot and there is no
    learning rate to tune. The loss decreases by at least the sum of ``gain``. As in Nesterov's method, each step
    starts from a look-ahead point (``ahead``) extrapolated from the previous step's result.
    """
    doc_window = Window.partitionBy("doc_id")
    scored = skew_aware_join(
        features, current.select("term", "coef", "ahead"), ["term"]
    ).withColumns(
        {
            "p": sigmoid(F.expr("sum(weight * ahead)").over(doc_window)),
            "mass": F.expr("sum(abs(weight))").over(doc_window),
        }
    )
    term_stats = scored.groupBy("term").agg(
        F.expr("max(ahead) AS start"),
        F.expr("max(coef) AS previous"),
        F.expr("sum((p - label) * weight) AS slope"),
        F.expr("sum(abs(weight) * mass) / 4 AS bound"),
        F.expr("sum(p * (1 - p) * weight * weight) AS curvature"),
        F.expr("count(*) AS n_new"),
    )
    delta = F.expr("-(slope + precision * (start - coef)) / (bound + precision)")
    return (
        term_stats.join(with_join_hint(prior), "term")
        .withColumn("change", delta)
        .selectExpr(
            "term",
            "start + change AS coef",
            f"start + change + {momentum} * (start + change - previous) AS ahead",
            "(bound + precision) * change * change / 2 AS gain",
            "precision + curvature AS precision",
            "n_docs + n_new AS n_docs",
            "n_new",
        )
    )
