"""DataFrame-based multinomial naive Bayes with add-one smoothing, for feature spaces too large for one machine."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.statistics import predicted_class, sigmoid
from termweave.operators.analysis import term_counts, term_counts_with_empty
from termweave.operators.joins import (
    skew_aware_join,
    checkpoint_if_reused,
    with_join_hint,
)
from termweave.operators.labels import require_both_classes
from termweave.operators.measured import Measured, checkpoint, materialize
from termweave.operators.tfidf import Corpus

PRIOR_FEATURE_ID = -1


def log_probabilities(examples: DataFrame) -> DataFrame:
    """Compute ``(label, feature, log_prob)`` from ``(label, width, indices, weights)``. Feature -1 is the prior."""
    entries = F.arrays_zip(
        F.array_prepend("indices", PRIOR_FEATURE_ID), F.array_prepend("weights", 1.0)
    )
    cells = examples.select(
        "label", "width", F.inline(entries).alias("feature", "weight")
    ).filter("weight > 0")
    feature_sums = materialize(
        cells.groupBy("feature").agg(
            F.expr("sum(weight * label) AS pos"),
            F.expr("sum(weight * (1 - label)) AS neg"),
            F.expr("max(width) AS width"),
        ),
        n_pos=F.expr(
            f"bigint(coalesce(sum(if(feature = {PRIOR_FEATURE_ID}, pos, 0)), 0))"
        ),
        n_neg=F.expr(
            f"bigint(coalesce(sum(if(feature = {PRIOR_FEATURE_ID}, neg, 0)), 0))"
        ),
        mass_pos=F.expr(f"sum(if(feature = {PRIOR_FEATURE_ID}, 0, pos)) + max(width)"),
        mass_neg=F.expr(f"sum(if(feature = {PRIOR_FEATURE_ID}, 0, neg)) + max(width)"),
    )
    totals = feature_sums.totals
    require_both_classes(totals)
    per_class = feature_sums.rows.select(
        "feature", F.posexplode(F.array("neg", "pos")).alias("label", "weight")
    )
    denominator = (
        F.when(
            F.col("feature") == PRIOR_FEATURE_ID,
            float(totals["n_pos"] + totals["n_neg"] + 2),
        )
        .when(F.col("label") == 1, totals["mass_pos"])
        .otherwise(totals["mass_neg"])
    )
    return per_class.select(
        "label", "feature", F.log((F.col("weight") + 1) / denominator).alias("log_prob")
    )


def self_train(
    corpus: Corpus, unlabeled: DataFrame, n_iterations: int = 5
) -> DataFrame:
    """Classify unlabelled documents by semi-supervised EM (Nigam et al., 2000) as ``(doc_id, log_odds, prediction)``.

    Each iteration counts every unlabelled document towards both classes, weighted by its probabilities under the
    current model. The labelled sums never change, so only the unlabelled documents are rescanned.
    """
    labeled_sums = (
        term_counts(corpus.docs)
        .groupBy("term")
        .agg(
            F.expr("double(sum(tf * label)) AS pos"),
            F.expr("double(sum(tf * (1 - label))) AS neg"),
        )
    )
    vocabulary = materialize(labeled_sums, pos=F.sum("pos"), neg=F.sum("neg"))
    joined = skew_aware_join(
        term_counts_with_empty(checkpoint_if_reused(unlabeled, vocabulary)),
        vocabulary,
        ["term"],
        "left",
    )
    cells = checkpoint(
        joined.filter("pos IS NOT NULL OR is_first").selectExpr(
            "doc_id", "term", "if(pos IS NULL, 0, tf) AS tf", "pos", "neg"
        )
    )
    smoothed_totals = {
        "n_pos": corpus.class_sizes["n_pos"] + 1,
        "n_neg": corpus.class_sizes["n_neg"] + 1,
        "mass_pos": (vocabulary.totals["pos"] or 0) + max(vocabulary.n_rows, 1),
        "mass_neg": (vocabulary.totals["neg"] or 0) + max(vocabulary.n_rows, 1),
    }

    soft_labels = _compute_soft_labels(cells, smoothed_totals)
    for _ in range(n_iterations):
        term_sums = (
            cells.join(with_join_hint(soft_labels.select("doc_id", "p")), "doc_id")
            .filter("tf > 0")
            .groupBy("term")
            .agg(
                F.expr("max(pos) + sum(tf * p) AS pos"),
                F.expr("max(neg) + sum(tf * (1 - p)) AS neg"),
            )
        )
        totals = {
            name: value + (soft_labels.totals[name] or 0)
            for name, value in smoothed_totals.items()
        }
        soft_labels = _compute_soft_labels(
            skew_aware_join(
                cells.drop("pos", "neg"), materialize(term_sums), ["term"], "left"
            ),
            totals,
        )
    return soft_labels.rows.select(
        "doc_id", "log_odds", predicted_class(F.col("log_odds")).alias("prediction")
    )


def _compute_soft_labels(cells: DataFrame, totals: dict[str, float]) -> Measured:
    """Compute each document's ``log_odds`` and ``p``, with expected document and term counts per class as totals."""
    per_document = cells.groupBy("doc_id").agg(
        F.expr("coalesce(sum(tf * ln((pos + 1) / (neg + 1))), 0) AS evidence"),
        F.expr("sum(tf) AS length"),
    )
    prior_log_odds = math.log(totals["n_pos"] / totals["n_neg"])
    log_mass_ratio = math.log(totals["mass_neg"] / totals["mass_pos"])
    scored = per_document.withColumn(
        "log_odds",
        F.col("evidence") + F.col("length") * log_mass_ratio + prior_log_odds,
    )
    return materialize(
        scored.withColumn("p", sigmoid(F.col("log_odds"))),
        n_pos=F.expr("sum(p)"),
        n_neg=F.expr("sum(1 - p)"),
        mass_pos=F.expr("sum(length * p)"),
        mass_neg=F.expr("sum(length * (1 - p))"),
    )
