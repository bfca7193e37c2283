"""Rank and compare submissions using one answer per name. Input comes from :func:`grading.aggregate_predictions`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.grading import truth_count, with_labels
from termweave.operators.joins import with_member_list
from termweave.operators.measured import checkpoint, materialize
from termweave.operators.metrics import CONFUSION_CELLS, confusion_counts

CELLS_PER_PRODUCT = 1 << 24


def compute_submission_metrics(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute confusion counts, ``n_truth``, ``n_right`` and ``accuracy`` per submission. Missing answers are wrong."""
    counts = (
        with_labels(predictions, truth)
        .groupBy("submission_id")
        .agg(*confusion_counts("answer"))
    )
    with_totals = counts.withColumns(
        {"n_truth": truth_count(truth), "n_right": F.expr("tp + tn")}
    )
    return with_totals.withColumn("accuracy", F.try_divide("n_right", "n_truth"))


def build_leaderboard(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Rank submissions by accuracy; ties share a ``rank``. The unpartitioned window has only one row per submission."""
    return compute_submission_metrics(predictions, truth).select(
        "submission_id",
        *CONFUSION_CELLS,
        F.expr("n_truth - tp - fp - tn - fn AS n_missing"),
        "accuracy",
        F.rank().over(Window.orderBy(F.desc("n_right"))).alias("rank"),
    )


def majority_vote(predictions: DataFrame) -> DataFrame:
    """Return ``(name, n_votes, n_positive, prediction)`` by majority vote across submissions. Ties go to class 0."""
    votes = predictions.filter("answer IS NOT NULL").groupBy("name")
    vote_counts = votes.agg(
        F.count("*").alias("n_votes"), F.sum("answer").alias("n_positive")
    )
    return vote_counts.withColumn("prediction", F.expr("int(2 * n_positive > n_votes)"))


def compare_submissions(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute McNemar's contingency table and statistic, without continuity correction, for each submission pair.

    Names that both got right are counted with matrix products of bounded size, to avoid exploding each name into pairs.
    """
    graded = with_labels(predictions, truth).selectExpr(
        "submission_id", "name", "answer = label AS ok"
    )
    graded = checkpoint(graded)
    scores = materialize(
        graded.groupBy("submission_id").agg(F.count_if("ok").alias("n_right"))
    )
    correct_by_name = (
        graded.filter("ok")
        .groupBy("name")
        .agg(F.collect_list("submission_id").alias("right"))
        .select("right")
    )
    chunk_size = max(1, CELLS_PER_PRODUCT // max(scores.n_rows, 1))
    partial_overlaps = correct_by_name.mapInArrow(
        lambda batches: _compute_overlaps(batches, chunk_size),
        "submission_a long, submission_b long, both_right long",
    )
    overlaps = partial_overlaps.groupBy("submission_a", "submission_b").agg(
        F.sum("both_right").alias("both_right")
    )

    with_all_scores = with_member_list(
        scores.rows.toDF("submission_a", "right_a"),
        scores,
        F.struct("submission_id", "n_right"),
    )
    pairs = with_all_scores.select(
        "submission_a", "right_a", F.inline("roster").alias("submission_b", "right_b")
    )
    pair_counts = (
        pairs.filter("submission_a < submission_b")
        .join(overlaps, ["submission_a", "submission_b"], "left")
        .fillna(0)
    )
    return pair_counts.select(
        "submission_a",
        "submission_b",
        "both_right",
        F.expr("right_a - both_right AS only_a"),
        F.expr("right_b - both_right AS only_b"),
        (truth_count(truth) - F.expr("right_a + right_b - both_right")).alias(
            "neither"
        ),
        F.expr(
            "try_divide(pow(right_a - right_b, 2), right_a + right_b - 2 * both_right) AS statistic"
        ),
    )


def _compute_overlaps(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_start in range(0, len(batch), chunk_size):
            correct_by_name = batch["right"][row_start : row_start + chunk_size]
            submission_ids, col_indices = np.unique(
                correct_by_name.flatten().to_numpy(), return_inverse=True
            )
            indicator_matrix = np.zeros(
                (len(correct_by_name), len(submission_ids)), np.float32
            )
            indicator_matrix[
                pc.list_parent_indices(correct_by_name).to_numpy(), col_indices
            ] = 1
            for col_start in range(0, len(submission_ids), chunk_size):
                ids = submission_ids[col_start:]
                submatrix = indicator_matrix[:, col_start:]
                overlaps = np.triu(submatrix[:, :chunk_size].T @ submatrix, 1).astype(
                    np.int64
                )
                a, b = overlaps.nonzero()
                yield pa.record_batch(
                    {
                        "submission_a": ids[a],
                        "submission_b": ids[b],
                        "both_right": overlaps[a, b],
                    }
                )


def accuracy_intervals(
    predictions: DataFrame, truth: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Return ``(submission_id, n_truth, accuracy, low, high)``, a bootstrap confidence interval without resampling.

    The number of correct answers among names sampled with replacement is binomial, so the quantiles come directly from
    that distribution. Its PMF is summed over eight standard deviations each side, using ratios of consecutive terms.
    """
    tail_prob = (1 - confidence) / 2
    half_width = (
        "if(n_right IN (0, n_truth), 0, 8 + ceil(8 * sqrt(n_right * (1 - accuracy))))"
    )
    outcomes = compute_submission_metrics(predictions, truth).withColumn(
        "k",
        F.expr(
            f"explode(sequence(greatest(n_right - {half_width}, 0), least(n_right + {half_width}, n_truth)))"
        ),
    )
    submission_window = Window.partitionBy("submission_id")
    cumulative_window = submission_window.orderBy("k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    log_ratio = F.expr(
        "coalesce(ln(try_divide((n_truth - k + 1) * accuracy, k * (1 - accuracy))), 0)"
    )
    unnormalised_pmf = outcomes.withColumn(
        "mass", F.exp(F.sum(log_ratio).over(cumulative_window))
    )
    cdf = unnormalised_pmf.withColumn(
        "share",
        F.sum("mass").over(cumulative_window) / F.sum("mass").over(submission_window),
    )
    return cdf.groupBy("submission_id", "n_truth", "accuracy").agg(
        F.try_divide(
            F.min(F.when(F.col("share") >= tail_prob, F.col("k"))), "n_truth"
        ).alias("low"),
        F.try_divide(
            F.min(F.when(F.col("share") >= 1 - tail_prob, F.col("k"))), "n_truth"
        ).alias("high"),
    )
