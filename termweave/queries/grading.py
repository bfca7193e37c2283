"""Queries that evaluate submitted prediction files against ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import grading, leaderboard
from termweave.plans import submissions
from termweave.queries.inputs import Inputs
from termweave.sources.paths import new_scratch_path


def read_truth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ground-truth label per document name, derived from the class folder listing."""
    return Inputs(spark, data_dir).truth()


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all submission lines into names and numeric predictions, also copying malformed lines to quarantine."""
    lines = Inputs(spark, data_dir).read("prediction_lines")
    return submissions.read_predictions(lines, new_scratch_path(spark, "quarantine"))


def grade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's accuracy (correct lines / ground-truth names) and data quality counts."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.read("prediction_lines")
    return submissions.grade_submissions(
        lines, inputs.truth(), new_scratch_path(spark, "grading")
    )


def unknown_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted document names that have no match in the ground truth."""
    inputs = Inputs(spark, data_dir)
    return grading.unknown_predictions(
        grading.with_labels(inputs.tallies(), inputs.truth())
    )


def missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per submission, the ground-truth names whose prediction is absent or malformed."""
    inputs = Inputs(spark, data_dir)
    return grading.missing_predictions(inputs.tallies(), inputs.truth())


def submission_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank submissions by accuracy on predictions deduplicated by name, with confusion matrix counts."""
    inputs = Inputs(spark, data_dir)
    return leaderboard.build_leaderboard(inputs.tallies(), inputs.truth())


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all submissions into one prediction per document name by majority vote."""
    return leaderboard.majority_vote(Inputs(spark, data_dir).tallies())


def compare_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for a difference in accuracy on every pair of submissions."""
    inputs = Inputs(spark, data_dir)
    return leaderboard.compare_submissions(inputs.tallies(), inputs.truth())


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each submission's accuracy."""
    inputs = Inputs(spark, data_dir)
    return leaderboard.accuracy_intervals(inputs.tallies(), inputs.truth())
