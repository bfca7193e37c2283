"""Grading of prediction files, and the end-to-end pipeline from training to grading."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators import grading
from termweave.operators.measured import checkpoint, materialize
from termweave.sources.predictions import read_prediction_lines, write_predictions
from termweave.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


def read_predictions(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse lines into ``(submission_id, line_no, name, prediction)``; copy invalid ones to the ``malformed`` table."""
    parsed = _parse_lines(lines)
    VersionedFolder(lines.sparkSession, quarantine_path).write(
        {"malformed": grading.malformed_lines(parsed)}
    )
    return parsed.filter("name IS NOT NULL").drop("line")


def grade_submissions(lines: DataFrame, truth: DataFrame, path: str) -> DataFrame:
    """Write the ``grades``, ``unknown`` (names) and ``malformed`` (lines) tables, and return the grades."""
    parsed = _parse_lines(lines)
    truth = checkpoint(truth)
    labeled_predictions = checkpoint(
        grading.with_labels(grading.aggregate_predictions(parsed), truth)
    )
    output = VersionedFolder(lines.sparkSession, path)
    output.write(
        {
            "grades": grading.grade_accuracy(labeled_predictions, truth),
            "unknown": grading.unknown_predictions(labeled_predictions),
            "malformed": grading.malformed_lines(parsed),
        }
    )
    log.info("unknown names and malformed lines are listed in %s", output.latest().path)
    return output.read("grades")


def classify_and_grade(
    classify: Callable[[], DataFrame], truth: DataFrame, run_dir: str
) -> DataFrame:
    """Write the predictions returned by ``classify``, then read them back and grade them.

    Both outputs are written under ``run_dir``. A rerun with the same directory reuses committed predictions
    instead of calling ``classify``; partial writes are uncommitted and therefore ignored.
    """
    spark = truth.sparkSession
    predictions_path = f"{run_dir}/predictions"
    if VersionedFolder(spark, predictions_path).is_empty():
        write_predictions(classify(), predictions_path)
    else:
        log.info("reusing the finished predictions in %s", predictions_path)
    grades = grade_submissions(
        read_prediction_lines(spark, predictions_path), truth, f"{run_dir}/grading"
    )
    return grades.drop("submission_id", "n_malformed")


def _parse_lines(lines: DataFrame) -> DataFrame:
    parsed = materialize(
        grading.parse_distinct_lines(lines),
        n_malformed=F.expr("count(name) - count(prediction)"),
    )
    if parsed.totals["n_malformed"]:
        log.warning(
            "%d of %d lines are malformed", parsed.totals["n_malformed"], parsed.n_rows
        )
    return parsed.rows
