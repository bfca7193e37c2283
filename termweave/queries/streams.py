"""Queries that run each streaming job over all currently available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termweave.queries.inputs import Inputs
from termweave.sources.paths import new_scratch_path
from termweave.streaming.grading import RunningGradesJob
from termweave.streaming.job import StreamJob
from termweave.streaming.monitoring import MatchTruthJob
from termweave.streaming.online_training import UpdateClassifierJob
from termweave.streaming.scoring import DailyClassCountsJob, ScoreDocumentsJob
from termweave.streaming.vocabulary import RunningVocabularyJob

# Job factories by name. Each takes the input tables and the base path for the job's checkpoint and output.
JOBS: dict[str, Callable[[Inputs, str], StreamJob]] = {
    "scores": lambda inputs, path: ScoreDocumentsJob(
        inputs.stream("test_files"), *inputs.pinned_model(path), path
    ),
    "daily-classes": lambda inputs, path: DailyClassCountsJob(
        inputs.stream("test_files"), *inputs.pinned_model(path), path
    ),
    "vocabulary": lambda inputs, path: RunningVocabularyJob(
        inputs.stream_texts("train_files"), inputs.analyzer(), path
    ),
    "grades": lambda inputs, path: RunningGradesJob(
        inputs.stream("prediction_lines"), inputs.truth(), path
    ),
    "truth-matches": lambda inputs, path: MatchTruthJob(
        inputs.stream("test_files"),
        inputs.stream("folder_listing"),
        *inputs.pinned_model(path),
        path
    ),
    "model": lambda inputs, path: UpdateClassifierJob(
        inputs.stream("train_files"), *inputs.pinned_model(path), path
    ),
}


def stream_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming documents with the latest saved model, appending each prediction exactly once."""
    return _run_stream_job("scores", spark, data_dir)


def stream_daily_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of positive predictions per site, including late-arriving documents."""
    return _run_stream_job("daily-classes", spark, data_dir)


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-class document frequencies and IDF as labeled documents arrive."""
    return _run_stream_job("vocabulary", spark, data_dir)


def stream_grade_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running accuracy per submission as its lines arrive, deduplicating redelivered lines."""
    return _run_stream_job("grades", spark, data_dir)


def stream_match_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming predictions to ground-truth labels received from one day before to a week after the document."""
    return _run_stream_job("truth-matches", spark, data_dir)


def stream_update_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest saved model from incoming labeled documents and return its old and new coefficients."""
    return _run_stream_job("model", spark, data_dir)


def _run_stream_job(job: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return JOBS[job](Inputs(spark, data_dir), new_scratch_path(spark, job)).catch_up()
