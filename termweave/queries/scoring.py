"""Queries that score documents with saved models, explain the predictions and evaluate them against ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import metrics, scoring
from termweave.operators.measured import checkpoint
from termweave.plans import classifier, release, submissions
from termweave.queries.inputs import Inputs
from termweave.sources import predictions
from termweave.sources.models import has_model, load_model, read_model_tables
from termweave.sources.paths import new_scratch_path
from termweave.sources.tables import create_small_df


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, probability and predicted class of every test document using the latest saved model."""
    inputs = Inputs(spark, data_dir)
    return scoring.predict(inputs.unlabeled_terms("name"), inputs.model()).drop(
        "n_known"
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest model's predictions as ``name,class`` lines, then read them back and return them."""
    output_path = new_scratch_path(spark, "predictions")
    predictions.write_predictions(
        score_documents(spark, data_dir).select("doc_id", "name", "prediction"),
        output_path,
    )
    return (
        predictions.read_prediction_lines(spark, output_path)
        .filter("line_no > 0")
        .select("line")
    )


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the oldest and then the latest model's predictions to one plain directory, and count each line in it."""
    if not has_model(spark, data_dir):
        return create_small_df(spark, [], "line string, n_copies long")
    docs = checkpoint(Inputs(spark, data_dir).unlabeled_terms("name"))
    predictions_path = new_scratch_path(spark, "predictions")
    export_path = new_scratch_path(spark, "export")
    for use_oldest in (True, False):
        predictions.write_predictions(
            scoring.predict(docs, load_model(spark, data_dir, use_oldest)),
            predictions_path,
        )
        predictions.export_predictions(spark, predictions_path, export_path)
    return (
        predictions.read_exact_lines(spark, export_path)
        .groupBy("line")
        .agg(F.count("*").alias("n_copies"))
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per site, the documents on which the two latest saved models disagree."""
    docs = Inputs(spark, data_dir).unlabeled_terms("site")
    return classifier.compare_latest_models(
        docs, *read_model_tables(spark, data_dir), "site"
    )


def grade_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the latest saved model's predictions as a submission, for comparison with a newly trained model."""
    truth = Inputs(spark, data_dir).truth()
    run_dir = new_scratch_path(spark, "run")
    return submissions.classify_and_grade(
        lambda: score_documents(spark, data_dir), truth, run_dir
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by absolute contribution to each document's prediction."""
    inputs = Inputs(spark, data_dir)
    return scoring.explain_predictions(inputs.unlabeled_terms(), inputs.model())


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per site, the predictions that change when text cleaning is skipped."""
    inputs = Inputs(spark, data_dir)
    return classifier.measure_cleaning_effect(
        inputs.unlabeled(), inputs.model(), inputs.analyzer(), "site"
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, F1, log loss and ROC AUC for every saved model."""
    inputs = Inputs(spark, data_dir)
    models = inputs.read("saved_models")
    scored = scoring.predict_with_models(
        inputs.unlabeled_terms("name"), models, inputs.read("saved_terms")
    )
    return metrics.model_metrics(metrics.with_truth(scored, inputs.truth()), models)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's full ROC and precision-recall curves, for choosing a decision threshold."""
    return metrics.threshold_curve(_predict_with_truth(Inputs(spark, data_dir)))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the latest model's predicted probabilities and compare each bin with its observed positive rate."""
    return metrics.calibration_bins(_predict_with_truth(Inputs(spark, data_dir)))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibrator to the latest model's margins and the ground truth, save it and apply it to all documents."""
    inputs = Inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "calibration")
    return release.calibrate_model(
        inputs.unlabeled(),
        inputs.truth(),
        inputs.model(),
        inputs.analyzer(),
        output_path,
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's ten most confident misclassifications per site and true label."""
    return metrics.worst_errors(
        _predict_with_truth(Inputs(spark, data_dir), "site"), "site"
    )


def _predict_with_truth(inputs: Inputs, *columns: str) -> DataFrame:
    return metrics.with_truth(
        scoring.predict(inputs.unlabeled_terms("name", *columns), inputs.model()),
        inputs.truth(),
    )
