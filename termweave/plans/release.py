"""Model promotion and probability calibration based on ground-truth labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.operators.calibration import Calibration
from termweave.operators.measured import checkpoint
from termweave.operators.metrics import with_truth
from termweave.operators.scoring import LinearModel
from termweave.plans.classifier import Settings, score_documents, train_classifier
from termweave.sources.models import has_model, load_analyzer, load_model, save_model
from termweave.sources.tables import create_small_df
from termweave.sources.versioned import VersionedFolder

RELEASE_DECISION_SCHEMA = "n_docs long, n_features long, n_graded long, n_correct_old long, n_correct_new long, is_released boolean"


def release_model(
    labeled: DataFrame,
    unlabeled: DataFrame,
    truth: DataFrame,
    live_path: str,
    output_path: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train a candidate model and promote it to ``live_path`` if it outperforms the live model on the ground truth.

    Each model is evaluated as saved, with its own analyzer. The candidate is always written to ``candidates`` and
    the returned row to ``decisions``, both under ``output_path``. A release commits the model and its decision
    atomically, so an interrupted job leaves either the old or the new model live.
    """
    spark = labeled.sparkSession
    candidate_path = f"{output_path}/candidates"
    model = train_classifier(labeled, settings)
    save_model(model, settings.analyzer, candidate_path)
    docs, truth = unlabeled.select("doc_id", "name", "text"), checkpoint(truth)

    def count_correct(model_path: str) -> int:
        scored = score_documents(
            docs, load_model(spark, model_path), load_analyzer(spark, model_path)
        )
        return with_truth(scored, truth).filter("prediction = label").count()

    metrics = {
        "n_docs": labeled.count(),
        "n_features": model.terms.n_rows,
        "n_graded": with_truth(docs.select("name"), truth).count(),
        "n_correct_old": count_correct(live_path) if has_model(spark, live_path) else 0,
        "n_correct_new": count_correct(candidate_path),
    }
    is_released = metrics["n_correct_new"] > metrics["n_correct_old"]
    decision = create_small_df(
        spark, [metrics | {"is_released": is_released}], RELEASE_DECISION_SCHEMA
    )
    if is_released:
        save_model(model, settings.analyzer, live_path, decision=decision)
    VersionedFolder(spark, f"{output_path}/decisions").write({"decision": decision})
    return decision


def calibrate_model(
    unlabeled: DataFrame,
    truth: DataFrame,
    model: LinearModel,
    analyzer: Analyzer,
    path: str,
) -> DataFrame:
    """Fit a calibration on the ground truth and apply it to all documents.

    The calibration is saved as the ``mapping`` table, with the schema ``(margin, calibrated, model_id)``.
    """
    spark = unlabeled.sparkSession
    scored = score_documents(
        unlabeled.select("doc_id", "name", "text"), model, analyzer
    )
    scored = checkpoint(with_truth(scored, truth, "left"))
    mapping = Calibration.fit(scored.filter("label IS NOT NULL")).to_table(spark)
    output = VersionedFolder(spark, path)
    output.write(
        {"mapping": mapping.withColumn("model_id", F.lit(model.model_id).cast("long"))}
    )
    calibrated = Calibration.from_table(output.read("mapping")).calibrated()
    return scored.select(
        "doc_id", "label", "probability", calibrated.alias("calibrated")
    )
