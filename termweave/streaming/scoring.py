"""Classify a stream of files with a fixed model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.functions.dates import utc_day
from termweave.functions.text import file_stem
from termweave.operators.measured import checkpoint
from termweave.operators.scoring import LinearModel
from termweave.plans.classifier import score_documents
from termweave.sources.segments import SegmentedTables
from termweave.sources.tables import repartition_if_needed
from termweave.streaming.job import StreamJob, UpsertJob

LATE_AFTER_HOURS = 24

_PREDICTION_SCHEMAS = {
    "predictions": "doc_id long, name string, margin double, prediction int, period long"
}


class ScoreDocumentsJob(StreamJob):
    """Appends ``(doc_id, name, margin, prediction)`` for each incoming ``(doc_id, file_name, text)`` row."""

    def __init__(
        self, files: DataFrame, model: LinearModel, analyzer: Analyzer, location: str
    ):
        super().__init__(
            files.select("doc_id", file_stem("file_name").alias("name"), "text"),
            location,
        )
        self.model, self.analyzer = model, analyzer
        self.stored = SegmentedTables(self.output, _PREDICTION_SCHEMAS)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        scored = score_documents(
            repartition_if_needed(batch), self.model, self.analyzer
        )
        predictions = scored.selectExpr(
            "doc_id", "name", "margin", "prediction", "0L AS period"
        )
        self.stored.append({"predictions": checkpoint(predictions)}, batch_id)

    def result(self) -> DataFrame:
        return self.stored.read("predictions").drop("period")


class DailyClassCountsJob(UpsertJob):
    """Counts predictions per site and UTC day of ``modified_at``. Late-arriving files still count toward that day."""

    keys = ("site", "day")

    def __init__(
        self, files: DataFrame, model: LinearModel, analyzer: Analyzer, location: str
    ):
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("modified_at")
            > LATE_AFTER_HOURS * 3600 * 10**6
        )
        dated_files = files.select(
            "doc_id",
            "site",
            "text",
            utc_day("modified_at").alias("day"),
            is_late.alias("is_late"),
        )
        super().__init__(dated_files, location)
        self.model, self.analyzer = model, analyzer

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        grouped = score_documents(
            repartition_if_needed(batch), self.model, self.analyzer
        ).groupBy(*self.keys)
        return self.add_to_stored(
            grouped.agg(
                F.count("*").alias("n_docs"),
                F.sum("prediction").alias("n_positive"),
                F.sum("probability").alias("probability_sum"),
                F.count_if("is_late").alias("n_late"),
            )
        )

    def result(self) -> DataFrame:
        return self.stored().selectExpr(
            *self.keys,
            "n_docs",
            "n_positive",
            "probability_sum / n_docs AS mean_probability",
            "n_late"
        )
