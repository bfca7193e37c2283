"""Match streaming predictions with ground-truth labels that arrive within a time window.

A stream-stream join would produce a cross product of the files and labels that share a name. Instead, time is
bucketed into periods as long as the matching window, and labels are aggregated to their first and last arrival per
name and period. A window spans the end of one period and the start of the next, so those two rows give an exact result.
State is partitioned by period, and a batch reads only its own and adjacent periods, however late its rows arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.functions.text import file_stem
from termweave.operators.joins import skew_aware_join
from termweave.operators.labels import labeled
from termweave.operators.measured import Measured, checkpoint, materialize
from termweave.operators.scoring import LinearModel
from termweave.plans.classifier import score_documents
from termweave.sources.segments import SegmentedTables, collect_periods
from termweave.sources.tables import repartition_if_needed
from termweave.streaming.job import StreamJob

HOURS_BEFORE, HOURS_AFTER = 24, 168

_HOUR_MICROS = 3600 * 10**6
_WINDOW_MICROS = (HOURS_BEFORE + HOURS_AFTER) * _HOUR_MICROS
_STATE_SCHEMAS = {
    "files": "doc_id long, name string, prediction int, opens long, period long",
    "truth": "name string, period long, first_any long, first_neg long, last_any long, last_neg long",
    "matches": "doc_id long, name string, prediction int, label int, period long",
}


class MatchTruthJob(StreamJob):
    """Maintains ``(doc_id, name, prediction, label, is_correct)`` for files whose label arrived within the window.

    A file listed in both class folders is labelled negative, regardless of arrival order.
    """

    def __init__(
        self,
        files: DataFrame,
        listing: DataFrame,
        model: LinearModel,
        analyzer: Analyzer,
        location: str,
    ):
        name = file_stem("file_name").alias("name")
        arrival = F.unix_micros("received_at").alias("arrival")
        documents = files.select("doc_id", name, arrival, "text")
        labels = labeled(listing).select(name, arrival, "label")
        super().__init__(
            documents.unionByName(labels, allowMissingColumns=True), location
        )
        self.model, self.analyzer = model, analyzer
        self.state = SegmentedTables(self.output, _STATE_SCHEMAS)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        scored = score_documents(
            repartition_if_needed(batch.filter("label IS NULL").drop("label")),
            self.model,
            self.analyzer,
        )
        windows = scored.selectExpr(
            "doc_id",
            "name",
            "prediction",
            f"arrival - {HOURS_BEFORE * _HOUR_MICROS} AS opens",
        )
        files = checkpoint(windows.withColumn("period", F.expr(_period_expr("opens"))))
        truth = materialize(
            _merge_arrival_ranges(_to_arrival_ranges(batch.filter("label IS NOT NULL")))
        )

        stored_truth = self.state.read(
            "truth",
            {period + offset for period in collect_periods(files) for offset in (0, 1)},
        )
        stored_files = self.state.read(
            "files",
            {
                period - offset
                for period in collect_periods(truth.rows)
                for offset in (0, 1)
            },
        )
        all_truth = materialize(
            _merge_arrival_ranges(stored_truth.unionByName(truth.rows))
        )
        matches = checkpoint(
            _match(files, all_truth).union(_match(stored_files, truth))
        )
        self.state.append(
            {"files": files, "truth": truth.rows, "matches": matches}, batch_id
        )

    def result(self) -> DataFrame:
        matched = (
            self.state.read("matches")
            .groupBy("doc_id", "name", "prediction")
            .agg(F.min("label").alias("label"))
        )
        return matched.withColumn("is_correct", F.expr("prediction = label"))


def _period_expr(micros_col: str) -> str:
    return f"({micros_col} - pmod({micros_col}, {_WINDOW_MICROS})) div {_WINDOW_MICROS}"


def _to_arrival_ranges(labels: DataFrame) -> DataFrame:
    negative_arrival = "if(label = 0, arrival, NULL)"
    return labels.selectExpr(
        "name",
        f"{_period_expr('arrival')} AS period",
        "arrival AS first_any",
        "arrival AS last_any",
        f"{negative_arrival} AS first_neg",
        f"{negative_arrival} AS last_neg",
    )


def _merge_arrival_ranges(arrival_ranges: DataFrame) -> DataFrame:
    return arrival_ranges.groupBy("name", "period").agg(
        *(F.min(column).alias(column) for column in ("first_any", "first_neg")),
        *(F.max(column).alias(column) for column in ("last_any", "last_neg")),
    )


def _match(files: DataFrame, truth: Measured) -> DataFrame:
    def in_window_expr(suffix: str) -> str:
        return f"last_{suffix} >= opens AND first_{suffix} <= opens + {_WINDOW_MICROS}"

    exploded_files = files.withColumn(
        "period", F.expr("explode(array(period, period + 1))")
    )
    matched = skew_aware_join(exploded_files, truth, ["name", "period"]).filter(
        in_window_expr("any")
    )
    return matched.selectExpr(
        "doc_id",
        "name",
        "prediction",
        f"if({in_window_expr('neg')}, 0, 1) AS label",
        "period",
    )
