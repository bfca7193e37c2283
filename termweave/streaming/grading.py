"""Grade predictions files incrementally as their lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators import grading
from termweave.operators.joins import with_join_hint
from termweave.operators.measured import materialize
from termweave.streaming.job import UpsertJob


class RunningGradesJob(UpsertJob):
    """Maintains running ``(submission_id, n_lines, n_correct, accuracy)`` against static ground-truth labels.

    A line may be redelivered arbitrarily late, so deduplication uses no watermark and keeps every line's key in state.
    """

    keys = ("submission_id",)

    def __init__(self, lines: DataFrame, truth: DataFrame, location: str):
        deduplicated_df = lines.select(
            "submission_id", "line_no", "line"
        ).dropDuplicates(["submission_id", "line_no"])
        super().__init__(grading.parse_lines(deduplicated_df).drop("line"), location)
        self.truth = materialize(truth)

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        counts_df = grading.line_counts(
            grading.with_labels(
                grading.aggregate_predictions(batch), with_join_hint(self.truth)
            )
        )
        return self.add_to_stored(
            counts_df.select("submission_id", "n_lines", "n_correct")
        )

    def result(self) -> DataFrame:
        return self.stored().withColumn(
            "accuracy", F.try_divide("n_correct", F.lit(self.truth.n_rows))
        )
