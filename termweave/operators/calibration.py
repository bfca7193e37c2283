"""Calibrate a model's margins into probabilities by isotonic regression on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.measured import materialize

MARGIN_DECIMALS = 6


@dataclass(frozen=True)
class Calibration:
    """The breakpoints of a non-decreasing curve. Only the endpoints of constant segments are kept, so it is small."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_margins: DataFrame) -> "Calibration":
        """Fit a least-squares isotonic curve to rows of ``margin`` and ``label``, pre-aggregating equal margins."""
        margin_stats = materialize(
            labelled_margins.groupBy(_rounded_margin()).agg(
                F.avg("label").alias("label"), F.count("*").alias("n_docs")
            )
        )
        if not margin_stats.n_rows:
            return cls(np.empty(0), np.empty(0))
        model = IsotonicRegression(featuresCol="level", weightCol="n_docs").fit(
            margin_stats.rows
        )
        return cls(model.boundaries.toArray(), model.predictions.toArray().clip(0, 1))

    @classmethod
    def from_table(cls, mapping: DataFrame) -> "Calibration":
        breakpoints = mapping.toArrow().sort_by("margin")
        return cls(
            breakpoints["margin"].to_numpy(), breakpoints["calibrated"].to_numpy()
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.table({"margin": self.margins, "calibrated": self.probabilities})
        )

    def calibrated(self) -> Column:
        """Linearly interpolate the curve at each ``margin``, clamping beyond its ends. Null if the curve is empty."""
        if not len(self.margins):
            return F.lit(None).cast("double")

        def interpolate(rounded_margins: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(rounded_margins.to_numpy(), self.margins, self.probabilities)
            )

        return F.arrow_udf(interpolate, "double")(_rounded_margin())


def _rounded_margin() -> Column:
    return F.round("margin", MARGIN_DECIMALS).alias("level")
