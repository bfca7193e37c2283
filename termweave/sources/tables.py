"""Batch and streaming readers for the Parquet tables in a data folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.sources import paths

SCHEMAS = {
    "train_files": "doc_id long, site string, folder string, file_name string, text string, modified_at timestamp",
    "test_files": (
        "doc_id long, site string, file_name string, text string, modified_at timestamp, received_at timestamp"
    ),
    "folder_listing": "file_name string, folder string, received_at timestamp",
    "prediction_lines": "submission_id long, line_no long, line string, received_at timestamp",
    "file_uploads": (
        "upload_id long, doc_id long, site string, folder string, file_name string, content binary,"
        " is_deleted boolean, modified_at timestamp, received_at timestamp"
    ),
    "matrix_cells": "row_id long, col_id long, weight double",
    "matrix_labels": "row_id long, label double",
    "labeled_vectors": (
        "example_id long, label double, features struct<width int, indices array<int>, weights array<double>>"
    ),
    "stop_words": "word string",
    "saved_models": "model_id long, intercept double",
    "saved_terms": "model_id long, term string, idf double, coef double",
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, html string",
}

MAX_STOP_WORDS = 100_000


@dataclass(frozen=True)
class Tables:
    """A data folder that stores each table in :data:`SCHEMAS` as ``<name>.parquet``, either a file or a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_texts(self, name: str) -> DataFrame:
        """Read a document table, repartitioning it if needed to parallelize downstream text processing."""
        df = self.read(name)
        return repartition_if_needed(df, df.columns[0])

    def stream(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        path = self.path(name)
        # Spark's file stream source accepts a folder or a glob but not a single file, so turn a file path into a glob.
        source_path = (
            f"{path[:-1]}[{path[-1]}]" if paths.is_file(self.spark, path) else path
        )
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_path)
        )

    def stream_texts(self, name: str) -> DataFrame:
        """Like :meth:`stream`, but repartition across all cores if the table is a single file."""
        df = self.stream(name)
        n_cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(n_cores, df.columns[0])
            if paths.is_file(self.spark, self.path(name))
            else df
        )


def repartition_if_needed(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a scan by ``key`` only if it has fewer non-empty splits than the cluster has cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_splits = df.rdd.getNumPartitions()
    if 0 < len(df._jdf.inputFiles()) < n_cores <= n_splits:
        # Parquet row groups are not splittable, so a scan of a few large files may have mostly empty splits.
        n_splits = df.select(F.spark_partition_id()).distinct().count()
    return df if n_splits >= n_cores else df.repartition(n_cores, key)


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, keeping only the fields in ``schema``."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table({name: [row[name] for row in rows] for name in struct_type.names}),
        struct_type,
    )


def read_stop_words(spark: SparkSession, path: str) -> frozenset[str]:
    """Collect a stop word list to the driver. Its size is limited because it is shipped to every task."""
    rows = (
        spark.read.schema(SCHEMAS["stop_words"])
        .parquet(path)
        .dropna()
        .take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(
            f"{path} holds more than {MAX_STOP_WORDS} words, too many for a stop list"
        )
    return frozenset(row.word for row in rows)
