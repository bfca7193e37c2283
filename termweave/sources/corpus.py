"""Read documents and ground-truth labels from a Parquet table or from folders with one document per file.

A location ending in ``.parquet`` is treated as a table. Any other location is either a folder of documents or a
compacted copy written by :func:`store_documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import file_stem
from termweave.operators.labels import CLASS_FOLDERS, labeled, truth_labels
from termweave.sources.folders import list_files, read_files
from termweave.sources.tables import repartition_if_needed
from termweave.sources.versioned import VersionedFolder

DOCUMENTS_TABLE = "documents"


def is_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_labeled_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents under ``pos`` and ``neg`` as ``(doc_id, label, text)``.

    A table must have the columns ``doc_id``, ``folder`` and ``text``. For files, ``doc_id`` is
    ``<folder>/<file name>``, because file names are not unique across classes.
    """
    if _has_stored_documents(spark, location):
        return repartition_if_needed(
            VersionedFolder(spark, location).read(DOCUMENTS_TABLE)
        )
    if is_table(location):
        files_df = repartition_if_needed(spark.read.parquet(location))
    else:
        files_df = read_files(spark, location, CLASS_FOLDERS).withColumn(
            "doc_id", F.concat_ws("/", "folder", "file_name")
        )
    return labeled(files_df).select("doc_id", "label", "text")


def read_unlabeled_corpus(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents to classify as ``(doc_id, name, text)``.

    A table must have the columns ``doc_id``, ``file_name`` and ``text``. For files, ``doc_id`` is the file name.
    """
    if _has_stored_documents(spark, location):
        return repartition_if_needed(
            VersionedFolder(spark, location).read(DOCUMENTS_TABLE)
        )
    if is_table(location):
        files_df = repartition_if_needed(spark.read.parquet(location))
    else:
        files_df = read_files(spark, location).withColumn("doc_id", F.col("file_name"))
    return files_df.select("doc_id", file_stem("file_name").alias("name"), "text")


def read_truth_labels(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(name, label, in_both)`` from a table of ``file_name`` and ``folder``, or by listing the class folders."""
    listing_df = (
        spark.read.parquet(location)
        if is_table(location)
        else list_files(spark, location, CLASS_FOLDERS)
    )
    return truth_labels(listing_df)


def store_documents(docs: DataFrame, location: str) -> DataFrame:
    """Compact documents from many small files into one table for faster downstream reads, and return it."""
    output = VersionedFolder(docs.sparkSession, location)
    output.write({DOCUMENTS_TABLE: docs})
    return output.read(DOCUMENTS_TABLE)


def _has_stored_documents(spark: SparkSession, location: str) -> bool:
    return not VersionedFolder(spark, location).is_empty()
