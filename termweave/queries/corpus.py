"""Queries that split, audit and incrementally update the labelled corpus."""

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import labels
from termweave.plans.maintenance import (
    StoredCorpus,
    StoredVocabulary,
    validate_and_store_uploads,
)
from termweave.queries.inputs import Inputs
from termweave.sources.paths import new_scratch_path


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled file to train or test in a roughly 60/40 split that is reproducible on any cluster."""
    files = labels.labeled(Inputs(spark, data_dir).read("train_files"))
    return labels.train_test_split(files.select("doc_id", "label"))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that appear in both class folders, with a count and an example file per class, for label cleanup."""
    return labels.find_conflicting_labels(
        labels.labeled(Inputs(spark, data_dir).read("train_files"))
    )


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each upload, and write accepted and rejected uploads to separate tables."""
    return validate_and_store_uploads(
        Inputs(spark, data_dir).read("file_uploads"), new_scratch_path(spark, "uploads")
    )


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new, edited, relabelled and deleted files into a stored copy of the corpus and return the result."""
    inputs = Inputs(spark, data_dir)
    corpus = StoredCorpus.at(spark, new_scratch_path(spark, "corpus"))
    corpus.initialize(inputs.read("train_files"))
    corpus.apply(inputs.read("file_uploads"))
    return corpus.read()


def refresh_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document frequencies before and after the uploads, updated incrementally from the changed files."""
    inputs = Inputs(spark, data_dir)
    corpus = StoredCorpus.at(spark, new_scratch_path(spark, "corpus"))
    vocabulary = StoredVocabulary.at(
        spark, new_scratch_path(spark, "vocabulary"), inputs.analyzer()
    )
    corpus.initialize(inputs.read_texts("train_files"))
    vocabulary.refresh(corpus)
    corpus.apply(inputs.read("file_uploads"))
    vocabulary.refresh(corpus)
    return vocabulary.read()
