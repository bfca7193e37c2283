"""Derive binary class labels from a file's folder or from a numeric value that must be exactly 0 or 1."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.statistics import hash_uniform
from termweave.functions.text import file_stem
from termweave.operators.measured import Measured, materialize

POSITIVE, NEGATIVE = CLASS_FOLDERS = ("pos", "neg")
TRAIN_SHARE = 0.6


class MissingClassError(ValueError):
    """Raised when a class has no documents. Term scoring and classifier training both require each class."""


def labeled(files: DataFrame) -> DataFrame:
    """Keep files whose ``folder`` is exactly ``pos`` or ``neg``, and add a ``label`` of 1 or 0 respectively."""
    folder = F.col("folder")
    return files.filter(folder.isin(*CLASS_FOLDERS)).withColumn(
        "label", (folder == POSITIVE).cast("int")
    )


def filter_valid_labels(df: DataFrame) -> DataFrame:
    """Keep rows whose numeric ``label`` is exactly 0 or 1, and cast the label to an integer."""
    return df.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def truth_labels(listing: DataFrame) -> DataFrame:
    """Return one ``(name, label, in_both)`` row per document name in the class folders. A name in both is negative."""
    by_name = labeled(listing).groupBy(file_stem("file_name").alias("name"))
    return by_name.agg(
        F.min("label").alias("label"),
        (F.min("label") < F.max("label")).alias("in_both"),
    )


def find_conflicting_labels(docs: DataFrame) -> DataFrame:
    """Find texts that appear with both labels. No classifier can get every copy right, so they are worth relabelling.

    Returns each text's ``text_sha256``, its counts ``n_pos`` and ``n_neg``, and the smallest ``doc_id`` per class as
    ``first_pos`` and ``first_neg``. Null texts are excluded. Only digests are shuffled, each at most once per task.
    """
    by_digest = docs.filter("text IS NOT NULL").groupBy(
        F.sha2("text", 256).alias("text_sha256")
    )
    label_counts = by_digest.agg(
        *(count.alias(name) for name, count in class_counts().items()),
        F.expr("min(doc_id) FILTER (WHERE label = 1) AS first_pos"),
        F.expr("min(doc_id) FILTER (WHERE label = 0) AS first_neg"),
    )
    return label_counts.filter("n_pos > 0 AND n_neg > 0")


def in_train_split(
    key: str = "doc_id", train_fraction: float = TRAIN_SHARE, seed: int = 0
) -> Column:
    """Return true for about ``train_fraction`` of keys. Unlike ``randomSplit``, this is independent of partitioning."""
    return hash_uniform(key, seed) < train_fraction


def train_test_split(
    df: DataFrame,
    key: str = "doc_id",
    train_fraction: float = TRAIN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Add a hash-based uniform value ``u`` and the resulting split ``side``, either ``train`` or ``test``."""
    split = F.when(F.col("u") < train_fraction, "train").otherwise("test")
    return df.withColumn("u", hash_uniform(key, seed)).withColumn("side", split)


def class_counts(condition: str = "true") -> dict[str, Column]:
    """Return the aggregate expressions ``n_pos`` and ``n_neg`` over the rows that satisfy a SQL condition."""
    return {
        name: F.expr(f"count_if({condition} AND label = {label})")
        for name, label in (("n_pos", 1), ("n_neg", 0))
    }


def group_class_sizes(
    df: DataFrame, by: Sequence[str], condition: str = "true"
) -> Measured:
    """Compute and materialize ``n_pos`` and ``n_neg`` for each group."""
    return materialize(
        df.groupBy(*by).agg(
            *(count.alias(name) for name, count in class_counts(condition).items())
        )
    )


def with_class_sizes(df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Add ``n_pos`` and ``n_neg`` as constant columns."""
    return df.withColumns(
        {name: F.lit(sizes[name]).cast("long") for name in ("n_pos", "n_neg")}
    )


def require_both_classes(counts: Mapping[str, int]) -> None:
    if not (counts["n_pos"] and counts["n_neg"]):
        raise MissingClassError(
            f"need both classes, found {counts['n_pos']} positive and {counts['n_neg']} negative"
        )
