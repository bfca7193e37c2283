"""Sparse matrix operations in three formats: COO entries, row vectors and an inverted index."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.joins import skew_aware_join
from termweave.operators.labels import (
    class_counts,
    require_both_classes,
    filter_valid_labels,
    with_class_sizes,
)
from termweave.operators.measured import checkpoint, materialize
from termweave.operators.ranking import with_group_index
from termweave.operators.selection import (
    sum_weights_by_class,
    select_top_features,
    with_chi2,
)

POSTINGS_PER_BLOCK = 10_000


def clean_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate ``(row_id, col_id, weight)`` entries, keeping the largest finite, positive weight per cell."""
    weight = F.col("weight")
    valid_cells = cells.filter((weight > 0) & (weight < math.inf))
    return valid_cells.groupBy("row_id", "col_id").agg(F.max(weight).alias("weight"))


def coo_to_vectors(cells: DataFrame, keys: Sequence[str], index_col: str) -> DataFrame:
    """Group COO entries into sorted ``indices`` and ``weights``. A null index keeps its row but adds no entry."""
    entries = F.sort_array(
        F.collect_list(
            F.when(F.col(index_col).isNotNull(), F.struct(index_col, "weight"))
        )
    )
    vectors = cells.groupBy(*keys).agg(entries.alias("entries"))
    return vectors.select(
        *keys,
        F.col(f"entries.{index_col}").alias("indices"),
        F.col("entries.weight").alias("weights"),
    )


def attach_labels(
    vectors: DataFrame, labels: DataFrame, join_key: str = "row_id"
) -> DataFrame:
    """Left-join each vector's ``label``, which is null if it is missing or neither 0 nor 1."""
    return vectors.join(filter_valid_labels(labels), join_key, "left")


def build_inverted_index(
    cells: DataFrame, block_size: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Build the inverted index ``(col_id, block, df, row_ids, weights)``, with postings split into blocks by row ID.

    Only columns with more than ``block_size`` entries are sorted and numbered, using a distributed sort.
    """
    cells = checkpoint(cells)
    oversized_cols = materialize(
        cells.groupBy("col_id")
        .count()
        .filter(F.col("count") > block_size)
        .select("col_id")
    )
    indexed = cells.withColumns(
        {"place": F.lit(0).cast("long"), "group_size": F.lit(None).cast("long")}
    )
    if oversized_cols.n_rows:
        oversized_cells = with_group_index(
            skew_aware_join(cells, oversized_cols, ["col_id"], "left_semi"),
            ["col_id"],
            ["row_id"],
            "place",
        )
        indexed = skew_aware_join(
            indexed, oversized_cols, ["col_id"], "left_anti"
        ).unionByName(oversized_cells)
    blocks = indexed.withColumn("block", F.expr(f"int(place div {block_size})"))
    postings = coo_to_vectors(blocks, ["col_id", "block", "group_size"], "row_id")
    doc_freq = F.coalesce("group_size", F.size("indices"))
    return postings.select(
        "col_id",
        "block",
        doc_freq.alias("df"),
        F.col("indices").alias("row_ids"),
        "weights",
    )


def labeled_cells(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the cells of labelled rows with ``label`` and class sizes. The sizes include rows without cells."""
    valid_labels = materialize(filter_valid_labels(labels), **class_counts())
    require_both_classes(valid_labels.totals)
    return with_class_sizes(
        skew_aware_join(cells, valid_labels, ["row_id"]), valid_labels.totals
    )


def score_columns(labeled: DataFrame) -> DataFrame:
    """Compute ``(col_id, chi2, merit)`` from the output of :func:`labeled_cells`."""
    return with_chi2(sum_weights_by_class(labeled, ["col_id"])).select(
        "col_id", "chi2", "merit"
    )


def reduce_matrix(cells: DataFrame, labels: DataFrame, k: int = 1000) -> DataFrame:
    """Return all cells of the top ``k`` columns by chi-squared score, each with its column's ``chi2``."""
    cells = checkpoint(cells)
    top_cols = select_top_features(
        score_columns(labeled_cells(cells, labels)), k, "col_id"
    )
    return skew_aware_join(cells, materialize(top_cols), ["col_id"]).select(
        "row_id", "col_id", "weight", "chi2"
    )


def vector_validation_error(vector: Column) -> Column:
    """Return the first validation error for a ``struct<width, indices, weights>``, or null if it is valid."""
    width = vector["width"]
    indices = vector["indices"]
    weights = vector["weights"]

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    def is_valid_index(index: Column, position: Column) -> Column:
        return (index > F.coalesce(F.get(indices, position - 1), F.lit(-1))) & (
            index < width
        )

    return (
        F.when(
            is_false_or_null(
                (width >= 1) & (F.array_size(indices) == F.array_size(weights))
            ),
            "bad_shape",
        )
        .when(
            is_false_or_null(
                F.array_size(F.filter(indices, is_valid_index)) == F.array_size(indices)
            ),
            "bad_index",
        )
        .when(
            is_false_or_null(
                F.forall(weights, lambda weight: (weight >= 0) & (weight < math.inf))
            ),
            "bad_weight",
        )
    )


def validate_examples(examples: DataFrame) -> DataFrame:
    """Validate ``label`` and ``features``, adding a ``status`` that is ``ok`` or the first validation error."""
    status = F.when(
        F.col("label").isin(0, 1),
        F.coalesce(vector_validation_error(F.col("features")), F.lit("ok")),
    )
    return examples.withColumn("status", status.otherwise("bad_label"))


def vectors_to_coo(vectors: DataFrame, id_col: str = "example_id") -> DataFrame:
    """Explode the valid vectors in ``features`` into one ``(id_col, feature, weight)`` row per non-zero entry."""
    valid_vectors = vectors.filter(vector_validation_error(F.col("features")).isNull())
    entries = F.inline(F.arrays_zip("features.indices", "features.weights")).alias(
        "feature", "weight"
    )
    return valid_vectors.select(id_col, entries).filter("weight > 0")
