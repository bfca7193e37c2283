"""Queries that reshape, validate and reduce stored matrices and sparse vectors."""

from pyspark.sql import DataFrame, SparkSession

from termweave.operators import matrix
from termweave.plans import vector_models
from termweave.queries.inputs import Inputs
from termweave.sources.paths import new_scratch_path


def coo_to_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored COO matrix to one sparse vector per document, with its label where available."""
    inputs = Inputs(spark, data_dir)
    vectors = matrix.coo_to_vectors(inputs.cells(), ["row_id"], "col_id")
    examples = matrix.attach_labels(vectors, inputs.read("matrix_labels"))
    return examples.selectExpr("row_id", "label", "indices AS col_ids", "weights")


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the stored matrix into an inverted index, in blocks of 10,000 documents."""
    return matrix.build_inverted_index(Inputs(spark, data_dir).cells())


def reduce_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the stored matrix to the top 1,000 columns by chi-squared score."""
    inputs = Inputs(spark, data_dir)
    return matrix.reduce_matrix(inputs.cells(), inputs.read("matrix_labels"))


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every labeled vector, also copying invalid ones to quarantine."""
    vectors = Inputs(spark, data_dir).read("labeled_vectors")
    return vector_models.quarantine_examples(
        vectors, new_scratch_path(spark, "quarantine")
    )


def vectors_to_coo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid vectors into COO format, with one row per non-zero entry."""
    return matrix.vectors_to_coo(Inputs(spark, data_dir).read("labeled_vectors"))
