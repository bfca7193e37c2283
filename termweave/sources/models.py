"""Save and load classifiers as two tables: ``(model_id, intercept)`` and ``(model_id, term, idf, coef)``.

A location is either the output of :func:`save_model` or a data folder that contains the tables directly.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer
from termweave.operators.measured import materialize
from termweave.operators.scoring import LinearModel
from termweave.sources import paths
from termweave.sources.tables import SCHEMAS, Tables, read_stop_words, create_small_df
from termweave.sources.versioned import VersionedFolder

_ANALYZER_SCHEMA = "stop_words array<string>, clean boolean, stem boolean, n_pairs int, n_triples int, min_count int"


def build_model_tables(
    model: LinearModel, analyzer: Analyzer, model_id: int
) -> dict[str, DataFrame]:
    """Build the tables that a folder version must contain to be loadable as a saved model."""
    spark = model.terms.rows.sparkSession
    model_row = {"model_id": model_id, "intercept": model.intercept}
    return {
        "saved_models.parquet": create_small_df(
            spark, [model_row], SCHEMAS["saved_models"]
        ),
        "saved_terms.parquet": model.terms.rows.selectExpr(
            f"{model_id}L AS model_id", "term", "idf", "coef"
        ),
        "analyzer": create_small_df(
            spark,
            [asdict(analyzer) | {"stop_words": sorted(analyzer.stop_words)}],
            _ANALYZER_SCHEMA,
        ),
    }


def save_model(
    model: LinearModel, analyzer: Analyzer, location: str, **extra_tables: DataFrame
) -> None:
    """Atomically publish a model, the analyzer it was trained with and any extra tables."""
    output = VersionedFolder(model.terms.rows.sparkSession, location)
    output.write(
        build_model_tables(model, analyzer, output.last_number() + 1) | extra_tables
    )


def pin_model(
    spark: SparkSession, source: str, location: str
) -> tuple[LinearModel, Analyzer]:
    """Return the model and analyzer pinned at ``location``, copying the latest from ``source`` on the first call."""
    if VersionedFolder(spark, location).is_empty():
        save_model(load_model(spark, source), load_analyzer(spark, source), location)
    return load_model(spark, location), load_analyzer(spark, location)


def has_model(spark: SparkSession, location: str) -> bool:
    if not VersionedFolder(spark, location).is_empty():
        return True
    tables = Tables(spark, location)
    return (
        paths.exists(spark, tables.path("saved_models"))
        and not tables.read("saved_models").isEmpty()
    )


def read_model_tables(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``saved_models`` (intercepts) and ``saved_terms`` tables."""
    latest_version = VersionedFolder(spark, location).latest()
    tables = Tables(spark, latest_version.path if latest_version else location)
    return tables.read("saved_models"), tables.read("saved_terms")


def load_model(spark: SparkSession, location: str, oldest: bool = False) -> LinearModel:
    """Load the model with the highest ``model_id``, or the lowest if ``oldest`` is set."""
    models_df, terms_df = read_model_tables(spark, location)
    model_row = models_df.orderBy("model_id", ascending=oldest).first()
    if model_row is None:
        raise ValueError(f"{location} holds no model")
    model_terms_df = terms_df.filter(F.col("model_id") == model_row.model_id).drop(
        "model_id"
    )
    return LinearModel(
        materialize(model_terms_df), model_row.intercept, model_row.model_id
    )


def load_analyzer(spark: SparkSession, location: str) -> Analyzer:
    """Load the model's analyzer. For a data folder, return the default analyzer with that folder's stop words."""
    latest_version = VersionedFolder(spark, location).latest()
    if latest_version is None:
        return Analyzer(
            read_stop_words(spark, Tables(spark, location).path("stop_words"))
        )
    params = spark.read.parquet(f"{latest_version.path}/analyzer").first().asDict()
    return Analyzer(**params | {"stop_words": frozenset(params["stop_words"])})
