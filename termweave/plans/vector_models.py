"""Training on vectorized data: a stored matrix or sparse labelled vectors."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.joins import skew_aware_join
from termweave.operators.matrix import (
    score_columns,
    coo_to_vectors,
    labeled_cells,
    validate_examples,
)
from termweave.operators.measured import checkpoint, materialize
from termweave.operators.naive_bayes import log_probabilities
from termweave.operators.ranking import with_global_index
from termweave.operators.selection import select_top_features
from termweave.operators.training import Examples, Hyperplane, train_logistic
from termweave.plans.classifier import (
    Settings,
    analyze,
    drop_empty_vectors,
    select_features,
)
from termweave.sources.tables import create_small_df
from termweave.sources.versioned import VersionedFolder

# Up to this many unused indices, the solver overhead is cheaper than the shuffle needed to reindex the features.
MAX_UNUSED_FEATURES = 200_000

log = logging.getLogger(__name__)


def store_examples(
    labeled: DataFrame, path: str, settings: Settings = Settings()
) -> DataFrame:
    """Vectorize labelled text, write the ``examples`` and ``features`` (term lookup) tables, and return the examples."""
    features = select_features(analyze(labeled, settings.analyzer), settings.k)
    width = F.lit(features.selected.n_rows).alias("width")
    output = VersionedFolder(labeled.sparkSession, path)
    output.write(
        {
            "examples": drop_empty_vectors(features.examples()).select(
                "doc_id", "label", width, "indices", "weights"
            ),
            "features": features.selected.rows.select("feature", "term", "idf", "chi2"),
        }
    )
    return output.read("examples")


def quarantine_examples(vectors: DataFrame, path: str) -> DataFrame:
    """Write invalid examples to the ``rejected`` table and return ``(example_id, status, n_nonzero)`` for all rows."""
    validated = validate_examples(vectors)
    VersionedFolder(vectors.sparkSession, path).write(
        {"rejected": validated.filter("status != 'ok'")}
    )
    return validated.selectExpr(
        "example_id",
        "status",
        "if(status = 'ok', size(filter(features.weights, w -> w > 0)), NULL) AS n_nonzero",
    )


def get_valid_examples(validated: DataFrame) -> DataFrame:
    """Return ``(example_id, label, width, indices, weights)`` for the examples that passed validation."""
    return validated.filter("status = 'ok'").selectExpr(
        "example_id", "int(label) AS label", "features.*"
    )


def fit_naive_bayes(vectors: DataFrame) -> DataFrame:
    """Fit naive Bayes on the valid examples; return ``(label, feature, log_prob)`` with the prior as feature -1."""
    return log_probabilities(get_valid_examples(validate_examples(vectors)))


def fit_coefficients(
    vectors: DataFrame, train_fn: Callable[[Examples], Hyperplane] = train_logistic
) -> DataFrame:
    """Fit a linear model on the valid examples.

    Returns ``(feature, coef)`` for each feature in use, with the intercept as feature -1.
    """
    validated = materialize(
        validate_examples(vectors),
        n_sound=F.expr("count_if(status = 'ok')"),
        width=F.expr(
            "coalesce(max(if(status = 'ok', array_max(features.indices), NULL)) + 1, 0)"
        ),
    )
    log.info(
        "%d of %d examples are sound", validated.totals["n_sound"], validated.n_rows
    )
    examples = get_valid_examples(validated.rows)
    n_features = validated.totals["width"]
    cells = examples.selectExpr(
        "example_id",
        "label",
        "inline_outer(arrays_zip(indices, weights)) AS (index, weight)",
    )
    used_indices = materialize(cells.filter("weight > 0").select("index").distinct())
    index_mapping = used_indices.rows.withColumn("feature", F.col("index"))

    if n_features - used_indices.n_rows > MAX_UNUSED_FEATURES:
        reindexed = with_global_index(used_indices.rows, ["index"], "feature")
        compact_mapping = materialize(
            reindexed.selectExpr("index", "int(feature) AS feature")
        )
        examples = coo_to_vectors(
            skew_aware_join(cells, compact_mapping, ["index"], "left"),
            ["example_id", "label"],
            "feature",
        )
        index_mapping = compact_mapping.rows
        n_features = compact_mapping.n_rows

    fitted = train_fn(
        Examples.of(examples.withColumn("is_train", F.lit(True)), n_features)
    )
    coefs = fitted.to_table(vectors.sparkSession).join(index_mapping, "feature", "left")
    return coefs.filter("index IS NOT NULL OR feature = -1").selectExpr(
        "coalesce(index, -1) AS feature", "coef"
    )


def evaluate_matrix_classifier(
    cells: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Select columns on all labelled rows, then fit on the training set and report accuracy on the test set."""
    labeled = checkpoint(labeled_cells(checkpoint(cells), labels))
    scores = materialize(score_columns(labeled))
    selected = materialize(
        select_top_features(scores, settings.k, "col_id").drop("chi2")
    )
    vectors = coo_to_vectors(
        skew_aware_join(labeled, selected, ["col_id"]), ["row_id", "label"], "feature"
    )
    examples = Examples.of(
        vectors.withColumn("is_train", settings.is_train("row_id")), selected.n_rows
    )
    holdout_metrics = examples.evaluate(train_logistic(examples, settings.reg))
    return create_small_df(
        cells.sparkSession,
        [
            {
                "n_columns": scores.n_rows,
                "n_selected": selected.n_rows,
                **holdout_metrics,
            }
        ],
        "n_columns long, n_selected long, n_train long, n_test long, n_correct long, accuracy double",
    )
