"""Train linear classifiers on sparse examples with Spark ML."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.functions.statistics import predicted_class
from termweave.operators.labels import require_both_classes
from termweave.sources.paths import new_scratch_path

REGULARIZATION = 0.01
# The smoothed hinge loss exceeds the exact one by at most ln(2) / HINGE_SHARPNESS, and only near the hinge point.
HINGE_SHARPNESS = 64
# Anchor row weight per example and unit of sharpness. Keeps the fitted sharpness within 3% of its target on any data.
ANCHOR_WEIGHT = 200.0
# A feature value this large needs such a small coefficient that it is effectively unregularised.
UNPENALIZED = 1e6
# A solver iteration takes milliseconds per million entries, so overhead would dominate smaller tasks.
ENTRIES_PER_TASK = 1_000_000
CONCURRENT_FITS_CONF = "spark.termweave.concurrentFits"
DEFAULT_CONCURRENT_FITS = 8


@dataclass(frozen=True)
class Hyperplane:
    """A fitted linear classifier over indexed features."""

    coefs: np.ndarray
    intercept: float

    def predict(self, features_col: str = "features") -> Column:
        """Predict the class of each sparse vector in ``features_col``."""
        return predicted_class(self.margin(features_col))

    def margin(self, features_col: str = "features") -> Column:
        coefs = self.coefs
        vector = F.unwrap_udt(features_col)

        def dot(indices: pa.Array, values: pa.Array) -> pa.Array:
            products = coefs[indices.flatten().to_numpy()] * values.flatten().to_numpy()
            return pa.array(
                np.bincount(pc.list_parent_indices(indices), products, len(indices)),
                pa.float64(),
            )

        return (
            F.arrow_udf(dot, "double")(vector["indices"], vector["values"])
            + self.intercept
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, coef)`` for every feature, with the intercept as feature -1."""
        feature_ids = np.arange(-1, len(self.coefs), dtype=np.int32)
        return spark.createDataFrame(
            pa.table(
                {"feature": feature_ids, "coef": np.append(self.intercept, self.coefs)}
            )
        )


@dataclass(frozen=True)
class Examples:
    """Materialised ``label``, ``is_train`` and Spark ML ``features``, with the class 0 and 1 counts of each split."""

    rows: DataFrame
    width: int
    n_entries: int
    train_sizes: Sequence[int]
    test_sizes: Sequence[int]

    @classmethod
    def of(cls, vectors: DataFrame, width: int) -> "Examples":
        """Materialise ``(label, is_train, indices, weights)`` rows. Raises unless the training set has both classes."""
        width = max(width, 1)
        rows = materialize_ml_vectors(
            vectors.withColumn("n_entries", F.size("indices") + 1), F.lit(width)
        )
        counts = (
            rows.groupBy("is_train", "label")
            .agg(F.count("*"), F.sum("n_entries"))
            .collect()
        )
        class_sizes = {True: [0, 0], False: [0, 0]}
        for is_train, label, n_examples, _ in counts:
            class_sizes[is_train][label] = n_examples
        require_both_classes(dict(zip(("n_neg", "n_pos"), class_sizes[True])))
        n_entries = sum(row[-1] for row in counts)
        return cls(
            rows.coalesce(n_tasks(n_entries)),
            width,
            n_entries,
            class_sizes[True],
            class_sizes[False],
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("is_train")

    def evaluate(self, model: Hyperplane) -> dict[str, int | float | None]:
        """Return the train and test set sizes, the model's test accuracy and the test set's majority class share."""
        n_test = sum(self.test_sizes)
        n_correct = (
            self.rows.filter("NOT is_train")
            .filter(model.predict() == F.col("label"))
            .count()
        )
        return {
            "n_train": sum(self.train_sizes),
            "n_test": n_test,
            "n_correct": n_correct,
            "accuracy": n_correct / n_test if n_test else None,
            "majority_share": max(self.test_sizes) / n_test if n_test else None,
        }


def materialize_ml_vectors(
    vectors: DataFrame, width: Column, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Convert ``indices`` and ``weights`` to a Spark ML ``features`` column without a Python UDF.

    Spark has no expression that builds a sparse vector, but Parquet stores one as a plain struct. The rows are
    written with that schema and read back as vectors. The solver's repeated passes need them materialised anyway.
    """
    spark = vectors.sparkSession
    sparse_type = F.lit(0).cast("byte").alias("type")
    vector_struct = F.struct(
        sparse_type,
        width.cast("int").alias("size"),
        "indices",
        F.col("weights").alias("values"),
    )
    rows = vectors.withColumn("features", vector_struct).drop("indices", "weights")
    path = new_scratch_path(spark, "vectors")
    rows.write.option("parquet.enable.dictionary", False).partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(
        StructType(rows.drop("features").schema.fields).add("features", VectorUDT())
    ).parquet(path)


def n_tasks(n_entries: int) -> int:
    return max(1, math.ceil(n_entries / ENTRIES_PER_TASK))


def fit_logistic(train_df: DataFrame, reg: float, **options) -> Hyperplane:
    """Minimise ``mean(log loss) + reg / 2 * sum((sd * coef)^2)`` with L-BFGS. The intercept is not regularised.

    Very long documents create a plateau in the loss, where a looser tolerance would stop the solver prematurely.
    """
    model = LogisticRegression(
        family="binomial", regParam=reg, maxIter=100, tol=1e-5, **options
    ).fit(train_df)
    return Hyperplane(model.coefficients.toArray(), model.intercept)


def train_logistic(examples: Examples, reg: float = REGULARIZATION) -> Hyperplane:
    return fit_logistic(examples.train, reg)


def train_linear_svm(examples: Examples, reg: float = REGULARIZATION) -> Hyperplane:
    """Train a linear SVM, using the objective of :func:`fit_logistic` with hinge loss in place of log loss.

    With more features than examples, ``LinearSVC`` stalls where the hinge loss is non-differentiable, several
    accuracy points short of the optimum. The smoothed hinge ``ln(1 + exp(s * (1 - y * margin))) / s`` is
    differentiable everywhere. It is the logistic loss of the model scaled by ``s`` with one extra feature, ``-y``,
    whose coefficient is held at ``s`` by the rows from :func:`_build_anchor_rows`. The intercept is modelled as a
    constant feature so that it does not apply to the anchor rows.
    """
    scaler = StandardScaler(inputCol="features", outputCol="scaled").fit(examples.train)
    # Avoid ``VectorAssembler``: its per-feature metadata would be serialised with every task of every iteration.
    scaled = F.unwrap_udt("scaled")
    extra_features = F.array(F.lit(UNPENALIZED), UNPENALIZED * (1 - 2 * F.col("label")))
    augmented = scaler.transform(examples.train).select(
        "label",
        F.lit(1.0).alias("weight"),
        F.concat(scaled["indices"], F.lit([examples.width, examples.width + 1])).alias(
            "indices"
        ),
        F.concat(scaled["values"], extra_features).alias("weights"),
    )
    train_df = materialize_ml_vectors(
        augmented.unionByName(_build_anchor_rows(examples)), F.lit(examples.width + 2)
    )
    # The anchor rows reduce the examples' share of the mean loss, so scale down the penalty and tolerance to match.
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=reg / HINGE_SHARPNESS / (1 + ANCHOR_WEIGHT * HINGE_SHARPNESS),
        standardization=False,
        fitIntercept=False,
        maxIter=300,
        tol=1e-10,
    )
    raw_coefs = estimator.fit(
        train_df.coalesce(n_tasks(examples.n_entries))
    ).coefficients.toArray()
    std_devs = scaler.std.toArray()
    sharpness = raw_coefs[-1] * UNPENALIZED
    coefs = np.divide(
        raw_coefs[:-2],
        std_devs * sharpness,
        out=np.zeros(examples.width),
        where=std_devs > 0,
    )
    return Hyperplane(coefs, float(raw_coefs[-2] / raw_coefs[-1]))


def _build_anchor_rows(examples: Examples) -> DataFrame:
    """Build two heavily weighted synthetic rows that constrain the last feature's coefficient.

    They contain only that feature, and their combined loss is minimised when its coefficient equals the sharpness.
    A bound constraint would do the same, but Spark's bounded solver is many times slower on high-dimensional vectors.
    """
    sign = F.expr("2D * id - 1")
    total_weight = ANCHOR_WEIGHT * HINGE_SHARPNESS * sum(examples.train_sizes)
    return examples.rows.sparkSession.range(2, numPartitions=1).select(
        F.lit(1).alias("label"),
        (total_weight / (1 + F.exp(-sign))).alias("weight"),
        F.array(F.lit(examples.width + 1)).alias("indices"),
        F.array(sign * UNPENALIZED / HINGE_SHARPNESS).alias("weights"),
    )


def train_naive_bayes(examples: Examples) -> Hyperplane:
    """Train multinomial naive Bayes with add-one smoothing of features and priors. The margin is class 1's log odds."""
    model = NaiveBayes(modelType="multinomial", smoothing=1.0).fit(examples.train)
    (log_prob_neg, log_prob_pos), (log_prior_neg, log_prior_pos) = (
        model.theta.toArray(),
        model.pi.toArray(),
    )
    return Hyperplane(log_prob_pos - log_prob_neg, float(log_prior_pos - log_prior_neg))


def fit_majority_baseline(examples: Examples) -> Hyperplane:
    """Fit a baseline that always predicts the training set's majority class, or class 0 on a tie."""
    n_neg, n_pos = examples.train_sizes
    return Hyperplane(np.zeros(examples.width), math.log(n_pos / n_neg))


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run fits in a thread pool, so that one keeps the executors busy while another's solver runs on the driver."""
    with ThreadPoolExecutor(
        int(spark.conf.get(CONCURRENT_FITS_CONF, str(DEFAULT_CONCURRENT_FITS)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
