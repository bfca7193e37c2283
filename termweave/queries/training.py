"""Queries for classifier training and evaluation experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import labels, naive_bayes, training
from termweave.plans import classifier, experiments, release, submissions, vector_models
from termweave.queries.corpus import merge_uploads
from termweave.queries.inputs import Inputs
from termweave.sources.models import has_model, pin_model, read_model_tables, save_model
from termweave.sources.paths import new_scratch_path
from termweave.sources.predictions import write_predictions
from termweave.sources.tables import repartition_if_needed


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features from the raw text of all labeled files, train on 60% and report accuracy on the rest."""
    inputs = Inputs(spark, data_dir)
    return classifier.evaluate_classifier(inputs.labeled(), inputs.settings())


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, margin and prediction of each file in the holdout set, for error analysis."""
    inputs = Inputs(spark, data_dir)
    return classifier.holdout_predictions(inputs.labeled(), inputs.settings())


def evaluate_split_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unbiased holdout accuracy, fitting the vocabulary, feature selection and model on the training set only."""
    inputs = Inputs(spark, data_dir)
    return classifier.evaluate_split_first(inputs.labeled(), inputs.settings())


def classify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labeled files, classify the unlabeled files and write the predictions file."""
    inputs = Inputs(spark, data_dir)
    predictions = classifier.classify_corpus(
        inputs.labeled(), inputs.unlabeled(), inputs.settings()
    )
    return write_predictions(predictions, new_scratch_path(spark, "predictions"))


def classify_and_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, classify, write the predictions and grade the output file in a single resumable job."""
    inputs = Inputs(spark, data_dir)
    return submissions.classify_and_grade(
        lambda: classifier.classify_corpus(
            inputs.labeled(), inputs.unlabeled(), inputs.settings()
        ),
        inputs.truth(),
        new_scratch_path(spark, "run"),
    )


def publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labeled files, then save and return the vocabulary, coefficients and intercept."""
    inputs = Inputs(spark, data_dir)
    location = new_scratch_path(spark, "model")
    settings = inputs.settings()
    save_model(
        classifier.train_classifier(inputs.labeled(), settings),
        settings.analyzer,
        location,
    )
    models_df, terms_df = read_model_tables(spark, location)
    intercept = models_df.select("intercept").scalar().alias("intercept")
    return terms_df.select(
        "term", "idf", F.col("coef").isNotNull().alias("is_selected"), "coef", intercept
    )


def release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the corpus merged with its uploads, and release the model if it outperforms the latest saved one."""
    inputs = Inputs(spark, data_dir)
    live_model_path = new_scratch_path(spark, "model")
    output_path = new_scratch_path(spark, "release")
    if has_model(spark, data_dir):
        pin_model(spark, data_dir, live_model_path)
    corpus = labels.labeled(repartition_if_needed(merge_uploads(spark, data_dir)))
    return release.release_model(
        corpus,
        inputs.unlabeled(),
        inputs.truth(),
        live_model_path,
        output_path,
        inputs.settings(),
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-fold accuracy from five-fold cross-validation, refitting the entire pipeline for each fold."""
    inputs = Inputs(spark, data_dir)
    return experiments.cross_validate(inputs.labeled(), inputs.settings())


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search three feature counts and three regularization strengths, flagging the best holdout accuracy."""
    inputs = Inputs(spark, data_dir)
    trials = experiments.tune_classifier(inputs.labeled(), inputs.settings())
    return trials.withColumn("reg", F.col("reg").cast("decimal(3, 2)"))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression, naive Bayes, a linear SVM and a majority-class baseline."""
    inputs = Inputs(spark, data_dir)
    return experiments.compare_classifiers(inputs.labeled(), inputs.settings())


def compare_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stemming, bigrams and trigrams each affect vocabulary size and accuracy."""
    inputs = Inputs(spark, data_dir)
    return experiments.compare_term_sets(inputs.labeled(), inputs.settings())


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy after training on 10%, 20%, 40% and 60% of the corpus, to show whether more labels would help."""
    inputs = Inputs(spark, data_dir)
    return experiments.learning_curve(inputs.labeled(), inputs.settings())


def evaluate_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate classifier for each site and report its holdout accuracy."""
    inputs = Inputs(spark, data_dir)
    return experiments.evaluate_per_group(inputs.labeled(), "site", inputs.settings())


def retrain_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy on a fixed holdout set before and after adding the graded files to the training data."""
    inputs = Inputs(spark, data_dir)
    return experiments.retrain_with_truth(
        inputs.labeled(), inputs.unlabeled(), inputs.truth(), inputs.settings()
    )


def evaluate_matrix_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features from the stored matrix, train a classifier and report holdout accuracy."""
    inputs = Inputs(spark, data_dir)
    return vector_models.evaluate_matrix_classifier(
        inputs.cells(), inputs.read("matrix_labels")
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized logistic regression on the valid labeled vectors and return its coefficients."""
    return vector_models.fit_coefficients(
        Inputs(spark, data_dir).read("labeled_vectors"), training.train_logistic
    )


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on the valid labeled vectors and return its coefficients."""
    return vector_models.fit_coefficients(
        Inputs(spark, data_dir).read("labeled_vectors"), training.train_linear_svm
    )


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on the valid labeled vectors and return its log probabilities."""
    return vector_models.fit_naive_bayes(
        Inputs(spark, data_dir).read("labeled_vectors")
    )


def semi_supervised_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabeled files with naive Bayes, refitted on their soft labels for five EM iterations."""
    inputs = Inputs(spark, data_dir)
    return naive_bayes.self_train(inputs.corpus(), inputs.unlabeled_terms())
