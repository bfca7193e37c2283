"""Vocabulary, TF-IDF and feature selection queries over the labelled corpus."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.dates import utc_day
from termweave.operators import selection, tfidf, vocabulary_reports
from termweave.operators.analysis import with_stems, with_terms
from termweave.operators.drift import term_drift
from termweave.operators.ranking import with_global_index
from termweave.plans import classifier, keywords, vector_models
from termweave.queries.inputs import Inputs
from termweave.sources.paths import new_scratch_path

SELECTION_SIZES = (100, 1000, 10_000, 100_000, 1_000_000)


def profile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sparse and dense size of the labelled corpus's document-term matrix."""
    inputs = Inputs(spark, data_dir)
    return classifier.profile_corpus(inputs.labeled(), inputs.analyzer())


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term of the labelled corpus with its alphabetical index, document frequency and IDF."""
    vocabulary = tfidf.fit_vocabulary(Inputs(spark, data_dir).corpus())
    return with_global_index(vocabulary, ["term"], "term_id").select(
        "term", "term_id", "df", "idf"
    )


def tfidf_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled corpus as a sparse matrix of normalised TF-IDF weights."""
    return tfidf.tfidf_fit_transform(Inputs(spark, data_dir).corpus()).select(
        "doc_id", "term", "weight"
    )


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the unlabelled files using the fitted vocabulary of the latest saved model."""
    inputs = Inputs(spark, data_dir)
    return tfidf.tfidf_transform(inputs.unlabeled_terms(), inputs.model().terms).select(
        "doc_id", "term", "weight"
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary statistics for the unlabelled files per site."""
    inputs = Inputs(spark, data_dir)
    train_docs = with_terms(inputs.labeled(), inputs.analyzer())
    return vocabulary_reports.compute_vocabulary_coverage(
        train_docs, inputs.unlabeled_terms("site"), "site"
    )


def stem_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC month, report stem drift of new files from the site's training text, and the top drifting stem."""
    inputs = Inputs(spark, data_dir)
    unigram_analyzer = replace(inputs.analyzer(), n_pairs=0)
    month = F.trunc(utc_day("modified_at"), "month").alias("month")
    new_docs = inputs.read_texts("test_files").select("site", month, "text")
    drift = term_drift(
        with_terms(inputs.labeled(), unigram_analyzer),
        with_terms(new_docs, unigram_analyzer),
        "site",
        "month",
    )
    return drift.withColumnRenamed("top_term", "top_stem")


def nearest_labeled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar labelled files for each unlabelled file, to help review its predicted class."""
    inputs = Inputs(spark, data_dir)
    return classifier.find_nearest_labeled_documents(
        inputs.labeled(), inputs.unlabeled(), inputs.analyzer()
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per site and overall, without building the vocabulary."""
    inputs = Inputs(spark, data_dir)
    return vocabulary_reports.approx_vocabulary_size(
        with_terms(inputs.labeled(), inputs.analyzer()), "site"
    )


def approx_frequent_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stems that make up about 0.1% or more of a class's text, without counting every stem."""
    inputs = Inputs(spark, data_dir)
    return vocabulary_reports.approx_frequent_stems(
        with_stems(inputs.labeled(), inputs.analyzer())
    )


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's total weight per class and its chi-squared score."""
    return _compute_chi2_scores(spark, data_dir).select(
        "term", "weight_pos", "weight_neg", "chi2"
    )


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top 100,000 terms by chi-squared score and assign their feature indices."""
    scores = _compute_chi2_scores(spark, data_dir).select("term", "chi2", "merit")
    return selection.select_top_features(scores).select("term", "feature", "chi2")


def selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the total chi-squared score is retained by selecting 100 to 1,000,000 terms."""
    return selection.selection_report(
        _compute_chi2_scores(spark, data_dir), SELECTION_SIZES
    )


def approx_select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select roughly the top 10% of terms, using a chi-squared threshold to avoid a sort."""
    return selection.select_by_cutoff(_compute_chi2_scores(spark, data_dir))


def build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled corpus as sparse training vectors over the selected features, and read them back."""
    inputs = Inputs(spark, data_dir)
    return vector_models.store_examples(
        inputs.labeled(), new_scratch_path(spark, "examples"), inputs.settings()
    )


def site_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative terms for each site and class."""
    inputs = Inputs(spark, data_dir)
    return keywords.extract_keywords_by_group(
        inputs.labeled(), "site", inputs.analyzer()
    )


def top_separating_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative unstemmed words in ``documents``, with ``labels.quality`` as the class."""
    inputs = Inputs(spark, data_dir)
    labels = inputs.read("labels").withColumnRenamed("quality", "label")
    return keywords.top_separating_words(
        inputs.read_texts("documents"), labels, inputs.analyzer()
    )


def _compute_chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.chi2_scores(Inputs(spark, data_dir).corpus())
