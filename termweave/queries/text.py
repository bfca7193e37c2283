"""Queries that extract sentences, tokens, stems, collocations and terms from raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions import text
from termweave.operators import analysis, collocations, vocabulary_reports
from termweave.queries.inputs import Inputs


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove HTML tags, digits and punctuation from each training document, keeping sentence terminators."""
    return (
        Inputs(spark, data_dir)
        .texts()
        .select("doc_id", text.clean_text("text").alias("cleaned"))
    )


def strip_page_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from each web page and count the tags removed."""
    html = text.null_to_empty("html")
    stripped = text.strip_html_tags(html).alias("text")
    n_tags = text.count_html_tags(html).cast("long").alias("n_tags")
    return (
        Inputs(spark, data_dir).read_texts("pages").select("page_id", stripped, n_tags)
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cleaned training document into ordered sentences."""
    return analysis.split_sentences(Inputs(spark, data_dir).texts())


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each training document into ordered lowercase tokens, excluding stop words."""
    inputs = Inputs(spark, data_dir)
    return analysis.tokenize(inputs.texts(), inputs.analyzer().stop_words)


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each training document to a space-separated sequence of stems."""
    inputs = Inputs(spark, data_dir)
    stemmed = analysis.with_stems(inputs.texts(), inputs.analyzer())
    return stemmed.selectExpr(
        "doc_id", "array_join(stems, ' ') AS stems", "bigint(size(stems)) AS n_stems"
    )


def stem_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stem's distinct word count and most frequent word, to help interpret keywords and explanations."""
    inputs = Inputs(spark, data_dir)
    return vocabulary_reports.summarize_stem_families(inputs.texts(), inputs.analyzer())


def bigram_pmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document counts and pointwise mutual information (PMI) for stem bigrams."""
    inputs = Inputs(spark, data_dir)
    return collocations.document_pairs(inputs.texts(), inputs.analyzer()).drop("rank")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top 20 stem bigrams by PMI."""
    inputs = Inputs(spark, data_dir)
    return collocations.document_pairs(inputs.texts(), inputs.analyzer(), n=20).drop(
        "n12"
    )


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top 20 stem bigrams by PMI, among those it contains at least three times."""
    inputs = Inputs(spark, data_dir)
    return collocations.document_pairs(
        inputs.texts(), inputs.analyzer(), n=20, min_count=3
    )


def trigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top 200 stem trigrams by chi-squared, among those it contains at least three times."""
    inputs = Inputs(spark, data_dir)
    return collocations.document_triples(inputs.texts(), inputs.analyzer())


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's term frequencies: all of its stems, plus its top 20 bigrams counted once each."""
    inputs = Inputs(spark, data_dir)
    counts = analysis.term_counts(
        analysis.with_terms(inputs.texts(), inputs.analyzer())
    )
    return counts.withColumn("tf", F.col("tf").cast("long"))


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of each stem bigram and trigram."""
    inputs = Inputs(spark, data_dir)
    return collocations.ngram_counts(inputs.texts(), inputs.analyzer())


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus-wide collocations: stem bigrams that occur at least three times, with their PMI."""
    inputs = Inputs(spark, data_dir)
    return collocations.corpus_collocations(inputs.texts(), inputs.analyzer())
