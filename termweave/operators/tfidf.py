"""TF-IDF for vocabularies of any size. The vocabulary is a DataFrame and is never collected, hashed or truncated."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.statistics import smoothed_idf
from termweave.operators.analysis import term_counts
from termweave.operators.joins import (
    get_hot_keys,
    skew_aware_join,
    checkpoint_if_reused,
    with_join_hint,
)
from termweave.operators.labels import class_counts, group_class_sizes, with_class_sizes
from termweave.operators.measured import Measured, materialize

# Sentinel term added to every document to track the document count. Real terms are never empty.
DOC_COUNT_SENTINEL = ""


@dataclass(frozen=True)
class Corpus:
    """Analysed, labelled documents that are checkpointed for reuse.

    Attributes:
        docs: ``doc_id``, ``label``, ``terms``, ``is_train`` and the training set's class sizes ``n_pos`` and
            ``n_neg``. Documents outside the training set get weights but never affect fitting.
        by: grouping columns. Each group has its own vocabulary and model.
        class_sizes: ``n_pos`` and ``n_neg`` as integers, for ungrouped corpora only.
    """

    docs: DataFrame
    by: tuple[str, ...] = ()
    class_sizes: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, docs: DataFrame, is_train: Column | None = None) -> "Corpus":
        """Checkpoint documents with ``terms`` as a single corpus. By default, all of them are in the training set."""
        docs_with_split = docs.withColumn(
            "is_train", F.lit(True) if is_train is None else is_train
        )
        materialized = materialize(docs_with_split, **class_counts("is_train"))
        return cls(
            with_class_sizes(materialized.rows, materialized.totals),
            class_sizes=materialized.totals,
        )

    @classmethod
    def grouped(cls, docs: DataFrame, by: Sequence[str], is_train: Column) -> "Corpus":
        """Build one corpus per group in a single DataFrame, from already checkpointed documents with ``terms``."""
        docs_with_split = docs.withColumn("is_train", is_train)
        return cls(
            skew_aware_join(
                docs_with_split, group_class_sizes(docs_with_split, by, "is_train"), by
            ),
            tuple(by),
        )

    @property
    def n_docs(self) -> int:
        """The number of training documents, for ungrouped corpora only."""
        return self.class_sizes["n_pos"] + self.class_sizes["n_neg"]

    @cached_property
    def shared_terms(self) -> Measured:
        """``(term, df)`` for training terms that occur in more than one document, a small fraction of all terms."""
        grouped_terms = term_counts(self.docs).groupBy(*self.by, "term")
        doc_freqs = grouped_terms.agg(
            F.count_if("is_train").alias("df"), F.count("*").alias("n_holders")
        )
        return materialize(
            doc_freqs.filter("df > 0 AND n_holders > 1").drop("n_holders"),
            df=F.sum("df"),
        )

    @property
    def hot_terms(self) -> DataFrame:
        """Terms frequent enough to cause skew when used as a shuffle key."""
        return get_hot_keys(self.shared_terms, "df")

    @cached_property
    def norms(self) -> Measured:
        """The L2 ``norm`` of each document's TF-IDF vector. The aggregation shuffles one row per document."""
        per_document = self.raw_weights(self.docs).groupBy(*self.by, "doc_id")
        return materialize(
            per_document.agg(F.expr("sqrt(sum(weight * weight)) AS norm"))
        )

    @property
    def normed_docs(self) -> DataFrame:
        return self.docs.join(with_join_hint(self.norms), [*self.by, "doc_id"], "left")

    def raw_weights(self, docs: DataFrame) -> DataFrame:
        """Explode this corpus's documents into terms with ``tf * idf`` as ``weight``, null if out of vocabulary.

        A term unique to one document needs no lookup: its ``df`` is 1 in a training document and 0 otherwise.
        """
        joined = skew_aware_join(
            term_counts(docs),
            self.shared_terms,
            [*self.by, "term"],
            "left",
            self.hot_terms,
        )
        return joined.withColumn(
            "weight",
            F.col("tf") * corpus_idf(F.expr("coalesce(df, if(is_train, 1, NULL))")),
        )


def corpus_idf(doc_freq: Column) -> Column:
    """Return the inverse document frequency. Requires the corpus's ``n_pos`` and ``n_neg`` columns."""
    return smoothed_idf(F.col("n_pos") + F.col("n_neg"), doc_freq)


def fit_vocabulary(corpus: Corpus) -> DataFrame:
    """Compute ``(term, df, idf)`` for every term in the training set. Empty documents count towards ``idf``."""
    grouped_terms = term_counts(corpus.docs.filter("is_train")).groupBy(
        *corpus.by, "n_pos", "n_neg", "term"
    )
    return grouped_terms.agg(F.count("*").alias("df")).select(
        *corpus.by, "term", "df", corpus_idf(F.col("df")).alias("idf")
    )


def term_presence(docs: DataFrame) -> DataFrame:
    """Return one row per document and ``term``, plus one per document for :data:`DOC_COUNT_SENTINEL`.

    Counting these rows yields both document frequencies and the document count, so they stay consistent in storage.
    """
    terms = F.array_append(F.map_keys("terms"), DOC_COUNT_SENTINEL)
    return docs.withColumn("term", F.explode(terms)).drop("terms")


def with_running_idf(frequencies: DataFrame, doc_freq: Column) -> DataFrame:
    """Add ``idf`` to stored :func:`term_presence` counts. It is not stored, as a new document changes every value."""
    is_sentinel = F.col("term") == DOC_COUNT_SENTINEL
    n_docs = frequencies.filter(is_sentinel).select(F.sum(doc_freq)).scalar()
    return frequencies.filter(~is_sentinel).withColumn(
        "idf", smoothed_idf(n_docs, doc_freq)
    )


def tfidf_transform(docs: DataFrame, vocabulary: Measured) -> DataFrame:
    """Return ``(doc_id, term, weight)``, L2-normalised per document, plus the vocabulary's other columns.

    Out-of-vocabulary terms are dropped before normalising.
    """
    counts = term_counts(checkpoint_if_reused(docs, vocabulary))
    raw_weights = (
        skew_aware_join(counts, vocabulary, ["term"])
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .drop("tf", "idf")
    )
    weight = F.col("weight")
    with_norm = raw_weights.withColumn(
        "norm", F.sqrt(F.sum(weight * weight).over(Window.partitionBy("doc_id")))
    )
    return (
        with_norm.filter("norm > 0")
        .withColumn("weight", weight / F.col("norm"))
        .drop("norm")
    )


def tfidf_fit_transform(corpus: Corpus) -> DataFrame:
    """Return the corpus's TF-IDF matrix: one row per document and term, with ``weight`` L2-normalised per document."""
    weights = corpus.raw_weights(corpus.normed_docs).filter(
        "is_train OR df IS NOT NULL"
    )
    return weights.withColumn("weight", F.col("weight") / F.col("norm"))


def compute_matrix_stats(corpus: Corpus) -> DataFrame:
    """Return one row with the document-term matrix's shape, non-zero count and dense size in whole GiB."""
    stats = fit_vocabulary(corpus).agg(
        F.lit(corpus.n_docs).cast("long").alias("n_docs"),
        F.count("*").alias("n_features"),
        F.coalesce(F.sum("df"), F.lit(0)).alias("n_nonzero"),
    )
    return stats.withColumn("dense_gib", dense_gib("n_docs", "n_features"))


def dense_gib(n_rows: str, n_columns: str) -> Column:
    """Return the size of a dense double matrix in whole GiB. Uses decimals, as the cell count may overflow 64 bits."""
    return F.expr(
        f"(cast({n_rows} AS decimal(19)) * cast({n_columns} AS decimal(19))) div {2**30 // 8}"
    )
