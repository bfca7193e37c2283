"""Convert analysed documents to sparse feature vectors over the most discriminative terms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.analysis import term_counts_with_empty
from termweave.operators.joins import skew_aware_join, with_join_hint
from termweave.operators.matrix import coo_to_vectors
from termweave.operators.measured import Measured, materialize
from termweave.operators.selection import N_FEATURES, chi2_scores, select_top_features
from termweave.operators.tfidf import Corpus


@dataclass(frozen=True)
class Features:
    """The vocabulary and feature selection fitted on a corpus's training split.

    Attributes:
        docs: ``doc_id``, ``label``, ``is_train`` and ``terms`` for the documents of both splits.
        norms: the ``norm`` of each document's weights over the full vocabulary.
        hot_terms: the terms frequent enough to cause skew if used as a shuffle key.
        vocabulary: every training term with its ``idf`` and ``chi2``.
        selected: the top-scoring terms, indexed by the ``feature`` column.
        by: grouping columns for all of the above; each group is fitted independently.
    """

    docs: DataFrame
    norms: Measured
    hot_terms: DataFrame
    vocabulary: Measured
    selected: Measured
    by: tuple[str, ...]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        norms: Measured,
        hot_terms: DataFrame,
        scores: DataFrame,
        k: int,
        by: tuple[str, ...],
    ) -> "Features":
        """Materialize the scored terms and select the top ``k``."""
        vocabulary = materialize(
            scores.select(*by, "term", "idf", "chi2", "merit"), chi2=F.sum("chi2")
        )
        selected = materialize(
            select_top_features(vocabulary, k, by=by), chi2=F.sum("chi2")
        )
        return cls(docs, norms, hot_terms, vocabulary, selected, by)

    @property
    def figures(self) -> dict[str, int | float]:
        """Term counts and chi-squared totals for the full vocabulary and for the selected features."""
        return {
            "n_features": self.vocabulary.n_rows,
            "n_selected": self.selected.n_rows,
            "chi2_total": self.vocabulary.totals["chi2"] or 0.0,
            "chi2_selected": self.selected.totals["chi2"] or 0.0,
        }

    def examples(self) -> DataFrame:
        """Return every document with the ``indices`` and ``weights`` of its selected terms, which may be empty.

        Weights are normalised over the full vocabulary and are not renormalised after selection.
        """
        # Treat null as a hot key, since all documents without terms share the null term.
        hot_keys = self.hot_terms.withColumn(
            "term", F.expr("explode(array(term, NULL))")
        )
        entries = skew_aware_join(
            term_counts_with_empty(self.docs),
            self.selected,
            [*self.by, "term"],
            "left",
            hot_keys,
        )
        weighted = entries.filter("feature IS NOT NULL OR is_first").withColumn(
            "weight", F.expr("tf * idf")
        )
        vectors = coo_to_vectors(
            weighted, [*self.by, "doc_id", "label", "is_train"], "feature"
        )
        with_norms = vectors.join(
            with_join_hint(self.norms), [*self.by, "doc_id"], "left"
        )
        return with_norms.withColumn(
            "weights", F.expr("transform(weights, weight -> weight / norm)")
        ).drop("norm")


def fit_features(corpus: Corpus, k: int = N_FEATURES) -> Features:
    """Weight and score the corpus's terms, then select the top ``k``."""
    scores = chi2_scores(corpus)
    return Features.of(
        corpus.docs, corpus.norms, corpus.hot_terms, scores, k, corpus.by
    )
