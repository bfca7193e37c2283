"""Chi-squared feature scoring and selection for binary classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.statistics import class_chi2, ranking_key
from termweave.operators.analysis import term_counts
from termweave.operators.joins import skew_aware_join
from termweave.operators.labels import require_both_classes
from termweave.operators.measured import Measured, materialize
from termweave.operators.ranking import with_global_index, top_k
from termweave.operators.tfidf import Corpus, corpus_idf

N_FEATURES = 100_000
# Up to this many scores, sorting directly is faster than prefiltering with a histogram.
SORTED_OUTRIGHT = 400_000


def feature_sort_order(feature: str = "term") -> list[Column]:
    """Return the sort order for scored features: ``merit`` descending, with the feature column as tie-breaker."""
    return [F.desc("merit"), F.col(feature)]


def sum_weights_by_class(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``(keys, label, weight, n_pos, n_neg)`` rows into ``df, weight_pos, weight_neg`` per feature."""
    return weights.groupBy(*keys, "n_pos", "n_neg").agg(
        F.expr("count(*) AS df"),
        F.expr("sum(weight * label) AS weight_pos"),
        F.expr("sum(weight * (1 - label)) AS weight_neg"),
    )


def with_chi2(class_sums: DataFrame) -> DataFrame:
    """Add ``chi2`` and ``merit``, the rounded score used to rank features."""
    chi2 = class_chi2(*map(F.col, ("weight_pos", "weight_neg", "n_pos", "n_neg")))
    return class_sums.withColumn("chi2", chi2).withColumn("merit", ranking_key("chi2"))


def chi2_scores(corpus: Corpus) -> DataFrame:
    """Return the training vocabulary with ``idf``, the sums from :func:`sum_weights_by_class` and ``chi2``.

    Raises an error if an ungrouped corpus is missing either class.
    """
    if not corpus.by:
        require_both_classes(corpus.class_sizes)
    unscaled = term_counts(corpus.normed_docs.filter("is_train")).withColumn(
        "weight", F.col("tf") / F.col("norm")
    )
    return score_unscaled_sums(sum_weights_by_class(unscaled, [*corpus.by, "term"]))


def score_unscaled_sums(class_sums: DataFrame) -> DataFrame:
    """Score per-class sums of ``tf / norm``. ``idf`` is constant per term, so applying it last avoids a join."""
    scaled_cols = {
        name: F.expr(f"{name} * idf") for name in ("weight_pos", "weight_neg")
    }
    return with_chi2(
        class_sums.withColumn("idf", corpus_idf(F.col("df"))).withColumns(scaled_cols)
    )


def select_top_features(
    scores: DataFrame | Measured,
    k: int = N_FEATURES,
    feature: str = "term",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows by ``chi2``, with a 0-based index in the column ``feature``."""
    materialized = scores if isinstance(scores, Measured) else materialize(scores)
    candidates = materialized.rows
    max_group_size = materialized.n_rows
    if max_group_size > SORTED_OUTRIGHT:
        candidates, max_group_size = _prefilter_top_k_candidates(candidates, k, by)
    top_features = top_k(candidates, k, feature_sort_order(feature), by, max_group_size)
    return top_features.withColumn("feature", F.expr("rank - 1")).drop("rank", "merit")


def selection_report(scores: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """For each selection size ``k``, report the selected term and pair counts and their share of total ``chi2``."""
    materialized = materialize(
        scores.select("term", "chi2", "merit"), chi2=F.sum("chi2")
    )

    def summarize_top_k(k: int) -> Column:
        is_selected = F.col("place") < k
        return F.struct(
            F.lit(k).alias("k"),
            F.lit(materialized.n_rows).cast("long").alias("n_total"),
            F.lit(materialized.totals["chi2"] or 0.0).alias("chi2_total"),
            F.count_if(is_selected).alias("n_selected"),
            F.coalesce(F.sum(F.when(is_selected, F.col("chi2"))), F.lit(0.0)).alias(
                "chi2_selected"
            ),
            F.count_if(is_selected & F.col("term").contains(" ")).alias("n_pairs"),
        )

    candidates = (
        _prefilter_top_k_candidates(materialized.rows, max(sizes), by=())[0]
        if materialized.n_rows > SORTED_OUTRIGHT
        else materialized.rows
    )
    ranked = with_global_index(candidates, feature_sort_order(), "place")
    report = ranked.agg(
        F.array(*map(summarize_top_k, sizes)).alias("selections")
    ).select(F.inline("selections"))
    return report.withColumn("share", F.try_divide("chi2_selected", "chi2_total"))


def select_by_cutoff(
    scores: DataFrame, fraction: float = 0.1, relative_error: float = 1e-4
) -> DataFrame:
    """Return ``(term, chi2, cutoff)`` for approximately the top ``fraction`` of terms.

    Uses a quantile sketch instead of a sort. Terms that tie at the cutoff are all kept.
    """
    quantile = F.percentile_approx("merit", 1 - fraction, round(1 / relative_error))
    materialized = materialize(scores.select("term", "chi2", "merit"), cutoff=quantile)
    cutoff = F.lit(materialized.totals["cutoff"]).cast("double")
    return materialized.rows.filter(F.col("merit") >= cutoff).select(
        "term", "chi2", cutoff.alias("cutoff")
    )


def _prefilter_top_k_candidates(
    scores: DataFrame, k: int, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows that could be in their group's top ``k``, and the maximum candidate count per group.

    A histogram with a few thousand log-scale bins gives a threshold below which a row is guaranteed to be outranked
    by at least ``k`` others.
    """
    score_bin = F.expr("floor(64 * log2(coalesce(merit, 0) + 1e-9))")
    histogram = scores.groupBy(*by, score_bin.alias("level")).count()
    cumulative = histogram.withColumn(
        "reached", F.sum("count").over(Window.partitionBy(*by).orderBy(F.desc("level")))
    )
    candidate_bins = cumulative.filter(f"reached - count < {k}").groupBy(*by)
    thresholds = materialize(
        candidate_bins.agg(
            F.min("level").alias("lowest"), F.max("reached").alias("n_contenders")
        ),
        lowest=F.min("lowest"),
        most=F.max("n_contenders"),
    )
    with_threshold = (
        skew_aware_join(scores, thresholds, by)
        if by
        else scores.withColumn("lowest", F.lit(thresholds.totals["lowest"]))
    )
    return (
        with_threshold.filter(score_bin >= F.col("lowest")).select(scores.columns),
        thresholds.totals["most"],
    )
