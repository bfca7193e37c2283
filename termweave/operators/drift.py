"""Measure drift in term distribution between a model's training data and new documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.statistics import ranking_key
from termweave.operators.analysis import term_counts, term_counts_with_empty
from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import checkpoint, materialize


def term_drift(
    train_docs: DataFrame, new_docs: DataFrame, group_col: str, period_col: str
) -> DataFrame:
    """Return ``n_docs``, ``divergence`` and its largest contributor ``top_term`` per group and period of ``new_docs``.

    Both inputs have a ``terms`` column. ``divergence`` is the Jensen-Shannon divergence, in bits, between the term
    distributions of that period and of the group's ``train_docs``. It is null if either side has no terms.
    """
    keys = [group_col, period_col]
    train_counts = checkpoint(
        term_counts(train_docs)
        .groupBy(group_col, "term")
        .agg(F.sum("tf").alias("n_before"))
    )
    by_term = term_counts_with_empty(new_docs).groupBy(*keys, "term")
    new_counts = checkpoint(
        by_term.agg(F.sum("tf").alias("n_now"), F.count_if("is_first").alias("n_docs"))
    )
    period_totals = new_counts.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_now").alias("total_now")
    )
    totals = materialize(
        period_totals.join(
            train_counts.groupBy(group_col).agg(
                F.sum("n_before").alias("total_before")
            ),
            group_col,
            "left",
        )
    )

    train_probs = skew_aware_join(train_counts, totals, [group_col]).withColumn(
        "p", F.expr("n_before / total_before")
    )
    new_probs = skew_aware_join(new_counts.drop("n_docs"), totals, keys).withColumn(
        "q", F.expr("n_now / total_now")
    )
    combined = train_probs.unionByName(new_probs, allowMissingColumns=True).fillna(
        0, ["p", "q"]
    )
    comparable = combined.dropna(subset=["term", "total_before", "total_now"])
    term_probs = comparable.groupBy(*keys, "term").agg(
        F.sum("p").alias("p"), F.sum("q").alias("q")
    )
    contributions = term_probs.withColumn(
        "part", (_js_divergence_term("p") + _js_divergence_term("q")) / 2
    )
    drift = contributions.groupBy(*keys).agg(
        F.sum("part").alias("divergence"),
        F.min_by("term", F.struct(-ranking_key("part"), "term")).alias("top_term"),
    )
    return totals.rows.select(*keys, "n_docs").join(drift, keys, "left")


def _js_divergence_term(prob_col: str) -> Column:
    return F.expr(f"if({prob_col} > 0, {prob_col} * log2(2 * {prob_col} / (p + q)), 0)")
