"""Vocabulary reports: size, most frequent stems and out-of-vocabulary coverage."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.analyzer import Analyzer, porter_stem
from termweave.operators.analysis import term_counts, term_counts_with_empty, with_terms
from termweave.operators.joins import skew_aware_join, checkpoint_if_reused
from termweave.operators.measured import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14


def compute_vocabulary_coverage(
    train_docs: DataFrame, docs: DataFrame, group_col: str
) -> DataFrame:
    """Per group of ``docs``, count out-of-vocabulary terms and documents with no term in the training vocabulary."""
    vocabulary = materialize(
        term_counts(train_docs)
        .select("term")
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    doc_terms = skew_aware_join(
        term_counts_with_empty(checkpoint_if_reused(docs, vocabulary)),
        vocabulary,
        ["term"],
        "left",
    )
    flagged = doc_terms.withColumns(
        {"seen": F.col("seen").isNotNull(), "is_pair": F.col("term").contains(" ")}
    )
    count_exprs = {
        "n_docs": "int(is_first)",
        "n_stems": "if(NOT is_pair, tf, 0)",
        "n_unseen_stems": "if(NOT is_pair AND NOT seen, tf, 0)",
        "n_pairs": "if(is_pair, tf, 0)",
        "n_unseen_pairs": "if(is_pair AND NOT seen, tf, 0)",
    }
    # Group seen terms by document and unseen terms by term to get both distinct counts in a single pass.
    subtotals = flagged.groupBy(
        group_col,
        F.expr("if(seen, doc_id, NULL) AS covered_doc"),
        F.expr("if(seen, NULL, term) AS new_term"),
    ).agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()))
    totals = subtotals.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.count("covered_doc").alias("n_covered"),
        F.count("new_term").alias("n_new_terms"),
    )
    return totals.selectExpr(
        group_col,
        "n_docs",
        "n_docs - n_covered AS n_blind",
        "n_stems",
        "n_unseen_stems",
        "n_pairs",
        "n_unseen_pairs",
        "n_new_terms",
        "try_divide(n_unseen_stems + n_unseen_pairs, n_stems + n_pairs) AS unseen_share",
    )


def summarize_stem_families(docs: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return ``(stem, n_words, occurrences, commonest_word)`` for the ``text`` column; ties break alphabetically."""
    counts = term_counts(
        with_terms(docs, replace(analyzer, stem=False, n_pairs=0, n_triples=0))
    )
    word_counts = (
        counts.groupBy("term")
        .agg(F.sum("tf").alias("uses"))
        .withColumn("stem", porter_stem("term"))
    )
    return word_counts.groupBy("stem").agg(
        F.expr("count(*) AS n_words"),
        F.expr("sum(uses) AS occurrences"),
        F.expr("min_by(term, (-uses, term)) AS commonest_word"),
    )


def approx_vocabulary_size(docs: DataFrame, group_col: str) -> DataFrame:
    """Estimate the number of distinct terms per group and overall (scope ``all``).

    Returns ``(scope, <group_col>, n_docs, n_terms)``. Only fixed-size HyperLogLog sketches are shuffled.
    """
    sketches = (
        term_counts_with_empty(docs)
        .groupBy(group_col)
        .agg(
            F.count_if("is_first").alias("n_docs"),
            F.hll_sketch_agg("term", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    per_group = sketches.select(
        F.lit(group_col).alias("scope"), group_col, "n_docs", "sketch"
    )
    overall = sketches.agg(
        F.lit("all"),
        F.lit(""),
        F.coalesce(F.sum("n_docs"), F.lit(0)),
        F.hll_union_agg("sketch"),
    )
    return (
        per_group.union(overall)
        .withColumn("n_terms", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def approx_frequent_stems(docs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(label, stem, n_estimate, n_total)`` for the ``stems`` column, using a frequent-items sketch per class.

    The sketch's error is at most ``3.5 / n_counters`` of all occurrences, which is under a quarter of
    ``min_share``. Every stem with at least that share is therefore reported, and none with less than half of it.
    """
    n_reported = round(2 / min_share)
    n_counters = round(16 / min_share)
    stems = docs.select("label", F.explode_outer("stems").alias("stem")).filter(
        "stem IS NOT NULL"
    )
    top_k_by_label = stems.groupBy("label").agg(
        F.expr(f"approx_top_k(stem, {n_reported}, {n_counters}) AS leaders"),
        F.count("*").alias("n_total"),
    )
    top_stems = top_k_by_label.select(
        "label", F.inline("leaders").alias("stem", "n_estimate"), "n_total"
    )
    return top_stems.filter(F.col("n_estimate") >= 0.75 * min_share * F.col("n_total"))
