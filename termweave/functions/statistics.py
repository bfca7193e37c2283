"""Column expressions for term weighting, association scores, probabilities and dataset splits."""

from functools import reduce
from itertools import product
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DECIMALS = 9


def ranking_key(score: Column | str) -> Column:
    """Round a score so that floating-point summation order does not affect tie-breaking."""
    return F.round(score, RANKING_DECIMALS)


def smoothed_idf(n_docs: Column | int, doc_freq: Column) -> Column:
    """Compute ``ln((1 + n) / (1 + df)) + 1``. Spark ML's ``IDF`` omits the last 1, zeroing terms in every document."""
    return F.log((1 + n_docs) / (1 + doc_freq)) + 1


def pmi(n12: Column, n1: Column, n2: Column, n: Column | int) -> Column:
    """Compute pointwise mutual information in bits, following Church and Hanks (1990)."""
    return F.log2(n12.cast("double") * n / (n1.cast("double") * n2))


def class_chi2(
    weight_pos: Column, weight_neg: Column, n_pos: Column, n_neg: Column
) -> Column:
    """Compute chi-squared of a feature's total weight per class against the class priors; null if a class is empty.

    Both classes deviate from their expected value by the same amount, so the two cells simplify to one fraction.
    This differs from Spark ML's ``ChiSqSelector``, which treats each distinct weight as a category.
    """
    imbalance = weight_pos * n_neg - weight_neg * n_pos
    return F.try_divide(
        imbalance * imbalance, (weight_pos + weight_neg) * n_pos * n_neg
    )


def triple_chi2(counts: Column) -> Column:
    """Compute chi-squared for a trigram's 2x2x2 contingency table from a struct of its marginal counts."""
    n = counts["n"]

    def observed_count(present: str, absent: str) -> Column:
        if not absent:
            return counts["n" + "".join(sorted(present))]
        return observed_count(present, absent[1:]) - observed_count(
            present + absent[0], absent[1:]
        )

    def cell_chi2(matches: tuple[bool, ...]) -> Column:
        present = "".join(position for position, match in zip("123", matches) if match)
        absent = "".join(position for position in "123" if position not in present)
        marginal_probs = [
            counts[f"n{p}"] / n if p in present else (n - counts[f"n{p}"]) / n
            for p in "123"
        ]
        expected = reduce(mul, marginal_probs, n)
        return F.coalesce(
            F.try_divide(
                F.pow(observed_count(present, absent) - expected, 2), expected
            ),
            F.lit(0.0),
        )

    return reduce(add, map(cell_chi2, product((True, False), repeat=3)))


def sigmoid(margin: Column) -> Column:
    """Convert a logistic model's margin to the probability of class 1."""
    return 1 / (1 + F.exp(-margin))


def predicted_class(margin: Column) -> Column:
    """Return class 1 if the margin is positive, otherwise class 0."""
    return (margin > 0).cast("int")


def log_loss(margin: Column, label: Column) -> Column:
    """Compute ``ln(1 + exp(-y * margin))`` with y = +1 or -1, in a numerically stable form that avoids overflow."""
    exponent = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(exponent, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def hash_uniform(key: Column | str, seed: int = 0) -> Column:
    """Hash the seed and key to a uniform value in [0, 1) that is deterministic across clusters and retries."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32
