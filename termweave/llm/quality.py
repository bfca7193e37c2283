"""Quality filters whose thresholds come with a statistical guarantee on the false rejection rate.

Labelled documents are split in two. The *training* split selects rules and their cutoffs. The *holdout* split then
tests, for each stratum, these cutoffs scaled by a decreasing slack factor, from lenient to strict, and stops at the
first that fails an exact binomial test. Fixed-sequence testing needs no multiple-testing correction, and a Bonferroni
correction covers the strata ("Learn then Test", Angelopoulos et al. 2021). The guarantee assumes that the labelled
documents are independent samples from their stratum.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.batches import Columns, apply_batch_udf, apply_row_udf
from termweave.llm.words import WHITE_SPACE, WordBatch
from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import Measured, checkpoint, materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_NGRAM_SIZE = 3

# The byte values counted by each column. In UTF-8, every code point has exactly one byte outside 0x80 to 0xBF.
BYTE_CLASSES = {
    "word_chars": bytes(
        code
        for code in range(256)
        if code not in WHITE_SPACE and not 0x80 <= code < 0xC0
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
COUNT_COLUMNS = ("n_words", *BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")

# Each rule is a ratio from 0 to 1, where higher is worse.
RULE_EXPRESSIONS = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "punctuation": "try_divide(n_punctuation, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "least(try_divide(word_chars, 40 * n_words), 1)",
}
N_BINS = 500
SLACK_GRID = tuple(1.1**step for step in range(25))
# A candidate cutoff must reject this many bad documents per good document it rejects, plus at least MIN_GAIN more.
FALSE_REJECTION_COST = 4
MIN_GAIN = 2


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add or replace the :data:`COUNT_COLUMNS` for each ``text``. All counts are 0 for a null or blank text.

    Words are separated by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return docs.withColumns(
        apply_batch_udf(_compute_text_counts, schema, F.col("text").cast("string"))
    )


def fails_base_rules() -> Column:
    """Return a predicate on the count columns that flags too short or too repetitive documents, regardless of labels."""
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )


@dataclass(frozen=True)
class Thresholds:
    """The cutoff of each selected rule, and the calibrated ``slack`` factor that scales the cutoffs per stratum.

    ``slacks`` has a row for every large stratum; all others share ``pooled_slack``. An infinite slack means that
    there were too few labels to certify any threshold, so only the base rules apply.
    """

    stratum: str
    cutoffs: Mapping[str, float]
    slacks: Measured
    pooled_slack: float

    def judge(self, metrics_df: DataFrame) -> DataFrame:
        """Add or replace ``base_failed``, ``severity`` (the largest value-to-cutoff ratio), ``slack`` and ``kept``.

        Every row is evaluated, including duplicates and rows without an id. Null or unseen strata use the pooled slack.
        """
        keyed_df = metrics_df.select(
            F.col(self.stratum).cast("string").alias("stratum"),
            F.struct("*").alias("row"),
        )
        slack = F.coalesce("slack", F.lit(self.pooled_slack))
        joined_df = skew_aware_join(
            keyed_df, self.slacks.select("stratum", "slack"), ["stratum"], "left"
        )
        result_df = joined_df.select(
            F.col("row").withField("slack", slack).alias("row")
        ).select("row.*")
        result_df = result_df.withColumns(
            {"base_failed": fails_base_rules(), "severity": _severity(self.cutoffs)}
        )
        return result_df.withColumn(
            "kept", F.expr("NOT base_failed AND severity <= slack")
        )


def calibrate(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    min_stratum: int = 100,
) -> Thresholds:
    """Calibrate thresholds from ``labels`` (``doc_id``, ``quality`` 1 for good and 0 for bad).

    At the given ``confidence``, all strata simultaneously reject at most ``max_false_rejection`` of the good documents
    that pass the base rules. Strata with fewer than ``min_stratum`` good holdout documents are pooled, and the
    guarantee applies to the pool as a whole. Labels other than 0 and 1 are ignored. Duplicate ids count once, and as
    good if any of their labels is 1.
    """
    valid_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    passing_df = metrics_df.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"), *COUNT_COLUMNS
    ).filter(~fails_base_rules())
    deduped_df = (
        passing_df.groupBy("doc_id")
        .agg(F.max(F.struct("stratum", *COUNT_COLUMNS)).alias("row"))
        .select("doc_id", "row.*")
    )
    labelled_df = checkpoint(deduped_df.join(valid_labels_df, "doc_id"))
    is_train = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(3)) == 0
    cutoffs = _select_cutoffs(labelled_df.filter(is_train))

    good_holdout_df = labelled_df.filter(~is_train & F.col("is_good")).select(
        "stratum", _severity(cutoffs).alias("severity")
    )
    false_rejections = F.array(
        *(F.count_if(F.col("severity") > slack) for slack in SLACK_GRID)
    )
    strata_df = good_holdout_df.groupBy("stratum").agg(
        F.count("*").alias("n_good"), false_rejections.alias("n_lost")
    )
    pooled_df = strata_df.groupBy(
        F.when(F.col("n_good") >= min_stratum, F.col("stratum")).alias("stratum")
    ).agg(
        F.sum("n_good").alias("n_good"),
        F.array(
            *(F.sum(F.col("n_lost")[step]) for step in range(len(SLACK_GRID)))
        ).alias("n_lost"),
    )
    stratum_counts = materialize(pooled_df)
    slack_fn = partial(
        _calibrate_slack,
        risk=max_false_rejection,
        level=(1 - confidence) / max(stratum_counts.n_rows, 1),
    )
    slack = apply_row_udf(slack_fn, "slack double", "n_good", "n_lost")["slack"]
    slacks = materialize(
        stratum_counts.rows.select("stratum", "n_good", slack.alias("slack")),
        pooled=F.max(F.when(F.isnull("stratum"), F.col("slack"))),
    )
    return Thresholds(stratum, cutoffs, slacks, slacks.totals["pooled"] or np.inf)


def binomial_cdf(k: np.ndarray, n: int, p: float) -> np.ndarray:
    """Return the exact probability of at most ``k`` successes in ``n`` trials."""
    i = np.arange(k.max())
    log_pmf_ratios = np.log((n - i) / (i + 1)) + np.log(p / (1 - p))
    return np.exp(
        np.logaddexp.accumulate(
            n * np.log1p(-p) + np.concatenate([[0], np.cumsum(log_pmf_ratios)])
        )[k]
    )


def _calibrate_slack(
    n_good: int, n_lost: list[int], risk: float, level: float
) -> Columns:
    """Return the smallest slack such that it and all larger ones rule out a false rejection rate above ``risk``."""
    is_significant = binomial_cdf(np.array(n_lost), n_good, risk) <= level
    n_certified = np.logical_and.accumulate(is_significant[::-1]).sum()
    return {"slack": SLACK_GRID[-n_certified] if n_certified else np.inf}


def _select_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """Greedily select rules and cutoffs, each time taking the highest gain on the documents not yet rejected."""
    cutoffs: dict[str, float] = {}
    while candidates := [name for name in RULE_EXPRESSIONS if name not in cutoffs]:
        gains = _compute_rule_gains(
            labelled_df.filter(_severity(cutoffs) <= 1), candidates
        )
        if gains.max() < MIN_GAIN:
            break
        # Break ties with the middle of the widest range of optimal cutoffs, to maximise the margin on both sides.
        is_best = gains == gains.max()
        rule_idx = is_best.sum(axis=1).argmax()
        best_bins = np.flatnonzero(is_best[rule_idx]) + 1
        cutoffs[candidates[rule_idx]] = float(best_bins[len(best_bins) // 2] / N_BINS)
    return cutoffs


def _compute_rule_gains(labelled_df: DataFrame, rules: list[str]) -> np.ndarray:
    """Return the net gain of each rule at each cutoff, starting at bin 1. Collects one histogram per rule."""
    bins = F.array(
        *(
            F.ceil(F.least(F.expr(RULE_EXPRESSIONS[name]), F.lit(1)) * N_BINS)
            for name in rules
        )
    )
    rejection_gain = F.when(F.col("is_good"), -FALSE_REJECTION_COST).otherwise(1)
    histogram_df = (
        labelled_df.select(F.posexplode(bins), "is_good")
        .groupBy("pos", "col")
        .agg(F.sum(rejection_gain))
    )
    bin_gains = np.zeros((len(rules), N_BINS + 1), np.int64)
    for rule_idx, bin_idx, total in histogram_df.collect():
        bin_gains[rule_idx, bin_idx] = total
    return (bin_gains.sum(axis=1, keepdims=True) - bin_gains.cumsum(axis=1))[:, 1:]


def _severity(cutoffs: Mapping[str, float]) -> Column:
    return F.array_max(
        F.array(
            F.lit(0.0),
            *(
                F.expr(RULE_EXPRESSIONS[name]) / cutoff
                for name, cutoff in cutoffs.items()
            ),
        )
    )


def _compute_text_counts(texts: pa.Array) -> Columns:
    words = WordBatch(texts)
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    ngram_keys = (
        words.window_hashes(REPEAT_NGRAM_SIZE) + words.text_of.astype(np.uint64)
    )[starts]
    _, inverse, ngram_counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[ngram_counts[inverse] > 1]
    lines_per_text = [
        list(filter(bytes.strip, words.data[a:b].split(b"\n")))
        for a, b in pairwise(words.bounds.tolist())
    ]
    return {
        "n_words": words.counts,
        **{
            name: words.count_bytes(byte_class)
            for name, byte_class in BYTE_CLASSES.items()
        },
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.count_words(
            words.covered(repeat_starts, repeat_starts + REPEAT_NGRAM_SIZE)
        ),
    }
