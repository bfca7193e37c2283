"""Two interpolated Kneser-Ney bigram models, one per class, with pooled counts for rare n-grams.

Independently estimated models would differ on every rare n-gram by chance, and that noise would overwhelm the few
discriminative ones. An n-gram therefore keeps per-class counts only if a likelihood-ratio test finds a significant
difference between the classes. All others split their pooled count by the class proportions of the next backoff
level: a bigram uses those of its second word, and a unigram uses the corpus prior.

Counts are aggregated in Spark. The model keeps a bounded number of unigrams and bigrams, significant ones first;
the rest back off, as in any pruned n-gram model. Words are identified by 32-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.batches import Columns, map_batches
from termweave.llm.words import NOT_ALPHANUMERIC, WordBatch, mix64
from termweave.operators.measured import materialize
from termweave.operators.ranking import with_global_index

DISCOUNT = 0.75
MIN_COUNT = 3
# Critical value of the G statistic, exceeded by chance for about 1 in 130,000 n-grams.
MIN_G_STATISTIC = 20.0
_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class ClassLanguageModels:
    """Sorted ``words`` and ``pairs`` keys with per-class parameters: one row per key, plus a last row for unknown keys.

    ``P(w | v) = discounted[v w] + backoff[v] * continuation[w]``, with all out-of-vocabulary words treated as one.
    """

    words: np.ndarray
    pairs: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    discounted: np.ndarray

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(second word | first word) for each bigram, under class 0 and class 1."""
        first_idx = _find_sorted_index(self.words, bigrams >> _HALF_BITS)
        second_idx = _find_sorted_index(self.words, bigrams.astype(np.uint32))
        return (
            self.discounted[_find_sorted_index(self.pairs, bigrams)]
            + self.backoff[first_idx] * self.continuation[second_idx]
        )

    def log_ratios(self, texts: pa.Array) -> Columns:
        """Return each text's ``n_words`` and ``log_ratio``, the sum of log P(w | class 1) - log P(w | class 0)."""
        words = split_words(texts)
        bigrams, inverse = np.unique(encode_bigrams(words), return_inverse=True)
        class_probs = self.probabilities(bigrams)
        word_log_ratios = np.log(class_probs[:, 1] / class_probs[:, 0])[inverse]
        return {
            "n_words": words.counts,
            "log_ratio": np.bincount(words.text_of, word_log_ratios, len(words.counts)),
        }


def split_words(texts: pa.Array) -> WordBatch:
    return WordBatch(texts, NOT_ALPHANUMERIC)


def encode_bigrams(words: WordBatch) -> np.ndarray:
    """Pack each word id into the low 32 bits and the previous id (0 at the start of a text) into the high 32 bits."""
    word_ids = np.maximum(words.hashes >> _HALF_BITS, np.uint64(1))
    prev_ids = np.roll(word_ids, 1)
    prev_ids[words.offsets[:-1][words.counts > 0]] = 0
    return prev_ids << _HALF_BITS | word_ids


def fit_class_models(
    examples: DataFrame, max_words: int = 300_000, max_pairs: int = 500_000
) -> ClassLanguageModels:
    """Fit the models on rows of ``text`` and a ``label`` of 0 or 1. Each bigram is counted at most once per text."""
    partial_counts = map_batches(
        examples.select("text", "label"),
        _count_bigrams,
        "pair long, n long, n_positive long",
    )
    bigrams = partial_counts.groupBy("pair").agg(
        F.sum("n").alias("n"), F.sum("n_positive").alias("n_positive")
    )
    # A word's continuation count is the number of distinct bigrams it ends, each split by its class proportions.
    second_word_expr = f"pair & {(1 << 32) - 1}"
    stack_expr = f"""stack(2, true, pair, n, double(n_positive), n, false, {second_word_expr}, 1L, n_positive / n, n)
                 AS (is_pair, key, n, n_positive, n_uses)"""
    grouped_ngrams = (
        bigrams.selectExpr(stack_expr)
        .filter(f"NOT is_pair OR n >= {MIN_COUNT}")
        .groupBy("is_pair", "key")
    )
    counts = materialize(
        grouped_ngrams.agg(
            *(F.sum(name).alias(name) for name in ("n", "n_positive", "n_uses"))
        ),
        n=F.expr("sum(if(is_pair, 0, n))"),
        n_positive=F.expr("sum(if(is_pair, 0, n_positive))"),
    )
    n_continuations = counts.totals["n"] or 0
    prior = ((counts.totals["n_positive"] or 0) + 1) / (n_continuations + 2)
    frequent_ngrams = counts.rows.filter(F.col("n") >= MIN_COUNT).withColumn(
        "is_telling", _g_statistic(prior) >= MIN_G_STATISTIC
    )

    def collect_top_ngrams(ngrams: DataFrame, limit: int) -> dict[str, np.ndarray]:
        ranked = with_global_index(
            ngrams.drop("is_pair"), [F.desc("is_telling"), F.desc("n"), "key"], "place"
        )
        table = ranked.filter(F.col("place") < limit).drop("place").toArrow()
        columns = {name: table[name].to_numpy() for name in table.column_names}
        columns["key"] = columns["key"].view(np.uint64)
        order = np.argsort(columns["key"])
        return {name: values[order] for name, values in columns.items()}

    unigrams = collect_top_ngrams(frequent_ngrams.filter("NOT is_pair"), max_words)
    bigrams = collect_top_ngrams(frequent_ngrams.filter("is_pair"), max_pairs)
    return _estimate_models(unigrams, bigrams, n_continuations, prior)


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        words = split_words(batch["text"])
        bigrams = encode_bigrams(words)
        _, dedup_idx = np.unique(
            mix64(bigrams) + words.text_of.astype(np.uint64), return_index=True
        )
        distinct_bigrams, inverse, counts = np.unique(
            bigrams[dedup_idx], return_inverse=True, return_counts=True
        )
        is_positive = batch["label"].to_numpy()[words.text_of[dedup_idx]] == 1
        yield {
            "pair": distinct_bigrams.view(np.int64),
            "n": counts,
            "n_positive": np.bincount(inverse[is_positive], minlength=len(counts)),
        }


def _g_statistic(prior: float) -> Column:
    """Return the G statistic of ``n_positive`` out of ``n`` against the expected proportion ``prior``."""
    n, n_positive = F.col("n"), F.col("n_positive")
    cells = ((n_positive, n * prior), (n - n_positive, n * (1 - prior)))
    return 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )


def _estimate_models(
    unigrams: dict, bigrams: dict, n_continuations: int, prior: float
) -> ClassLanguageModels:
    def estimate_class_shares(
        ngrams: dict, backoff_share: np.ndarray | float
    ) -> np.ndarray:
        smoothed_share = (ngrams["n_positive"] + backoff_share) / (ngrams["n"] + 1)
        positive_share = np.where(ngrams["is_telling"], smoothed_share, backoff_share)
        return np.column_stack([1 - positive_share, positive_share])

    unigram_shares = np.vstack(
        [estimate_class_shares(unigrams, prior), [1 - prior, prior]]
    )
    continuation = (
        np.append(unigrams["n"], n_continuations - unigrams["n"].sum() + 1)[:, None]
        * unigram_shares
    )

    first_idx = _find_sorted_index(unigrams["key"], bigrams["key"] >> _HALF_BITS)
    second_idx = _find_sorted_index(unigrams["key"], bigrams["key"].astype(np.uint32))
    in_vocab = np.maximum(first_idx, second_idx) < len(unigrams["key"])
    bigrams, first_idx, second_idx = (
        {name: values[in_vocab] for name, values in bigrams.items()},
        first_idx[in_vocab],
        second_idx[in_vocab],
    )
    bigram_shares = estimate_class_shares(bigrams, unigram_shares[second_idx, 1])

    # A context's per-class count is that of its retained bigrams, plus the remainder split by the corpus prior.
    n_retained = np.bincount(first_idx, bigrams["n"], len(unigram_shares))
    context_counts = np.maximum(np.append(unigrams["n_uses"], 0) - n_retained, 0)[
        :, None
    ] * [1 - prior, prior]
    np.add.at(context_counts, first_idx, bigrams["n"][:, None] * bigram_shares)
    discounted = (
        (bigrams["n"] - DISCOUNT)[:, None] * bigram_shares / context_counts[first_idx]
    )
    backoff = np.ones_like(unigram_shares)
    np.subtract.at(backoff, first_idx, discounted)
    params = (
        continuation / continuation.sum(axis=0),
        backoff,
        np.vstack([discounted, [0, 0]]),
    )
    return ClassLanguageModels(
        unigrams["key"], bigrams["key"], *(param.astype(np.float32) for param in params)
    )


def _find_sorted_index(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.intp)
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(
        sorted_keys.take(indices, mode="clip") == keys, indices, len(sorted_keys)
    )
