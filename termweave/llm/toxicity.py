"""Toxicity scoring based on the log-likelihood ratio between a toxic and a non-toxic language model.

The ratio is normalised by text length and converted to a probability by logistic regression. Scoring takes a
single pass over the corpus with a model of bounded size and requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.batches import Columns, apply_batch_udf
from termweave.llm.kneser_ney import fit_class_models, split_words
from termweave.llm.words import mix64
from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import Measured, checkpoint, materialize
from termweave.operators.ranking import top_k

N_SIGNATURES = 4
SIGNATURE_WORDS = 8
# Minimum Jaccard similarity and shingle size (in words) for near-duplicate detection.
COPY_JACCARD, COPY_WORDS = 0.8, 5
# Added to every word count, so that one word cannot shift a very short text's score as much as many shift a long one's.
LENGTH_PRIOR = 20
# Per-word log ratios beyond this are compressed, since a few outliers would otherwise flatten the logistic curve.
RATIO_SCALE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    models: Broadcast
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``log_ratio`` (per word) and ``score`` (from 0 to 1), using only each row's ``text``.

        Texts that are null or have no words get a null ratio and a score of 0. An empty input produces an empty result.
        """
        margin = self.intercept + self.slope * _asinh_scale(F.col("log_ratio"))
        scored_df = docs.withColumn("log_ratio", _log_ratio_per_word(self.models))
        return scored_df.withColumn(
            "score", F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 500_000
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``doc_id`` has a ``toxic`` value of 1 or 0 in ``labels``.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Exact and near duplicates are
    removed before training; otherwise every word of a heavily duplicated text would appear predictive of its class.
    Other label values are ignored, and an id with both labels counts as toxic. If either class is missing, every text
    with a word gets the same score: the smoothed fraction of toxic examples, or 1/3 if there are no examples.
    """
    valid_labels_df = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sampled_df = top_k(
        valid_labels_df.withColumn("lot", F.xxhash64("doc_id")),
        max_examples,
        ["lot", "doc_id"],
    )
    texts_df = docs.select("doc_id", "text")
    deduped_labels = _deduplicate_examples(
        skew_aware_join(
            texts_df, materialize(sampled_df.select("doc_id", "label")), ["doc_id"]
        )
    )
    examples_df = skew_aware_join(texts_df, deduped_labels, ["doc_id"])
    models = docs.sparkSession.sparkContext.broadcast(
        fit_class_models(examples_df.withColumn("text", _lower_text()))
    )

    n_toxic = deduped_labels.totals["n_toxic"]
    n_non_toxic = deduped_labels.n_rows - n_toxic
    if not n_toxic or not n_non_toxic:
        return ToxicityModel(models, 0.0, math.log((n_toxic + 0.5) / (n_non_toxic + 1)))
    # Fit the regression on a histogram of the ratios, so that its input does not grow with the number of examples.
    ratios_df = examples_df.select(
        F.round(_asinh_scale(_log_ratio_per_word(models)), 2).alias("ratio"), "label"
    )
    histogram_df = checkpoint(ratios_df.groupBy("ratio", "label").count()).dropna()
    lr = LogisticRegression(weightCol="count", regParam=1e-5, family="binomial")
    lr_model = lr.fit(
        histogram_df.withColumn("features", array_to_vector(F.array("ratio")))
    )
    return ToxicityModel(
        models, max(float(lr_model.coefficients[0]), 0.0), lr_model.intercept
    )


def _lower_text() -> Column:
    return F.lower(F.col("text").cast("string"))


def _log_ratio_per_word(models: Broadcast) -> Column:
    stats = apply_batch_udf(
        lambda texts: models.value.log_ratios(texts),
        "n_words long, log_ratio double",
        _lower_text(),
    )
    return F.when(
        stats["n_words"] > 0, stats["log_ratio"] / (stats["n_words"] + LENGTH_PRIOR)
    )


def _asinh_scale(ratio: Column) -> Column:
    return F.asinh(ratio / RATIO_SCALE)


def _deduplicate_examples(examples_df: DataFrame) -> Measured:
    """Return the ``doc_id`` and ``label`` of texts with a word, dropping verified near duplicates within each class.

    MinHash only generates candidate pairs: each text is paired with the smallest id of its class that shares a hash.
    """
    texts_df = examples_df.withColumn("text", F.col("text").cast("string"))
    bucket_keys = ["label", "pos", "col"]
    signatures = apply_batch_udf(_minhash_signatures, "signatures array<long>", "text")[
        "signatures"
    ]
    signatures_df = checkpoint(
        texts_df.select("doc_id", "label", F.posexplode(signatures))
    )
    first_ids_df = (
        signatures_df.groupBy(*bucket_keys)
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    candidates_df = skew_aware_join(
        signatures_df, materialize(first_ids_df), bucket_keys
    ).filter("doc_id > first_id")
    duplicate_ids = _verify_near_duplicates(
        texts_df, materialize(candidates_df.select("doc_id", "first_id").distinct())
    )
    deduped_df = (
        skew_aware_join(
            signatures_df.filter("pos = 0"), duplicate_ids, ["doc_id"], "left_anti"
        )
        .select("doc_id", "label")
        .distinct()
    )
    return materialize(deduped_df, n_toxic=F.count_if(F.col("label") == 1))


def _verify_near_duplicates(docs: DataFrame, pairs: Measured) -> Measured:
    """Return each ``doc_id`` in ``pairs`` for which every text is a near duplicate of a paired ``first_id``'s text."""
    candidate_ids = materialize(
        pairs.rows.selectExpr("explode(array(doc_id, first_id)) AS doc_id").distinct()
    )
    texts = materialize(
        skew_aware_join(
            docs.select("doc_id", "text"), candidate_ids, ["doc_id"], "left_semi"
        )
    )
    first_texts = texts.select(
        F.col("doc_id").alias("first_id"), F.col("text").alias("first_text")
    )
    text_pairs_df = skew_aware_join(
        skew_aware_join(texts.rows, pairs, ["doc_id"]), first_texts, ["first_id"]
    )
    jaccard = apply_batch_udf(
        _jaccard_similarities, "jaccard double", "text", "first_text"
    )["jaccard"]
    compared_df = text_pairs_df.select(
        "doc_id",
        F.xxhash64("text").alias("text"),
        (jaccard >= COPY_JACCARD).alias("is_copy"),
    )
    per_text_df = compared_df.groupBy("doc_id", "text").agg(
        F.expr("bool_or(is_copy) AS is_copy")
    )
    per_id_df = per_text_df.groupBy("doc_id").agg(
        F.expr("bool_and(is_copy) AS is_copy")
    )
    return materialize(per_id_df.filter("is_copy").select("doc_id"))


def _jaccard_similarities(left_texts: pa.Array, right_texts: pa.Array) -> Columns:
    pairs = zip(_shingle_sets(left_texts), _shingle_sets(right_texts))
    return {
        "jaccard": [
            len(left & right) / max(len(left | right), 1) for left, right in pairs
        ]
    }


def _shingle_sets(texts: pa.Array) -> Iterator[set[int]]:
    """Yield each text's set of :data:`COPY_WORDS`-word shingle hashes. A shorter text with a word has one shingle."""
    words = split_words(texts)
    hashes = words.window_hashes(COPY_WORDS)
    for start, n_words in zip(words.offsets, words.counts):
        yield set(
            hashes[
                start : start + max(n_words - COPY_WORDS + 1, min(n_words, 1))
            ].tolist()
        )


def _minhash_signatures(texts: pa.Array) -> Columns:
    words = split_words(texts)
    shingles = words.window_hashes(SIGNATURE_WORDS)
    text_starts = words.offsets[:-1][words.counts > 0]
    min_hashes = [
        np.minimum.reduceat(mix64(shingles + np.uint64(seed)), text_starts)
        for seed in range(N_SIGNATURES)
    ]
    offsets = N_SIGNATURES * np.concatenate([[0], np.cumsum(words.counts > 0)])
    return {
        "signatures": pa.ListArray.from_arrays(
            offsets, np.column_stack(min_hashes).view(np.int64).ravel()
        )
    }
