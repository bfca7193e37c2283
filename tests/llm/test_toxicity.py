import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.llm import queries, toxicity
from termweave.llm.kneser_ney import fit_class_models
from termweave.llm.toxicity import fit_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    read_sample_rows,
    table,
)
from tests.support import sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"


def build_labelled_texts(n, toxic_marker, non_toxic_marker, seed=0):
    """Build ``(text, label)`` pairs. Every fourth text is "toxic": it contains the synthetic marker three times."""
    rng = random.Random(seed)
    return [
        (
            " ".join(
                w
                for _ in range(3)
                for w in [
                    *prose(rng, 20, 300),
                    toxic_marker if toxic else non_toxic_marker,
                ]
            ),
            toxic,
        )
        for toxic in (int(i % 4 == 0) for i in range(n))
    ]


def fit_toxicity_model(spark, examples):
    labels = table(
        spark, [(i, toxic) for i, (_, toxic) in enumerate(examples)], LABELS_SCHEMA
    )
    return fit_toxicity(
        table(spark, [(i, text) for i, (text, _) in enumerate(examples)]), labels
    )


def scores(spark, model, texts):
    rows_by_id = index_by_id(
        model.score(table(spark, enumerate(texts)).withColumn("score", F.lit("stale")))
    )
    return np.array([rows_by_id[i].score for i in range(len(texts))])


def test_class_model_probabilities_sum_to_one_after_pruning(spark):
    examples = table(
        spark, build_labelled_texts(200, "grr", "hello"), "text string, label int"
    )
    models = fit_class_models(examples, max_words=250, max_pairs=15)
    words = np.append(models.words, np.uint64(0))
    assert (len(models.words), 0 < len(models.pairs) <= 15) == (250, True)
    for context in words:
        assert models.probabilities(context << np.uint64(32) | words).sum(
            axis=0
        ) == pytest.approx([1, 1], abs=1e-4)


def test_separates_classes_by_word_order_alone(spark):
    model = fit_toxicity_model(spark, build_labelled_texts(300, "go away", "away go"))
    texts, labels = zip(*build_labelled_texts(100, "GO AWAY", "away go", seed=1))
    assert ((scores(spark, model, texts) >= 0.5) == labels).all()


def test_near_duplicate_toxic_examples_do_not_bias_benign_words(spark):
    benign_text = " ".join(prose(random.Random(1), 200, 10**6))
    model = fit_toxicity_model(
        spark,
        build_labelled_texts(300, "grr", "")
        + [(f"grr {benign_text} grr {i}", 1) for i in range(150)],
    )
    actual = scores(spark, model, [benign_text, "a grr b grr", *EDGE_CASE_TEXTS])
    assert actual[0] < 0.5 <= actual[1]
    assert ((actual >= 0) & (actual < 0.5))[2:].all()


def test_deduplication_keeps_partially_overlapping_examples(spark):
    # Synthetic texts: 30 that share 60% of their words, then an exact duplicate, a near-duplicate
    # and a duplicate with the opposite label.
    rng = random.Random(2)
    passage = prose(rng, 60, 10**6)
    texts = [" ".join([*passage, *prose(rng, 40, 10**6)]) for _ in range(30)]
    rows = [
        (i, text, int(i == 32))
        for i, text in enumerate([*texts, texts[0], f"{texts[0]} more", texts[0]])
    ]
    deduplicated = toxicity._deduplicate_examples(
        table(spark, rows, "doc_id long, text string, label int")
    )
    assert sorted(row.doc_id for row in deduplicated.rows.collect()) == [*range(30), 32]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), ([(3, 0), (3, 0), (4, None), (None, 1), (99, 1)], 0.2)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs = table(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    ).withColumn("label", F.lit("mine"))
    model = fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    assert scores(spark, model, [None, "?", "one", "two words"]) == pytest.approx(
        [0, 0, score, score]
    )
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize(("size", "min_f1"), [("sf0.01", 0.7), ("sf0.1", 0.95)])
def test_held_out_f1_on_sample_data(spark, size, min_f1):
    rows_by_id = index_by_id(queries.toxicity_scores(spark, sample_dir(size)))
    for doc_id, row in rows_by_id.items():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            row.score >= 0.5,
        )
    held_out = [
        label
        for label in read_sample_rows("labels", size)
        if rows_by_id[label["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], rows_by_id[label["doc_id"]].predicted) for label in held_out]
    ).T
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) >= min_f1
