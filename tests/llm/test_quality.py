import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.llm import queries
from termweave.llm.quality import (
    COUNT_COLUMNS,
    binomial_cdf,
    calibrate,
    measure_quality,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    read_sample_rows,
    read_sample_texts,
    table,
    words_of,
)
from tests.support import assert_same_rows, sample_dir

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LABELS_SCHEMA = "doc_id long, quality int"


def compute_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def measured(spark, rows):
    """Build a quality metrics DataFrame from ``(doc_id, lang, n_symbols)`` rows, with all other counts constant."""
    counts = dict.fromkeys(COUNT_COLUMNS, 0) | {
        "n_words": 200,
        "word_chars": 1000,
        "n_lines": 5,
    }
    constant_columns = {
        name: F.lit(value).cast("long")
        for name, value in counts.items()
        if name != "n_symbols"
    }
    return table(spark, rows, "doc_id long, lang string, n_symbols long").withColumns(
        constant_columns
    )


def test_base_counts_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\na b c\n \n \na b c\r\n#*$%&|<> !",
        "a b a b a",
    ] * 2
    actual = measure_quality(
        table(spark, enumerate(texts)).withColumn("n_words", F.lit("stale"))
    )
    assert_same_rows(
        actual.select(*BASE_COLUMNS),
        [(i, *compute_base_counts(text)) for i, text in enumerate(texts)],
    )


def test_binomial_cdf_matches_exact_values():
    expected = np.cumsum(
        [math.comb(60, k) * 0.05**k * 0.95 ** (60 - k) for k in range(61)]
    )
    assert binomial_cdf(np.arange(61), 60, 0.05) == pytest.approx(expected)
    assert binomial_cdf(np.array([0, 500_000]), 10**7, 0.05) == pytest.approx(
        [0, 0.5], abs=1e-3
    )


def test_false_rejection_bound_holds_per_stratum_on_unlabelled_documents(spark):
    """Good documents in the small stratum have so many symbols that the global cutoff would reject half of them."""
    rng = random.Random(4)
    doc_specs = (
        [("prose", 1, 0, 10)] * 6000
        + [("prose", 0, 40, 300)] * 12_000
        + [("code", 1, 0, 100)] * 600
    )
    docs = measured(
        spark,
        [
            (i, lang, rng.randint(low, high))
            for i, (lang, _, low, high) in enumerate(doc_specs)
        ],
    )
    thresholds = calibrate(
        docs,
        table(
            spark,
            [(i, spec[1]) for i, spec in enumerate(doc_specs) if i % 2],
            LABELS_SCHEMA,
        ),
    )
    rejected = Counter(
        doc_specs[i][:2]
        for i, row in index_by_id(thresholds.judge(docs)).items()
        if not row.kept and not i % 2
    )
    assert thresholds.cutoffs.keys() == {"symbols"}
    assert thresholds.cutoffs["symbols"] < 0.06
    assert rejected["prose", 1] == 0
    assert rejected["code", 1] <= 0.05 * 300
    assert rejected["prose", 0] >= 0.95 * 6000


@pytest.mark.parametrize(("n_strata", "is_certified"), [(1, True), (150, False)])
def test_more_strata_require_more_labels_per_stratum(spark, n_strata, is_certified):
    rows = [
        (i, f"l{i // 200}", 0 if i % 200 < 140 else 500) for i in range(200 * n_strata)
    ]
    labels = table(
        spark, [(i, int(not n_symbols)) for i, _, n_symbols in rows], LABELS_SCHEMA
    )
    slacks = index_by_id(
        calibrate(measured(spark, rows), labels, min_stratum=10).slacks.rows
    )
    assert [math.isfinite(row.slack) for row in slacks.values()] == [
        is_certified
    ] * n_strata


@pytest.mark.parametrize("labels", [[], [(1, 0), (1, 0), (2, None), (None, 1), (3, 7)]])
def test_falls_back_to_base_rules_with_too_few_labels(spark, labels):
    noisy_text = " ".join(f"{i}###" for i in range(50))
    rows = [
        (1, noisy_text, None),
        (1, noisy_text, None),
        (None, noisy_text, "en"),
        (2, None, "en"),
        (3, "a b " * 40, "en"),
    ]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    docs = measure_quality(
        docs.withColumns(
            {name: F.lit("mine") for name in ("kept", "stratum", "row", "slack")}
        )
    )
    result = calibrate(docs, table(spark, labels, LABELS_SCHEMA)).judge(docs)
    assert_same_rows(
        result.select("doc_id", "stratum", "kept"),
        [(i, "mine", text == noisy_text) for i, text, _ in rows],
    )


def test_query_on_sample_data(spark):
    rows_by_id = index_by_id(queries.quality_rules(spark, sample_dir("sf0.1")))
    for doc_id, text in read_sample_texts("sf0.1").items():
        counts = compute_base_counts(text)
        row = rows_by_id[doc_id]
        assert row[1:7] == (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row.kept and row.base_failed)
    kept_by_label = {0: [], 1: []}
    for label in read_sample_rows("labels", "sf0.1"):
        if not (row := rows_by_id[label["doc_id"]]).base_failed:
            kept_by_label[label["quality"]].append(row.kept)
    assert np.mean(kept_by_label[1]) > 0.98
    assert np.mean(kept_by_label[0]) < 0.05
