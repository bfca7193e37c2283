import hashlib
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from termweave.llm import queries
from termweave.llm.batches import BATCH_BYTES_CONF
from termweave.llm.substrings import remove_duplicate_substrings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    read_sample_texts,
    table,
    words_of,
)
from tests.support import assert_same_rows, sample_dir


def expected_deduplicated_words(texts, window=20):
    seen, words_by_id = set(), {}
    for doc_id in sorted(texts):
        words, removed = words_of(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (key := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(key)
        words_by_id[doc_id] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return words_by_id


def build_overlapping_corpus():
    """Build texts from shared passages; a third of them contain the same passage and short phrase."""
    rng = random.Random(1)
    passages = [prose(rng, rng.randint(5, 90)) for _ in range(15)] + [
        prose(rng, 300, vocabulary=2)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(prose(rng, 30_000))]
    for i in range(150):
        words = passages[0] + prose(rng, 9) + passages[1][:12] if i % 3 == 0 else []
        for passage in rng.sample(passages, 3):
            words = words + prose(rng, rng.randrange(25)) + passage[rng.randrange(5) :]
        texts.append(
            "".join(word + rng.choice([" "] * 9 + ["\n", " \t "]) for word in words)
        )
    return dict(zip(rng.sample(range(-500, 2**40, 2**30), len(texts)), texts))


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"hot_count": 2, "block_bytes": 20_000},
        {"window": 3, "phrase": 1},
        {"window": 1, "hot_count": 20},
    ],
    ids=str,
)
def test_matches_brute_force_regardless_of_partitioning(spark, configure, settings):
    configure({BATCH_BYTES_CONF: "3000"})
    texts = build_overlapping_corpus()
    rows_by_id = index_by_id(
        remove_duplicate_substrings(table(spark, texts.items()), **settings)
    )
    assert {
        i: words_of(row.text) for i, row in rows_by_id.items()
    } == expected_deduplicated_words(texts, settings.get("window", 20))
    for doc_id, row in rows_by_id.items():
        assert (
            row.n_words
            == len(words_of(texts[doc_id]))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed or row.text == texts[doc_id]


def test_preserves_whitespace_around_removed_spans(spark):
    docs = table(spark, [(1, "a b c"), (2, " x\n\na  b c\ty\nz a b c\n")])
    assert (
        index_by_id(remove_duplicate_substrings(docs, window=3))[2].text
        == " x\n\ny\nz "
    )


def test_preserves_extra_columns_and_deduplicates_ids(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    rows = [(1, "a b"), (1, "a b"), (2, None), (2, "a b c"), (None, "a b")]
    extra_columns = {
        "row": F.lit(7),
        "block": F.lit(None),
        "a.b": F.lit(datetime(2024, 1, 1)),
        "n_words": F.lit("stale"),
    }
    result = remove_duplicate_substrings(
        table(spark, rows).withColumns(extra_columns), window=2
    )
    assert result.columns == ["doc_id", "text", *extra_columns, "n_removed"]
    assert sorted(result.collect()) == [
        (1, "a b", 7, None, datetime(2024, 1, 1), 2, 0),
        (2, "c", 7, None, datetime(2024, 1, 1), 3, 2),
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_text_is_shuffled_once(spark):
    result = queries.substring_dedup(spark, sample_dir("sf0.001"))
    result.collect()
    final_plan, _ = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")
    )
    assert final_plan.count("FileScan") == 1


def test_query_on_sample_data(spark):
    texts = read_sample_texts()
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, remaining_words in expected_deduplicated_words(texts).items()
        for n_words in [len(words_of(texts[doc_id]))]
    ]
    assert_same_rows(queries.substring_dedup(spark, sample_dir("sf0.01")), expected)
