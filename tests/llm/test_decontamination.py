import random
import re

import pytest
from pyspark.sql import functions as F

from termweave.llm import decontamination, queries
from termweave.llm.decontamination import (
    build_contamination_report,
    find_leaks,
    drop_contaminated,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    prose,
    uses_python_udf,
    read_sample_rows,
    read_sample_texts,
    table,
)
from tests.support import assert_same_rows, sample_dir

ITEMS_SCHEMA = "item_id long, text string"
# These questions are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} to see {} and then {} walks {} {} with {}, so how far did {} and {} go?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bob", "Ann", 4, "miles", "Bob", "Ann", "Bob"
)
ARITHMETIC_TEXT = "12 + 7 = 19, 3 + 8 = 11, 20 + 1 = 21, 6 + 9 = 15, 2 + 2 = 4"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (2, "which river runs through the valley"),
    (3, ARITHMETIC_TEXT),
    (4, "one"),
    (5, None),
]


@pytest.mark.parametrize("is_large", [False, True])
def test_detects_leaks_with_consistently_substituted_slot_values(
    spark, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "FILTER_CELL_BITS", 1)
    filler = " ".join(prose(random.Random(9), 20_000))
    cases = {
        f"{filler} {ORIGINAL_QUESTION}": (1, False),
        ORIGINAL_QUESTION.upper().replace(" ", "\n"): (1, False),
        ORIGINAL_QUESTION.lower(): (1, False),
        ORIGINAL_QUESTION.replace("then", "after that"): (1, False),
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200", "km", "Li", "Zoë", 2.5, "km", "Li", "Zoë", "Li"
        ): (1, True),
        QUESTION_TEMPLATE.format(
            "Al", 3, "km", "Bo", "Cy", 4, "kg", "Di", "Ed", "Flo"
        ): (None, False),
        QUESTION_TEMPLATE.format(
            "Al", 3, "km", "Al", "Al", 3, "km", "Al", "Al", "Al"
        ): (None, False),
        QUESTION_TEMPLATE.format(3, "Ann", "km", 4, 3, "Bob", "km", 4, 3, 4): (
            None,
            False,
        ),
        " ".join(ORIGINAL_QUESTION.split()[:12]): (None, False),
        "ask: which river runs through the valley?": (2, False),
        "which river runs through the town": (None, False),
        ARITHMETIC_TEXT: (3, False),
        " ".join(map(str, range(100))): (None, False),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, False)),
    }
    docs = table(spark, enumerate(cases))
    report = build_contamination_report(
        docs, find_leaks(docs, table(spark, BENCHMARK, ITEMS_SCHEMA))
    )
    expected = [
        (i, item_id is not None, item_id, is_reworded)
        for i, (item_id, is_reworded) in enumerate(cases.values())
    ]
    assert_same_rows(
        report.select("doc_id", "contaminated", "item_id", "is_reworded"), expected
    )


def test_number_in_any_format_is_one_slot(spark):
    # Synthetic question that reaches the match threshold only if the n-grams containing a number match.
    question = (
        "she buys {} apples at the market and {} pears on the way so count her fruit"
    )
    slot_values = [("three", "twelve"), ("Forty", 7), ("3/4", "1:30"), ("many", "more")]
    docs = table(spark, enumerate(question.format(*values) for values in slot_values))
    leaks = find_leaks(docs, table(spark, [(1, question.format(3, 4))], ITEMS_SCHEMA))
    assert_same_rows(
        leaks.select("doc_id", "n_matched", "is_reworded"),
        [(i, 17, True) for i in range(3)],
    )


def test_multi_word_value_is_one_slot(spark):
    # Synthetic question in which every n-gram contains a slot.
    question = "so {0} drove at {1} {2} to meet {3} and then {0} drove back home"
    short_values = ("Ann", 30, "mph", "Bob")
    long_values = (
        "Mary Jo Lee",
        "one hundred and twenty-five",
        "km per hour",
        "Jean-Luc",
    )
    cases = {
        question.format(*short_values): (False, True),
        question.format(*long_values): (True, False),
        question.format(*long_values).replace(" ", "\r\n"): (True, False),
        question.format("Li Wei", "1.5 million", "square feet", "Al"): (True, True),
        question.format("Li Wei", "Al Roy", "km", "twenty one"): (),
        question.format("Li Wei", 3, "km", "Li Wei"): (),
        "one " * 50_000 + "Word " * 50_000: (),
    }
    items = table(
        spark,
        enumerate(question.format(*values) for values in (short_values, long_values)),
        ITEMS_SCHEMA,
    )
    leaks = find_leaks(table(spark, enumerate(cases)), items)
    expected = [
        (doc_id, item_id, n_words, n_words, is_reworded)
        for doc_id, reworded_flags in enumerate(cases.values())
        for item_id, (n_words, is_reworded) in enumerate(zip((15, 26), reworded_flags))
    ]
    assert_same_rows(leaks, expected)


def test_detects_copy_when_names_adjoin_capitalized_words(spark):
    # Synthetic test data.
    items = ["Ann met Bob. Then Bob thanked Ann", "The Long Road To The Far Sea"]
    copies = [
        f"Dear {items[0]} Again",
        items[0].replace(".", ""),
        items[0].upper(),
        f"Now Read {items[1]} Today",
    ]
    leaks = find_leaks(
        table(spark, enumerate(copies)), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert_same_rows(
        leaks,
        [(doc_id, item_id, 7, 7, False) for doc_id, item_id in enumerate((0, 0, 0, 1))],
    )


def test_consecutive_number_words_form_one_token(spark):
    numbers = table(
        spark, enumerate(f"{word} {word}" for word in decontamination.NUMBER_WORDS)
    )
    assert numbers.filter(
        F.regexp_extract("text", decontamination.TOKEN, 0) != F.col("text")
    ).isEmpty()


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (2, "fine"),
        (2, "fine"),
        (3, None),
    ]
    docs = table(spark, rows).withColumns(
        {name: F.lit(0) for name in ("document", "words", "row")}
    )
    clean_docs = drop_contaminated(
        docs, find_leaks(docs, table(spark, [(None, ORIGINAL_QUESTION)], ITEMS_SCHEMA))
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs, [(*row, 0, 0, 0) for row in rows[3:]])


def test_empty_tables(spark):
    assert (
        find_leaks(table(spark, []), table(spark, BENCHMARK, ITEMS_SCHEMA)).collect()
        == []
    )
    assert (
        find_leaks(
            table(spark, [(1, ORIGINAL_QUESTION)]), table(spark, [], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_plan_has_no_python_udfs(spark):
    tables = (
        queries.read_table(spark, sample_dir("sf0.001"), name)
        for name in ("documents", "benchmark")
    )
    assert not uses_python_udf(find_leaks(*tables))


def test_query_on_sample_data_matches_13_gram_overlap(spark):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[i:] for i in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_sample_rows("benchmark"))
    )
    expected = {
        doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for doc_id, text in read_sample_texts().items()
    }
    actual = index_by_id(queries.benchmark_decontamination(spark, sample_dir("sf0.01")))
    assert sum(expected.values()) > 10
    assert {doc_id: row.contaminated for doc_id, row in actual.items()} == expected
