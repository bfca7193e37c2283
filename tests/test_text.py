"""Test text cleaning, tokenization, stemming and per-document term counts. Edge-case strings are synthetic."""

import math
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termweave.functions import porter, text
from termweave.functions.analyzer import (
    ENGLISH_STOP_WORDS,
    Analyzer,
    extract_terms_per_analyzer,
)
from termweave.operators.collocations import document_pairs
from termweave.sources.tables import read_stop_words
from tests import plain_classifier as plain
from tests import plain_porter
from tests.support import assert_same_rows, sample_dir

TEXT_FRAGMENTS = [
    *"<>.?!,'_-0 9\t\n\r\x0b\x1c\x00\xa0 éÉßİΣ😀",
    "the",
    "The",
    "cats",
    "RUNNING",
    "x",
    "ΟΔΟΣ",
    "<br />",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=40,
    max_size=40,
)
SUFFIXES = [
    *plain_porter.PLURAL_RULES,
    *plain_porter.DOUBLE_SUFFIX_RULES,
    *plain_porter.DERIVATION_RULES,
    *plain_porter.ENDING_RULES,
]
SUFFIXES += ["eed", "ed", "ing", "ll", "e"]
WORDS = st.builds(
    lambda prefix, suffixes: prefix + "".join(suffixes),
    st.text("aeiouybdlstwzé😀", max_size=6),
    st.lists(st.sampled_from(SUFFIXES), max_size=3),
)


def evaluate(spark, texts, column):
    df = spark.createDataFrame(
        pa.table({"text": pa.array(texts, pa.string())})
    ).coalesce(1)
    return [row[0] for row in df.select(column).collect()]


def test_clean_text(spark):
    cases = {
        "Great film!<br /><br />10/10, really.": "Great film! really.",
        "don't re-use a_b": "don t re use a b",
        "3.5 stars": " . stars",
        "abc123def": "abc def",
        "a < b and c > d": "a d",
        "a<b\nc>d": "a b c d",
        "a<b\rc>d": "a d",
        "fish &amp; chips": "fish amp chips",
        "  café?!  ": " café?! ",
        "": "",
        None: "",
    }
    assert evaluate(spark, list(cases), text.clean_text("text")) == list(cases.values())


@settings(max_examples=5, deadline=None, database=None)
@given(TEXTS)
def test_clean_text_matches_stepwise_cleaning_and_is_idempotent(spark, texts):
    stepwise = text.strip_punctuation(
        text.strip_digits(text.strip_html_tags(text.null_to_empty("text")))
    )
    cleaned = text.clean_text("text")
    for results in evaluate(
        spark,
        texts,
        F.array(cleaned, text.clean_text(cleaned), text.collapse_whitespace(stepwise)),
    ):
        assert len(set(results)) == 1


def test_strip_html_tags_avoids_backtracking_on_unclosed_brackets(spark):
    unclosed = "a<" * 1_000_000
    assert evaluate(spark, [f"{unclosed}\n<b>"], text.strip_html_tags("text")) == [
        f"{unclosed}\n "
    ]


def test_split_into_sentences(spark):
    assert evaluate(
        spark, ["Mr. X won! Really?! . a.b end", " "], text.split_into_sentences("text")
    ) == [
        ["Mr.", "X won!", "Really?!", ".", "a.b end"],
        [],
    ]


def test_tokenization(spark):
    cases = {
        "This is NOT good.": ["good"],
        "good.bad": ["goodbad"],
        "didn't re-use": ["use"],
        "would could": ["would", "could"],
        "Fine. . Next": ["fine", "next"],
        "the of and": [],
    }
    assert evaluate(spark, list(cases), Analyzer(stem=False).stems("text")) == list(
        cases.values()
    )


@settings(max_examples=8, deadline=None, database=None)
@given(TEXTS)
def test_analyzer_matches_builtin_functions_and_python_reference(spark, texts):
    builtin_tokens = text.remove_stop_words(
        text.tokens(text.clean_text("text")), ENGLISH_STOP_WORDS
    )
    analyzer_cols = (
        Analyzer(stem=False).stems("text"),
        Analyzer().terms("text"),
        Analyzer(clean=False).terms("text"),
    )
    for raw_text, actual in zip(
        texts, evaluate(spark, texts, F.struct(builtin_tokens, *analyzer_cols))
    ):
        tokens = plain.tokenize(raw_text)
        assert tuple(actual) == (
            tokens,
            tokens,
            plain.terms_of(raw_text),
            plain.terms_of(raw_text, clean=False),
        )


def test_terms_are_independent_of_arrow_batch_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    texts = [None, "", "red fish", "fish", "blue fish blue", "the"]
    assert evaluate(spark, texts, Analyzer().terms("text")) == list(
        map(plain.terms_of, texts)
    )


def test_ngrams_support_arbitrary_lengths(spark):
    (actual,) = evaluate(spark, ["x z x z x"], Analyzer().ngrams("text", (1, 4)))
    assert actual == Counter({"x": 3, "z": 2, "x z x z": 1, "z x z x": 1})


def test_stemmer_matches_published_examples():
    examples = """caresses caress ponies poni cats cat feed feed agreed agre plastered plaster motoring motor sing sing
        hopping hop falling fall filing file happy happi sky sky relational relat adoption adopt cease ceas
        generalizations gener oscillators oscil controlling control roll roll as as""".split()
    assert porter.stem(pa.array(examples[::2])).to_pylist() == examples[1::2]


def test_stemmers_apply_every_suffix_rule():
    examples = """ties ti caress caress conditional condit rational ration valency valenc hesitancy hesit
        digitizer digit conformably conform radically radic differently differ vilely vile analogously analog
        vietnamization vietnam predication predic operator oper feudalism feudal decisiveness decis hopefulness hope
        callousness callous formality formal sensitivity sensit sensibility sensibl triplicate triplic formative form
        formalize formal electricity electr electrical electr hopeful hope goodness good revival reviv allowance allow
        inference infer airliner airlin gyroscopic gyroscop adjustable adjust defensible defens irritant irrit
        replacement replac adjustment adjust dependent depend homologou homolog communism commun activate activ
        angularity angular homologous homolog effective effect bowdlerize bowdler conflated conflat troubled troubl
        sized size tanned tan hissing hiss fizzed fizz failing fail bled bled probate probat rate rate""".split()
    assert porter.stem(pa.array(examples[::2])).to_pylist() == examples[1::2]
    assert list(map(plain_porter.stem, examples[::2])) == examples[1::2]


def test_lowercasing_of_recent_unicode_letters_matches_builtin_functions(spark):
    (token_lists,) = evaluate(
        spark,
        ["\u1c89x \ua7cb"],
        F.array(text.tokens("text"), Analyzer(stem=False).stems("text")),
    )
    assert token_lists[0] == token_lists[1]


def test_single_pass_extraction_matches_individual_analyzers(spark):
    analyzers = [
        Analyzer(stem=False),
        Analyzer(clean=False),
        Analyzer(),
        Analyzer(n_triples=2, min_count=2),
    ]
    columns = F.array(*extract_terms_per_analyzer(analyzers, "text")), F.array(
        *(analyzer.terms("text") for analyzer in analyzers)
    )
    for actual, expected in evaluate(
        spark, [None, "Red <b>fishes</b> swim, red fishes swim 2x"], F.struct(*columns)
    ):
        assert actual == expected


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(WORDS, max_size=60))
def test_vectorized_stemmer_matches_python_reference(words):
    assert porter.stem(pa.array(words, pa.string())).to_pylist() == list(
        map(plain_porter.stem, words)
    )


def test_collocation_ranking_breaks_ties_alphabetically(spark):
    docs_df = spark.createDataFrame(
        [(1, "a b a b c d"), (2, "alone")], "doc_id long, text string"
    )
    expected = [
        ("c", "d", 1, 6),
        ("a", "b", 2, 3),
        ("b", "c", 1, 3),
        ("b", "a", 1, 1.5),
    ]
    assert_same_rows(
        document_pairs(docs_df, Analyzer(frozenset())),
        [
            (1, rank, w1, w2, n12, math.log2(ratio))
            for rank, (w1, w2, n12, ratio) in enumerate(expected, start=1)
        ],
    )


def test_builtin_stop_words_match_sample_table(spark):
    assert (
        read_stop_words(spark, f"{sample_dir('sf0.001')}/stop_words.parquet")
        == ENGLISH_STOP_WORDS
    )
