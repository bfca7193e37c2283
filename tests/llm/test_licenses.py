import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termweave.llm import license_texts, queries
from termweave.llm.licenses import scan_licenses
from termweave.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    lower_ascii,
    read_sample_texts,
    table,
)
from tests.support import sample_dir

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=12)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_expected_mentions(text):
    words = split_words(text)
    return [
        (label, start)
        for start in range(len(words))
        for name, label in LICENSE_LABELS.items()
        if words[start : start + name.count(" ") + 1] == name.split()
    ]


def scan(spark, texts):
    rows_by_id = index_by_id(
        scan_licenses(
            table(spark, enumerate(texts)).withColumn("labels", F.lit("stale"))
        )
    )
    return [rows_by_id[i] for i in range(len(texts))]


@given(st.lists(TOKEN_LISTS, max_size=4), TOKEN_LISTS)
def test_matching_statistics_equal_brute_force(sequences, tokens):
    def find_end_positions(pattern):
        return {
            (sequence_index, stop)
            for sequence_index, sequence in enumerate(sequences)
            for stop in range(len(pattern), len(sequence) + 1)
            if pattern and sequence[stop - len(pattern) : stop] == pattern
        }

    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(automaton.matching_statistics(tokens), 1):
        assert length == max(
            (n for n in range(stop + 1) if find_end_positions(tokens[stop - n : stop])),
            default=0,
        )
        assert set(automaton.ends[state]) == find_end_positions(
            tokens[stop - length : stop]
        )


def test_finds_all_license_mentions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for _, text in license_texts.LICENSE_TEMPLATES),
        "the mit",
        "license CC-BY_cc\nby " * 3000,
    ]
    texts += [
        "émit license, MIT licensed, GNU GNU General Public License",
        "Apache Apache_License",
    ]
    for text, row in zip(texts, scan(spark, texts)):
        assert (row.n_words, row.mentions) == (
            len(split_words(text)),
            find_expected_mentions(text),
        )
        assert {label for label, _ in row.mentions} <= set(row.labels)
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_exact_template_match_outranks_similar_licenses(spark):
    labels, texts = zip(*license_texts.LICENSE_TEMPLATES)
    for label, text, row in zip(
        labels, texts, scan(spark, [f"Zzz zzz. {text} Zzz." for text in texts])
    ):
        assert row.spans == [(label, 2, 2 + len(split_words(text)), 1.0)]


def test_matches_are_chained_across_edits_but_not_out_of_order(spark):
    grant = license_texts.MIT_GRANT
    edited = (
        grant.replace("any person", "whoever is")
        .replace("merge,", "merge, juggle, fold,")
        .replace("\n", "\n# ")
    )
    words = grant.split()
    shuffled = " zzz ".join(
        " ".join(words[i : i + 8]) for i in reversed(range(0, len(words), 8))
    )
    repeated, out_of_order, truncated = scan(
        spark, [f"{edited} {'zzz ' * 50} {grant}", shuffled, grant[:250]]
    )
    assert [(span.label, span.coverage == 1) for span in repeated.spans] == [
        ("mit", False),
        ("mit", True),
    ]
    assert (repeated.spans[0].start, repeated.spans[0].stop) == (
        0,
        len(split_words(edited)),
    )
    assert out_of_order.labels == truncated.labels == []


def test_empty_table(spark):
    assert scan(spark, []) == []


def test_query_on_sample_data(spark):
    actual = index_by_id(queries.license_scan(spark, sample_dir("sf0.01")))
    for doc_id, text in read_sample_texts().items():
        mentions = find_expected_mentions(text)
        starts = [start for _, start in mentions]
        labels = sorted({label for label, _ in mentions})
        position_range = min(starts, default=None), max(starts, default=None)
        assert actual[doc_id][1:6] == (
            len(split_words(text)),
            len(mentions),
            *position_range,
            ",".join(labels),
        )
        assert ("cc-by-nc" in actual[doc_id].labels) == (
            "Licensed under CC BY-NC" in text
        )
