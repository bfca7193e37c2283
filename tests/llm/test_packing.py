import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termweave.llm import queries
from termweave.llm.batches import BATCH_BYTES_CONF
from termweave.llm.packing import assemble_sequences, pack_documents
from termweave.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    reduce_by_dominance,
)
from termweave.llm.token_ids import Encoder
from tests.llm.samples import EDGE_CASE_TEXTS, prose, read_sample_texts, table
from tests.support import assert_same_rows, sample_dir

LENGTHS = st.lists(st.integers(1, 20) | st.integers(5, 11), max_size=9)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "the",
    "'s",
    "7",
    "?",
    "é",
    "😀",
    "<|endoftext|>",
]


@cache
def tokenizer_and_encoder(name=queries.TOKENIZER_FILE):
    path = os.path.join(os.path.dirname(queries.resolve_tokenizer_path()), name)
    return Tokenizer.from_file(path), Encoder(Path(path).read_text())


def encode_text(text, name=queries.TOKENIZER_FILE):
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def split_token_chunks(text, capacity):
    ids = [*encode_text(text), 2]
    stops = range(len(ids), 0, -capacity)[::-1]
    return [
        (max(stop - capacity, 0), np.array(ids[max(stop - capacity, 0) : stop], "<u4"))
        for stop in stops
    ]


@cache
def fewest_sequences(lengths, loads=(), capacity=20):
    if not lengths:
        return len(loads)
    candidates = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        fewest_sequences(lengths[1:], tuple(sorted(option)))
        for option in candidates
        if max(option) <= capacity
    )


def check_sequence_loads(placements, capacity):
    """Return the sorted token counts per sequence.

    Assert that the ``(sequence, offset, length)`` placements are contiguous and fit within ``capacity``.
    """
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert max(loads.values(), default=0) <= capacity
    return sorted(loads.values())


def expand_placements(runs):
    return [
        (run.first_sequence + i, run.offset + j * run.length, run.length)
        for run in runs
        for i in range(run.n_sequences)
        for j in range(run.n_each)
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer(name, texts):
    ids, offsets = tokenizer_and_encoder(name)[1].encode(pa.array(texts, pa.string()))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        encode_text(text, name) for text in texts
    ]


def test_encoder_matches_tokenizer_on_unicode_scripts_and_long_whitespace():
    unicode_text = "".join(
        f"{chr(code)}'s "
        for code in range(0, 0x20000, 3)
        if not 0xD800 <= code < 0xE000
    )
    for text in (unicode_text, " " * 1_100_000 + "a"):
        assert tokenizer_and_encoder()[1].encode(pa.array([text]))[
            0
        ].tolist() == encode_text(text)


@settings(deadline=None, max_examples=600)
@given(LENGTHS)
def test_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = reduce_by_dominance(Counter(lengths), 20)
    assert sum(n for _, n in fixed) + fewest_sequences(
        tuple(remaining.elements())
    ) == fewest_sequences(tuple(lengths))


@given(st.lists(st.integers(1, 20), max_size=60))
def test_runs_match_naive_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 20), default=0)
        loads = sorted(
            (
                Counter(loads) - Counter([best_load]) + Counter([best_load + length])
            ).elements()
        )
    assert (
        check_sequence_loads(
            expand_placements(best_fit_decreasing(Counter(lengths), 20)), 20
        )
        == loads
    )
    placements = expand_placements(plan_packing(Counter(lengths), 20))
    assert sum(check_sequence_loads(placements, 20)) == sum(lengths)
    assert Counter(length for _, _, length in placements) == Counter(lengths)


def test_reduction_selects_dominant_triple():
    assert reduce_by_dominance({8: 1, 6: 1, 5: 3}, 20)[0][0] == ([8, 6, 5], 1)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(5)
    histogram = {length: rng.randrange(10**11) for length in range(1, 257)}
    runs = plan_packing(histogram, 256)
    assert len(runs) < 5000
    assert sum(run.n_sequences * run.n_each for run in runs) == sum(histogram.values())


def test_packs_all_rows_including_edge_cases(spark, as_if_large, configure):
    configure({BATCH_BYTES_CONF: "500"})
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *["same length"] * 70,
        *(" ".join(prose(rng, rng.randrange(40))) for _ in range(120)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = (
        table(spark, rows)
        .repartition(4)
        .withColumns({"length": F.lit("mine"), "ids": F.lit(1)})
    )
    chunks = pack_documents(docs, queries.resolve_tokenizer_path(), capacity=64)
    expected = [
        (doc_id, chunk_index, start, len(ids), ids.tobytes())
        for doc_id, text in rows
        for chunk_index, (start, ids) in enumerate(split_token_chunks(text, 64))
    ]
    assert_same_rows(chunks.drop("sequence_id", "offset"), expected)
    check_sequence_loads(chunks.select("sequence_id", "offset", "length").collect(), 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks.collect()
    )


def test_empty_table(spark):
    assert (
        pack_documents(table(spark, []), queries.resolve_tokenizer_path()).collect()
        == []
    )


def test_query_on_sample_data(spark):
    chunks = queries.best_fit_packing(spark, sample_dir("sf0.01"))
    expected = [
        (doc_id, chunk_index, start, len(ids), zlib.crc32(ids.tobytes()))
        for doc_id, text in read_sample_texts().items()
        for chunk_index, (start, ids) in enumerate(split_token_chunks(text, 1024))
    ]
    assert_same_rows(chunks.drop("sequence_id", "offset"), expected)
    loads = check_sequence_loads(
        chunks.select("sequence_id", "offset", "length").collect(), 1024
    )
    assert len(loads) <= 1.01 * sum(loads) / 1024
