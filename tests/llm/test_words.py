from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from termweave.llm.batches import pack_binary, unpack_binary
from termweave.llm.words import WordBatch
from tests.llm.samples import words_of

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(["a", "a" * 8, "b", "\x00", "é", " ", "\n"])).map(
        "".join
    )
)


@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    indices = np.arange(len(batch))
    assert [word.decode() for word in batch.passages(indices, indices + 1)] == [
        w for t in texts for w in words_of(t)
    ]
    assert batch.counts.tolist() == [len(words_of(text)) for text in texts]


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(texts, width):
    windows = [
        words[i : i + width]
        for words in map(words_of, texts)
        for i in range(len(words))
    ]
    hashes = WordBatch(pa.array(texts, pa.string())).window_hashes(width)
    assert all(
        (windows[i] == windows[j]) == (hashes[i] == hashes[j])
        for i, j in combinations(range(len(hashes)), 2)
    )


def test_pack_binary_round_trip():
    values = np.arange(5, dtype=np.uint32)
    offsets = np.array([0, 2, 2, 5])
    packed = pack_binary(values, offsets)
    assert [
        array.tolist()
        for array in unpack_binary(
            pa.chunked_array([packed[1:], packed[:1]]), np.uint32
        )
    ] == [
        [2, 3, 4, 0, 1],
        [0, 0, 3, 5],
    ]
