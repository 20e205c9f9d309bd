"""Tests for vectorised word hashing against pure-Python tokenisation."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.words import CHUNK_BYTES, RollingHash, Words, text_chunks

TEXT_FRAGMENTS = ["a", "B", "é", "É", "7", " ", "\n", "!", "—", "😀", "x" * 7, "y" * 31]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=5
    )
)
def test_hashes_match_if_and_only_if_words_match(texts):
    expected = [re.findall(r"[^ \n!—]+", text.lower()) for text in texts]
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    assert words.counts.tolist() == list(map(len, expected))
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )


def test_rolling_hash_is_position_independent():
    hashes = RollingHash(20).windows(
        np.array([1, 2, 3, 9, 1, 2, 3, 2, 1], np.uint64), 3
    )
    assert hashes[0] == hashes[4] and len(set(hashes)) == len(hashes) - 1 == 6


def test_chunking_preserves_order_without_splitting_texts():
    texts = ["", "a" * (3 * CHUNK_BYTES), "", "b", "c" * CHUNK_BYTES, ""]
    assert [
        text for chunk in text_chunks(pa.array(texts)) for text in chunk.to_pylist()
    ] == texts
