import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from riskweir.llm.packets import pack, unpack
from riskweir.llm.tokens import (
    CHAR_CLASS_BYTE_TABLE,
    WORD_BYTE_TABLE,
    Tokens,
    iter_text_chunks,
)
from tests.llm.corpora import split_words

TEXTS = st.lists(st.none() | st.text("aaaaaaB9é😀\x00. \n", max_size=40), max_size=6)


@given(TEXTS)
def test_tokens_match_words_and_hash_without_collisions(texts):
    tokens = Tokens(pa.array(texts, pa.string()), WORD_BYTE_TABLE, lower_ascii=True)
    words = [word for text in texts for word in split_words(text)]
    assert tokens.strings().to_pylist() == words
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, tokens.hashes())))
        == len(set(words))
        == len(set(tokens.hashes()))
    )


def test_splits_letters_digits_and_punctuation_into_separate_tokens():
    text = "Café42###!? (x)"
    tokens = Tokens(pa.array([text]), CHAR_CLASS_BYTE_TABLE)
    assert tokens.strings().to_pylist() == re.findall(r"[^\W\d]+|\d+|#+|\S", text)


def test_chunks_cover_every_text_exactly_once():
    texts = pa.array(["a" * 10, None, "b" * 500, "", "c"])
    assert [(chunk.start, chunk.stop) for chunk in iter_text_chunks(texts, 100)] == [
        (0, 3),
        (3, 5),
    ]


@given(
    st.lists(
        st.tuples(
            *[
                st.sampled_from([0, 1, 2**32 - 1, 2**32, 2**64 - 1])
                | st.integers(0, 2**64 - 1)
            ]
            * 2
        )
    )
)
def test_pack_unpack_round_trip(pairs):
    for rows in (pairs, sorted(pairs) * 40):
        records = np.array(rows, np.uint64).reshape(-1, 2).T
        assert np.array_equal(unpack(pack(records)), records)
