from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskweir.llm import katz
from riskweir.llm.arrays import KeyIndex, apply_blockwise
from riskweir.llm.packets import NO_SHARD, Exchange, unpack

# Boundary values for packing two, three or four word codes into 64 bits.
CODES = st.sampled_from(
    [0, 1, 2**16 - 1, 2**16, 2**21 - 1, 2**21, 2**32 - 1, 2**32, 2**63, 2**64 - 1]
)


@given(
    st.integers(1, 4), st.lists(st.tuples(st.sampled_from([1, 2, 2**40]), *[CODES] * 4))
)
def test_merges_duplicate_ngrams_for_any_code_width(n, rows):
    rows, expected = [row[: 1 + n] for row in rows + rows[::2]], Counter()
    for count, *words in rows:
        expected[tuple(words)] += count
    merged = katz.merge_ngram_counts(np.array(rows, np.uint64).reshape(-1, 1 + n).T)
    assert sorted(
        (tuple(words), count) for count, *words in merged.T.tolist()
    ) == sorted(expected.items())


def test_ngrams_of_frequent_words_are_grouped_by_suffix():
    merged = katz.merge_ngram_counts(
        np.array([(1, *words) for words in product(range(4), repeat=3)], np.uint64).T
    )
    assert [len(list(group)) for _, group in groupby(merged[2:].T.tolist())] == [4] * 16


@pytest.mark.parametrize("size", [0, 1, 100_000])
def test_key_index_finds_only_indexed_keys(size):
    lookup_keys = np.append(
        np.random.default_rng(1).integers(1, 2**64, 200_000, np.uint64), np.uint64(0)
    )
    for keys in (lookup_keys, lookup_keys[::-1]):
        assert np.array_equal(
            apply_blockwise(KeyIndex(keys[:size]).places, keys),
            np.minimum(np.arange(len(keys)), size),
        )


@pytest.mark.parametrize("fan_out", [2, 4])
def test_exchange_preserves_order_and_drops_only_records_without_a_shard(fan_out):
    records = np.arange(20_000, dtype=np.uint64).reshape(2, -1) ** 3
    shards = np.resize([2, NO_SHARD, 0, 3, 1], 10_000)
    packets = list(Exchange(4, 1, fan_out).send(0, records, shards))
    shards_per_packet = 4 // fan_out
    assert [packet.shard for packet in packets] == [*range(0, 4, shards_per_packet)]
    for packet in packets:
        assert np.array_equal(
            unpack(packet.payload)[:2],
            records[:, shards // shards_per_packet * shards_per_packet == packet.shard],
        )
