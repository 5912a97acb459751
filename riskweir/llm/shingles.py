"""Word n-gram (shingle) sets: MinHash signatures, intersection sizes, and counts of n-grams exclusive to one text.

Words are split on ASCII whitespace, with A to Z lower-cased, and n-grams are compared by their 64-bit hashes.
A text with fewer than n words is padded to a single n-gram, so all texts with no words have the same set.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.llm.arrays import (
    group_offsets,
    chunk_slices,
    expand_groups,
    grouping_order,
    hash_columns,
    mix64,
    sorted_distinct,
)
from riskweir.llm.packets import Exchange, Packet, emit_packets, iter_shard_batches
from riskweir.llm.tokens import WORD_BYTE_TABLE, Tokens, iter_text_chunks

SIGNATURE_TYPE = pa.struct(
    [
        ("fingerprint", pa.binary()),
        ("grams", pa.int64()),
        ("buckets", pa.list_(pa.int64())),
    ]
)

_MATRIX_CELLS = 1 << 22
_NGRAM_BLOCK_BYTES = 6 << 20


def hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes in text order, and the n-gram count of each text (always at least one)."""
    tokens = Tokens(texts, WORD_BYTE_TABLE, lower_ascii=True)
    lengths = np.maximum(tokens.counts, words)
    padded = np.insert(
        tokens.hashes(), np.repeat(tokens.bounds[1:], lengths - tokens.counts), 0
    )
    count = len(padded) - words + 1
    hashes = hash_columns((padded[i : i + count] for i in range(words)), count)
    cross_boundary_idx = group_offsets(lengths)[1:-1, None] - np.arange(1, words)
    return np.delete(hashes, cross_boundary_idx.ravel()), lengths - words + 1


def compute_minhash_signatures(
    texts: pa.Array, words: int, n_bands: int, rows_per_band: int
) -> pa.Array:
    """Compute each text's 128-bit fingerprint, n-gram count (including duplicates) and MinHash band hashes."""
    shingles, counts = hash_shingles(texts, words)
    starts = group_offsets(counts)[:-1]
    shingles32 = shingles.astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = (
        mix64(np.arange(1, n_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.array(
        [
            np.minimum.reduceat(shingles32 * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    band_ids = np.tile(np.arange(n_bands, dtype=np.uint64), len(texts))
    buckets = hash_columns(
        [band_ids, *minhashes.T.reshape(-1, rows_per_band).T], len(band_ids)
    )
    fingerprints = np.column_stack(
        [np.add.reduceat(shingles, starts), np.add.reduceat(mix64(~shingles), starts)]
    )
    fields = [
        pa.array([row.tobytes() for row in fingerprints], pa.binary()),
        pa.array(counts),
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * n_bands, buckets.view(np.int64)
        ),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(SIGNATURE_TYPE))


def compute_ngram_overlaps(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count, and the intersection size for every (left, right) pair."""
    shingles, counts = _hash_shingles_in_chunks(texts, words)
    ngram_ids = np.unique(shingles, return_inverse=True)[1]
    ngram_ids, text_idx = np.divmod(
        sorted_distinct(ngram_ids * len(texts) + expand_groups(counts)[0]), len(texts)
    )
    doc_freq = np.bincount(ngram_ids)
    shared_text_idx = text_idx[doc_freq[ngram_ids] > 1]
    doc_freq = doc_freq[doc_freq > 1]
    offsets = group_offsets(doc_freq)
    overlaps = np.zeros((len(left), len(right)))
    for chunk in chunk_slices(np.full(len(doc_freq), len(texts)), _MATRIX_CELLS):
        incidence = np.zeros((len(texts), chunk.stop - chunk.start), np.float32)
        incidence[
            shared_text_idx[offsets[chunk.start] : offsets[chunk.stop]],
            expand_groups(doc_freq[chunk])[0],
        ] = 1
        overlaps += incidence[left] @ incidence[right].T
    return np.bincount(text_idx), overlaps


def count_exclusive_ngrams(df: DataFrame, words: int, total_ngrams: int) -> DataFrame:
    """Given ``key`` and ``text`` columns, count the n-grams exclusive to each key as ``private``."""
    exchange = Exchange.sized(df.sparkSession, total_ngrams)
    packets_df = exchange.deliver(
        emit_packets(
            df.select("key", "text"), partial(_send_ngram_owners, exchange, words)
        )
    )
    counts_df = packets_df.mapInArrow(
        _count_single_owner_ngrams, "key long, private long"
    )
    return counts_df.groupBy("key").agg(F.sum("private").alias("private"))


def _hash_shingles_in_chunks(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        map(
            np.concatenate,
            zip(
                *(
                    hash_shingles(texts[chunk], words)
                    for chunk in iter_text_chunks(texts)
                )
            ),
        )
    )


def _merge_ngram_owners(records: np.ndarray) -> np.ndarray:
    """Reduce (key, n-gram, is_shared) records to one per n-gram, flagging n-grams that occur in multiple texts."""
    order, group_starts = grouping_order(records[1])
    keys, ngrams, is_shared = records.take(order, axis=1)
    keys_differ = np.minimum.reduceat(keys, group_starts) != np.maximum.reduceat(
        keys, group_starts
    )
    return np.vstack(
        [
            keys[group_starts],
            ngrams[group_starts],
            np.maximum.reduceat(is_shared, group_starts) | keys_differ,
        ]
    )


def _send_ngram_owners(
    exchange: Exchange, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Packet]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _NGRAM_BLOCK_BYTES):
            ngrams, counts = _hash_shingles_in_chunks(batch["text"][chunk], words)
            keys = batch["key"][chunk].to_numpy().view(np.uint64).repeat(counts)
            records = _merge_ngram_owners(
                np.vstack([keys, ngrams, np.zeros_like(ngrams)])
            )
            yield from exchange.send(0, records, exchange.shard_of(records[1]))


def _count_single_owner_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in iter_shard_batches(batches):
        records = np.empty((3, 0), np.uint64)
        for _, new_records in shard_batches:
            records = _merge_ngram_owners(np.hstack([records, new_records]))
        keys, counts = np.unique(records[0][records[2] == 0], return_counts=True)
        yield pa.record_batch({"key": keys.view(np.int64), "private": counts})
