"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is a document-partitioned table. A *segment* holds a few megabytes of whole texts, with word positions
numbered consecutively across them. It has one postings row per term and one row that lists its documents.
Building the index needs no shuffle, and even the most frequent term's postings are distributed as evenly as the corpus.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.llm.arrays import (
    group_offsets,
    chunk_slices,
    expand_groups,
    sorted_distinct,
)
from riskweir.llm.columns import lower_ascii, or_empty
from riskweir.llm.joins import stage_rows
from riskweir.llm.tokens import ALPHANUMERIC_BYTE_TABLE, Tokens, iter_text_chunks
from riskweir.sources.scratch import Stage, read_stages

SEGMENT_BYTES = 8 << 20
# Queries are broadcast in blocks of about this many words. Each block takes one scan of the index.
QUERY_BLOCK_WORDS = 2_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CANDIDATE_BATCH_SIZE = 1 << 20
# Two integers below this base are packed into a composite key that sorts like the pair.
_PAIR_KEY_BASE = 1 << 32

_DOCUMENTS_TYPE = pa.list_(pa.struct([("key", pa.int64()), ("n_words", pa.int64())]))
_INDEX_SCHEMA = "segment long, term string, positions array<int>, documents array<struct<key: long, n_words: long>>"
_PASSAGES_SCHEMA = "key long, query_id string, start long, end long, n_matches long"


class _Phrases(NamedTuple):
    """Encoded phrases. Phrase i spans ``lengths[i]`` ``words`` from ``starts[i]``, in query ``owners[i]``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    query_ids: pa.Array


class _Postings:
    """Postings lists for a subset of one segment's terms. Terms are identified by row index."""

    def __init__(self, position_lists: pa.ListArray):
        self.sizes = position_lists.value_lengths().to_numpy()
        self._bounds = group_offsets(self.sizes)
        # A sentinel entry for a nonexistent term keeps every binary search in bounds.
        self._entries = np.repeat(
            np.arange(len(position_lists) + 1) * _PAIR_KEY_BASE,
            np.append(self.sizes, 1),
        )
        self._entries[:-1] += position_lists.flatten().to_numpy()

    def occurrences(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``term_ids`` and the position of every occurrence of the given terms."""
        term_idx, offsets = expand_groups(self.sizes[term_ids])
        return (
            term_idx,
            self._entries[self._bounds[term_ids[term_idx]] + offsets] % _PAIR_KEY_BASE,
        )

    def next_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a sentinel past all positions if none."""
        next_entries = self._entries[
            np.searchsorted(self._entries, term_ids * _PAIR_KEY_BASE + positions)
        ]
        return np.minimum(next_entries - term_ids * _PAIR_KEY_BASE, _PAIR_KEY_BASE - 2)


def build_index(
    docs: DataFrame, *, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Index documents that have unique, non-null integer keys. Write the result to a table to reuse across searches."""
    texts_df = docs.select(
        F.col(key_col).cast("long").alias("key"), F.col(text_col).alias("text")
    )
    return texts_df.mapInArrow(partial(_index_segments, SEGMENT_BYTES), _INDEX_SCHEMA)


def indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return ``key`` and ``n_words`` for every document in the index."""
    return index_df.select(F.inline("documents"))


def find_passages(
    index_df: DataFrame,
    queries_df: DataFrame,
    *,
    window: int | None = None,
    slop: int = 0,
    id_col: str = "query_id",
    text_col: str = "text",
) -> DataFrame:
    """Return matching passages: ``key``, ``query_id`` (string), word range [``start``, ``end``) and ``n_matches``.

    Each query is a single phrase or, with ``window``, all of its n-grams of that length; a shorter query remains one
    phrase. A phrase matches where its words appear in order in one document with at most ``slop`` words in between.
    Overlapping matches of the same query are merged into a passage. A query with no words matches nothing, a null id
    is treated as an empty string, and rows that share an id form one query.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError("window must be positive, and slop must not be negative")
    tokenized_df = queries_df.select(
        or_empty(F.col(id_col).cast("string")).alias("query_id"),
        F.regexp_extract_all(
            lower_ascii(or_empty(text_col)), F.lit(_WORD_PATTERN), 0
        ).alias("words"),
    )
    with stage_rows(
        tokenized_df.filter("size(words) > 0").distinct(), words=F.sum(F.size("words"))
    ) as staged:
        n_blocks = math.ceil((staged.metrics["words"] or 1) / QUERY_BLOCK_WORDS)
        block_id = F.pmod(F.xxhash64("query_id", "words"), F.lit(n_blocks))
        return read_stages(
            [
                _search(index_df, staged.rows.filter(block_id == i), window, slop)
                for i in range(n_blocks)
            ]
        )


def _index_segments(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], segment_bytes):
            yield _index_segment(batch["key"][chunk], batch["text"][chunk])


def _index_segment(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build the index rows for one segment, identified by its first document key. The last row has a null term."""
    words, counts = [], []
    for chunk in iter_text_chunks(texts):
        tokens = Tokens(texts[chunk], ALPHANUMERIC_BYTE_TABLE, lower_ascii=True)
        words.append(tokens.strings())
        counts.append(tokens.counts)
    encoded = pa.concat_arrays(words).dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids * _PAIR_KEY_BASE + np.arange(len(term_ids))).astype(
        np.int32
    )
    offsets = group_offsets(np.bincount(term_ids, minlength=len(terms) + 1)).astype(
        np.int32
    )
    docs = pa.StructArray.from_arrays(
        [keys, np.concatenate(counts)], fields=list(_DOCUMENTS_TYPE.value_type)
    )
    return pa.record_batch(
        {
            "segment": pa.repeat(keys[0], len(terms) + 1),
            "term": pa.concat_arrays([terms, pa.nulls(1, pa.string())]),
            "positions": pa.ListArray.from_arrays(offsets, positions),
            "documents": pa.ListArray.from_arrays(
                np.repeat(np.int32([0, len(keys)]), [len(terms) + 1, 1]), docs
            ),
        }
    )


def _search(
    index_df: DataFrame, queries_df: DataFrame, window: int | None, slop: int
) -> Stage:
    """Search all segments for one block of queries. Postings are filtered to the query terms before the shuffle."""
    phrases_bc = index_df.sparkSession.sparkContext.broadcast(
        tuple(_build_phrases(queries_df.toArrow(), window))
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, _Phrases(*phrases_bc.value), slop)

    # Append the empty term so that the semi join keeps each segment's document list row.
    terms_df = queries_df.select(
        F.explode(F.array_append("words", "")).alias("wanted")
    ).distinct()
    postings_df = index_df.join(
        F.broadcast(terms_df), or_empty("term") == F.col("wanted"), "semi"
    )
    passages = stage_rows(
        postings_df.groupBy("segment").applyInArrow(search_segment, _PASSAGES_SCHEMA)
    )
    phrases_bc.destroy()
    return passages


def _build_phrases(queries: pa.Table, window: int | None) -> _Phrases:
    word_lists = queries["words"].combine_chunks()
    encoded = word_lists.flatten().dictionary_encode()
    ids = queries["query_id"].combine_chunks().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    offsets = group_offsets(word_lists.value_lengths().to_numpy()).tolist()
    phrases = [np.empty((0, 3), np.int32)]
    for query_idx, first, end in zip(ids.indices.to_pylist(), offsets, offsets[1:]):
        length = min(window or end - first, end - first)
        phrase_starts = {
            word_ids[start : start + length].tobytes(): start
            for start in range(first, end - length + 1)
        }
        phrases.append(
            np.int32([(start, length, query_idx) for start in phrase_starts.values()])
        )
    return _Phrases(
        encoded.dictionary, word_ids, *np.concatenate(phrases).T, ids.dictionary
    )


def _search_segment(rows: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    documents = rows["documents"].combine_chunks().flatten()
    doc_offsets = group_offsets(documents.field("n_words").to_numpy())
    postings = _Postings(rows["positions"].combine_chunks())
    term_ids = (
        pc.index_in(phrases.vocabulary, rows["term"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    term_ids = term_ids[phrases.words]
    missing_cumsum = group_offsets(term_ids < 0)
    has_all_terms = (
        missing_cumsum[phrases.starts]
        == missing_cumsum[phrases.starts + phrases.lengths]
    )
    matches = [np.empty((3, 0), np.int64)]
    for length in np.unique(phrases.lengths[has_all_terms]):
        candidates = np.flatnonzero(has_all_terms & (phrases.lengths == length))
        term_matrix = term_ids[phrases.starts[candidates, None] + np.arange(length)]
        for chunk in chunk_slices(
            postings.sizes[term_matrix].min(axis=1), _CANDIDATE_BATCH_SIZE // (slop + 1)
        ):
            phrase_idx, start, end = _intersect_postings(
                postings, term_matrix[chunk], slop
            )
            within_doc = (
                end <= doc_offsets[np.searchsorted(doc_offsets, start, side="right")]
            )
            matches.append(
                np.stack([phrases.owners[candidates[chunk][phrase_idx]], start, end])[
                    :, within_doc
                ]
            )
    query_idx, start, end, n_matches = _merge_overlapping_matches(
        *np.concatenate(matches, axis=1)
    )
    doc_idx = np.searchsorted(doc_offsets, start, side="right") - 1
    return pa.table(
        {
            "key": documents.field("key").take(doc_idx),
            "query_id": phrases.query_ids.take(query_idx),
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
            "n_matches": n_matches,
        }
    )


def _intersect_postings(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and end of every match of ``phrases``, a matrix of term ids with one phrase per row.

    Candidate starts are the rarest term's positions minus its offset in the phrase. The remaining terms filter them
    in ascending order of frequency, so long postings lists are only probed for the few remaining candidates.
    """
    rarest, *other_offsets = np.argsort(
        postings.sizes[phrases], axis=1, kind="stable"
    ).T
    row, position = postings.occurrences(phrases[np.arange(len(phrases)), rarest])
    starts = (position - rarest[row])[:, None] - np.arange(slop + 1)
    row, start = np.divmod(
        sorted_distinct((row[:, None] * _PAIR_KEY_BASE + starts)[starts >= 0]),
        _PAIR_KEY_BASE,
    )
    for offsets in other_offsets:
        expected = start + offsets[row]
        within_slop = (
            postings.next_from(phrases[row, offsets[row]], expected) <= expected + slop
        )
        row, start = row[within_slop], start[within_slop]
    if not slop:
        return row, start, start + phrases.shape[1]
    end = start
    for term_ids in phrases[row].T:
        end = postings.next_from(term_ids, end) + 1
    is_match = (postings.next_from(phrases[row, 0], start) == start) & (
        end - start <= phrases.shape[1] + slop
    )
    return row[is_match], start[is_match], end[is_match]


def _merge_overlapping_matches(
    query_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping matches per query and return each passage's query index, start, end and match count."""
    order = np.argsort(query_idx * _PAIR_KEY_BASE + start)
    starts = (query_idx * _PAIR_KEY_BASE + start)[order]
    max_ends = np.maximum.accumulate((query_idx * _PAIR_KEY_BASE + end)[order])
    first_idx = np.flatnonzero(starts >= np.append(0, max_ends)[:-1])
    counts = np.diff(first_idx, append=len(order))
    return (
        starts[first_idx] // _PAIR_KEY_BASE,
        starts[first_idx] % _PAIR_KEY_BASE,
        max_ends[first_idx + counts - 1] % _PAIR_KEY_BASE,
        counts,
    )
