"""Text scoring with a Katz backoff n-gram model that is trained, stored and queried in shards.

Each order is a Parquet table, sharded by context so that a single task can normalise a context. To score a token, its
n-gram is routed to that shard. On a miss, the shard applies the backoff weight and forwards the n-gram's suffix to the
next lower order. The shard count scales with the corpus size, and a task holds one shard at a time.

The *head* of an order is a bounded set of its most frequent n-grams. It is broadcast for map-side lookups. As contexts
of the next order, its n-grams are split across all shards to avoid hot keys.

Texts are tokenised on ASCII whitespace, with A to Z lower-cased and one end token appended. The most frequent words
are encoded by rank to keep shuffles small, and all others by a 63-bit hash.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.llm import katz
from riskweir.llm.arrays import (
    GOLDEN_GAMMA,
    KeyIndex,
    apply_blockwise,
    group_offsets,
    grouping_order,
    mix64,
    run_starts,
)
from riskweir.llm.joins import stage_rows, with_keys
from riskweir.llm.packets import (
    BATCH_BYTES,
    FAN_OUT,
    NO_SHARD,
    SHARD_RECORDS,
    Exchange,
    ShardBatches,
    Packet,
    emit_packets,
    pack,
    packet_settings,
    iter_shard_batches,
    process_shards,
    stage_packets,
)
from riskweir.llm.tokens import WORD_BYTE_TABLE, Tokens, iter_text_chunks
from riskweir.sources import files
from riskweir.sources.scratch import Stage, read_stages

# Packet kinds and their record fields. The kinds that make up a shard's model table sort first.
_KIND_CONTEXTS = 0  # number of continuations, count, backoff weight, words
_KIND_CONTINUATIONS = 1  # last word, count
_KIND_PARTIAL_COUNTS = 2  # count, words
_KIND_MERGED_COUNTS = (
    3  # denominator and count of the suffix at the next lower order, count, words
)
_KIND_LOOKUPS = 4  # document, words
_KIND_RARE_WORDS = 5  # document, word
_KIND_BASE_SUMS = 6  # document, tokens, known tokens, cost under the base model
_KIND_COST_SUMS = 7  # document, cost under the model
_KIND_FREQUENCIES = 8  # count, number of n-grams with that count
_KIND_HEAD_NGRAMS = 9  # key, count
_KIND_HEAD_CONTEXTS = (
    10  # key, one shard's three partial sums for normalising the context
)

_METADATA_FILE = "_model.json"
_HASHED = _BOUNDARY = np.uint64(1 << 63)
_BYTES_PER_TOKEN = 6
# Costs are pre-aggregated per document before the shuffle and reduced incrementally, so they need fewer shards.
_SHARDS_PER_SCORE_REDUCER = 16
# Shuffling a table writes a second copy to disk, so the largest table is shuffled in up to this many shard ranges.
_MAX_SHARD_RANGES = 4
# A cost is a negative log10 probability, encoded as a fixed-point integer in these units.
_COST_UNIT = 2.0**-24
_BASE_UNIT = 2.0**-32


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These do not affect scores."""

    shard_tokens: int = SHARD_RECORDS
    head_size: int = 1 << 20
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class _Vocabulary:
    """Broadcast hashes and counts of the most frequent words, ordered by rank."""

    shared: Broadcast

    @cached_property
    def _ranks(self) -> KeyIndex:
        return KeyIndex(self.shared.value[0])

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self._ranks.places(hashes)
        return np.where(
            ranks == len(self.shared.value[0]), hashes, ranks.view(np.uint64)
        )

    def records(self, texts: pa.Array, labels: np.ndarray, n: int) -> np.ndarray:
        """Return one record per token: its text's label and the n-gram ending in it, left-padded with boundary tokens."""
        encoded_chunks, counts = [], []
        for chunk in iter_text_chunks(texts):
            tokens = Tokens(texts[chunk], WORD_BYTE_TABLE, lower_ascii=True)
            encoded_chunks.append(
                self.encode(
                    np.insert(tokens.hashes() | _HASHED, tokens.bounds[1:], _BOUNDARY)
                )
            )
            counts.append(tokens.counts + 1)
        counts = np.concatenate(counts)
        records = np.empty((1 + n, counts.sum()), np.uint64)
        records[0] = labels.repeat(counts)
        ngrams = records[1:]
        token_ids = np.concatenate(encoded_chunks, out=records[-1])
        for prev_words, next_words in zip(ngrams[-2::-1], ngrams[::-1]):
            prev_words[1:] = next_words[:-1]
            prev_words[group_offsets(counts)[:-1]] = token_ids[-1]
        return records


@dataclass(frozen=True)
class _OrderState:
    """State for one n-gram order that is shared with every task."""

    n: int
    exchange: Exchange
    discounts: np.ndarray
    shared: Broadcast

    @cached_property
    def head(self) -> katz.NgramTable:
        return katz.NgramTable(katz.NgramEntries(*self.shared.value), self.discounts)

    def is_in_head(self, ngrams: np.ndarray) -> np.ndarray:
        return apply_blockwise(lambda block: self.head.counts(block) > 0, ngrams)

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        return _assign_ngram_shards(self.exchange, self.head.contexts, ngrams)

    def with_table(
        self, loads: ShardBatches
    ) -> Iterator[tuple[katz.NgramTable, int, np.ndarray]]:
        """Build a shard's table from its leading batches and yield it with each remaining batch."""
        table_records = {
            _KIND_CONTEXTS: np.empty((2 + self.n, 0), np.uint64),
            _KIND_CONTINUATIONS: np.empty((2, 0), np.uint64),
        }
        table = None
        for kind, records in loads:
            if kind in table_records:
                table_records[kind] = records
            else:
                table = table or self._table(
                    table_records.pop(_KIND_CONTEXTS),
                    table_records.pop(_KIND_CONTINUATIONS),
                )
                yield table, kind, records

    def _table(
        self, contexts: np.ndarray, continuations: np.ndarray
    ) -> katz.NgramTable:
        head = katz.NgramEntries(*self.shared.value)
        keys = apply_blockwise(katz.keys_of, contexts[3:])
        head_indices = apply_blockwise(self.head.contexts.places, keys)
        sizes = contexts[0].view(np.int64)
        is_local = head_indices == len(head.contexts)
        context_indices = np.where(
            is_local, np.cumsum(is_local) - 1, np.count_nonzero(is_local) + head_indices
        ).astype(np.int32)
        entries = katz.NgramEntries(
            grams=np.repeat(apply_blockwise(katz.stems, keys), sizes)
            + continuations[0],
            counts=continuations[1].astype(float),
            contexts=np.append(keys[is_local], head.contexts),
            totals=np.append(contexts[1][is_local], head.totals),
            backoffs=np.append(contexts[2].view(float)[is_local], head.backoffs),
        )
        return katz.NgramTable(entries, self.discounts, context_indices.repeat(sizes))


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model fitted on ``train_tokens`` tokens, of which ``train_types`` are distinct."""

    train_tokens: int
    train_types: int
    vocabulary: _Vocabulary
    orders: tuple[_OrderState, ...] = ()
    tables: tuple[DataFrame, ...] = ()
    scratch: tuple[Stage, ...] = ()

    def save(self, path: str) -> None:
        """Write the model tables and metadata to a new directory."""
        for order, table in zip(self.orders, self.tables):
            table.write.parquet(f"{path}/order={order.n}")
        metadata = {
            "train_tokens": self.train_tokens,
            "train_types": self.train_types,
            "exchange": asdict(self.orders[0].exchange),
            "discounts": [order.discounts.tolist() for order in self.orders],
        }
        files.RunFileManager(self.tables[0].sparkSession).publish_text(
            f"{path}/{_METADATA_FILE}", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        model = cls(
            metadata["train_tokens"], metadata["train_types"], _empty_vocabulary(spark)
        )
        for n, discounts in enumerate(metadata["discounts"], start=1):
            table = spark.read.parquet(f"{path}/order={n}")
            model = _add_next_order(
                model, table, Exchange(**metadata["exchange"]), np.array(discounts)
            )
        return model

    def discard(self) -> None:
        """Release the scratch storage backing a fitted model. Previously computed scores remain readable."""
        for stage in self.scratch:
            stage.discard()


def fit_katz(
    docs: DataFrame,
    *,
    order: int = 3,
    min_count: int = 1,
    sizing: PartitionConfig = PartitionConfig(),
    text_col: str = "text",
) -> KatzModel:
    """Fit a Katz backoff model on all texts, one order at a time from unigrams up to ``order``.

    By default the model keeps every observed n-gram. A higher ``min_count`` prunes trigrams and above: an n-gram below
    the threshold still counts towards its context total, but all its mass goes to the backoff weight. The mass
    discounted from the unigrams is the out-of-vocabulary probability, which is 1 if there are no texts.
    """
    if order < 1 or min_count < 1:
        raise ValueError("order and min_count must be positive")
    texts = docs.select(F.col(text_col).alias("text"))
    spark = docs.sparkSession
    exchange = _create_exchange(texts, sizing)
    model = KatzModel(0, 0, _empty_vocabulary(spark))
    hot_threshold = math.inf
    for n in range(1, order + 1):
        hot_contexts = spark.sparkContext.broadcast(_hot_contexts(model, hot_threshold))
        cutoff = min_count if n > 2 else 1
        lower, lower_table = (
            (model.orders[-1], _filter_model_packets(model.tables[-1]))
            if model.orders
            else (None, None)
        )
        partial_counts = exchange.deliver(
            emit_packets(
                texts, partial(_count_ngrams, exchange, model.vocabulary, lower)
            ),
            lower_table,
        )
        with stage_packets(
            process_shards(
                partial_counts,
                partial(_merge_shard_counts, exchange, lower, hot_contexts, cutoff),
            )
        ) as merged:
            counts, frequencies = _collect_sums_by_key(
                exchange, merged.rows, _KIND_FREQUENCIES, 1
            )
            if not lower:
                model = replace(
                    model,
                    train_tokens=int(counts @ frequencies),
                    train_types=int(frequencies.sum()),
                )
                # Fewer than head_size n-grams can exceed this threshold.
                hot_threshold = max(
                    sizing.shard_tokens / 8, model.train_tokens / sizing.head_size
                )
            head_count = (
                hot_threshold
                if lower
                else _top_k_count_threshold(counts, frequencies, sizing.head_size)
            )
            discounts = katz.good_turing_discounts(
                dict(zip(counts.tolist(), frequencies)), cutoff
            )
            ngrams = merged.rows.where(F.col("kind") == _KIND_MERGED_COUNTS)
            estimate = partial(
                _estimate_shard, lower, discounts, hot_contexts, head_count
            )
            shard_filters = (
                _shard_range_filters(spark, exchange)
                if n == order
                else exchange.parts(1)
            )
            range_exchange = exchange.with_fewer_tasks(spark, len(shard_filters))
            table_stages = [
                _process_shard_range(range_exchange, estimate, shard_filter, ngrams)
                for shard_filter in shard_filters
            ]
        model = _add_next_order(
            replace(model, scratch=(*model.scratch, *table_stages)),
            read_stages(table_stages),
            exchange,
            discounts,
        )
    return model


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    *,
    waves: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the text, including its end token. ``base_score`` is the same under a unigram
    model with add-0.5 smoothing, so the difference measures the contribution of word order. ``n_known`` counts the
    tokens seen in training. A null or empty text consists of the end token only. Documents are scored in ``waves``
    sequential passes, which reduces peak scratch usage but rereads the model tables on each pass.
    """
    keyed = with_keys(docs, id_col, text_col)
    texts = keyed.once.select("key", "text")
    wave_id = F.pmod(F.xxhash64("key"), F.lit(waves))
    doc_scores = read_stages(
        [_score(texts.where(wave_id == i), model) for i in range(waves)]
    )
    scored = keyed.rows.select("key", "doc_id").join(doc_scores, "key").drop("key")
    return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _create_exchange(texts: DataFrame, sizing: PartitionConfig) -> Exchange:
    estimated_tokens = texts.agg(
        F.expr(f"count(*) + ifnull(sum(octet_length(text)), 0) / {_BYTES_PER_TOKEN}")
    ).first()[0]
    return Exchange.sized(
        texts.sparkSession, estimated_tokens, sizing.shard_tokens, sizing.fan_out
    )


def _shard_range_filters(spark: SparkSession, exchange: Exchange) -> list[Column]:
    """Return filters for shard ranges to shuffle sequentially, each large enough to keep all cores busy."""
    return exchange.parts(
        min(
            max(1, exchange.shards // (2 * spark.sparkContext.defaultParallelism)),
            _MAX_SHARD_RANGES,
        )
    )


def _process_shard_range(
    exchange: Exchange,
    handler: Callable[[int, ShardBatches], Iterator[Packet]],
    shard_filter: Column,
    *packet_dfs: DataFrame,
) -> Stage:
    """Shuffle the stored packets matching ``shard_filter``, run ``handler`` on each shard and stage the output."""
    shuffled = exchange.deliver(
        *(df.where(shard_filter).coalesce(exchange.tasks) for df in packet_dfs)
    )
    return stage_packets(process_shards(shuffled, handler))


def _empty_vocabulary(spark: SparkSession) -> _Vocabulary:
    return _Vocabulary(
        spark.sparkContext.broadcast((np.empty(0, np.uint64), np.empty(0)))
    )


def _add_next_order(
    model: KatzModel, table: DataFrame, exchange: Exchange, discounts: np.ndarray
) -> KatzModel:
    """Add the next order's table and broadcast its head. The unigram head also serves as the vocabulary."""
    broadcast = table.sparkSession.sparkContext.broadcast
    head = _read_head(exchange, table)
    vocabulary = model.vocabulary
    if not model.orders:
        vocabulary = _Vocabulary(broadcast((head.grams, head.counts)))
        head = head._replace(grams=np.arange(len(head.grams), dtype=np.uint64))
    order = _OrderState(
        len(model.orders) + 1, exchange, discounts, broadcast(tuple(head))
    )
    return replace(
        model,
        vocabulary=vocabulary,
        orders=(*model.orders, order),
        tables=(*model.tables, table),
    )


def _hot_contexts(model: KatzModel, hot_threshold: float) -> np.ndarray:
    """Return the context keys that the next order splits across shards: start of text and the most frequent n-grams."""
    (ranks,) = np.nonzero(model.vocabulary.shared.value[0] == _BOUNDARY)
    start_key = katz.keys_of(
        np.full(
            (len(model.orders), 1), ranks[0] if len(ranks) else _BOUNDARY, np.uint64
        )
    )
    if not model.orders:
        return start_key
    head = katz.NgramEntries(*model.orders[-1].shared.value)
    return np.union1d(start_key, head.grams[head.counts > hot_threshold])


def _filter_model_packets(table: DataFrame) -> DataFrame:
    return table.where(F.col("kind").isin(_KIND_CONTEXTS, _KIND_CONTINUATIONS))


def _collect_sums_by_key(
    exchange: Exchange, packets: DataFrame, kind: int, num_values: int
) -> list[np.ndarray]:
    """Aggregate one kind of stats packet by key, returning the sorted keys followed by ``num_values`` arrays of sums."""
    value_cols = [f"value{i}" for i in range(num_values)]

    def unpack_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in iter_shard_batches(batches):
            for _, records in shard_batches:
                yield pa.record_batch(
                    [records[0].view(np.int64), *records[1:].view(float)],
                    names=["key", *value_cols],
                )

    num_tasks = exchange.with_fewer_tasks(
        packets.sparkSession, _SHARDS_PER_SCORE_REDUCER
    ).tasks
    stats_packets = packets.where(F.col("kind") == kind).coalesce(num_tasks)
    rows = stats_packets.mapInArrow(
        unpack_stats, f"key long, {' double, '.join(value_cols)} double"
    )
    with packet_settings(packets.sparkSession):
        aggregated = rows.groupBy("key").sum(*value_cols).toArrow()
    keys, *sums = (column.to_numpy() for column in aggregated.sort_by("key").columns)
    return [keys.view(np.uint64), *sums]


def _top_k_count_threshold(counts: np.ndarray, frequencies: np.ndarray, k: int) -> int:
    """Return the lowest count that at most ``k`` n-grams exceed."""
    return int(counts[np.cumsum(frequencies[::-1])[::-1] > k].max(initial=0))


def _read_head(exchange: Exchange, table: DataFrame) -> katz.NgramEntries:
    ngrams, counts = _collect_sums_by_key(exchange, table, _KIND_HEAD_NGRAMS, 1)
    contexts, *sums = _collect_sums_by_key(exchange, table, _KIND_HEAD_CONTEXTS, 3)
    by_rank = np.argsort(-counts, kind="stable")
    return katz.NgramEntries(
        ngrams[by_rank], counts[by_rank], contexts, *katz.normalise(*sums)
    )


def _score(texts: DataFrame, model: KatzModel) -> Stage:
    """Look up each token, backing off from the highest order to the lowest, and sum the costs per document."""
    exchange = model.orders[0].exchange
    base_total = model.train_tokens + 0.5 * (model.train_types + 1)
    pending = emit_packets(
        texts,
        partial(_emit_initial_lookups, model.vocabulary, model.orders, base_total),
    )
    result_stages = []
    shard_filters = _shard_range_filters(texts.sparkSession, exchange)
    range_exchange = exchange.with_fewer_tasks(texts.sparkSession, len(shard_filters))
    for n in range(len(model.orders), 0, -1):
        table, resolve = _filter_model_packets(model.tables[n - 1]), partial(
            _resolve_lookups, model.orders[:n], base_total
        )
        if n < len(model.orders):
            order_stages = [
                _process_shard_range(
                    range_exchange, resolve, F.lit(True), pending, table
                )
            ]
        elif len(shard_filters) > 1:
            with stage_packets(pending) as lookups:
                order_stages = [
                    _process_shard_range(
                        range_exchange, resolve, shard_filter, lookups.rows, table
                    )
                    for shard_filter in shard_filters
                ]
        else:
            order_stages = [
                stage_packets(process_shards(exchange.deliver(pending, table), resolve))
            ]
        result_stages += order_stages
        pending = read_stages(order_stages).where(F.col("kind") < _KIND_BASE_SUMS)
    cost_packets = exchange.coarser(_SHARDS_PER_SCORE_REDUCER).deliver(
        read_stages(result_stages).where(F.col("kind") >= _KIND_BASE_SUMS)
    )
    partial_scores = cost_packets.mapInArrow(
        _sum_costs_by_document,
        "key long, n_tokens long, n_known long, base_score double, score double",
    )
    doc_scores = stage_rows(
        partial_scores.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in partial_scores.columns[1:])
        )
    )
    for stage in result_stages:
        stage.discard()
    return doc_scores


def _hash_to_shards(exchange: Exchange, keys: np.ndarray) -> np.ndarray:
    return exchange.shard_of(mix64(keys + GOLDEN_GAMMA))


def _assign_ngram_shards(
    exchange: Exchange, split: KeyIndex, ngrams: np.ndarray
) -> np.ndarray:
    """Shard each n-gram by its context, or by the full n-gram if the context is one of the hot keys in ``split``."""

    def assign_block(block: np.ndarray) -> np.ndarray:
        keys = katz.keys_of(block[:-1]).copy()
        hot_indices = np.flatnonzero(split.holds(keys))
        keys[hot_indices] = katz.extend_context_keys(
            keys[hot_indices], block[-1][hot_indices]
        )
        return _hash_to_shards(exchange, keys)

    return apply_blockwise(assign_block, ngrams)


def _build_stats_packet(
    shard: int, kind: int, keys: np.ndarray, *values: np.ndarray
) -> Packet:
    return Packet(
        shard, kind, pack(np.vstack([keys, np.array(values, float).view(np.uint64)]))
    )


def _count_ngrams(
    exchange: Exchange,
    vocabulary: _Vocabulary,
    lower: _OrderState | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Packet]:
    """Count the n-grams in each chunk of texts and route them to a shard that can look up their lower-order suffix."""

    def assign_shards(ngrams: np.ndarray) -> np.ndarray:
        can_use_any_shard = (
            lower.is_in_head(ngrams[1:]) if lower else np.ones(ngrams.shape[1], bool)
        )
        shards = np.empty(len(can_use_any_shard), np.int64)
        shards[can_use_any_shard] = _hash_to_shards(
            exchange, katz.keys_of(ngrams.compress(can_use_any_shard, axis=1))
        )
        if lower:
            shards[~can_use_any_shard] = lower.shards_of(
                ngrams[1:].compress(~can_use_any_shard, axis=1)
            )
        return shards

    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], BATCH_BYTES):
            texts = batch["text"][chunk]
            partial_counts = katz.merge_ngram_counts(
                vocabulary.records(
                    texts, np.ones(len(texts), np.uint64), lower.n + 1 if lower else 1
                )
            )
            yield from exchange.send(
                _KIND_PARTIAL_COUNTS,
                partial_counts,
                apply_blockwise(assign_shards, partial_counts[1:]),
            )
            del partial_counts


def _merge_shard_counts(
    exchange: Exchange,
    lower: _OrderState | None,
    split: Broadcast,
    min_count: int,
    shard: int,
    loads: ShardBatches,
) -> Iterator[Packet]:
    """Merge one shard's partial counts, attach lower-order probabilities and repartition the n-grams by context.

    Each probability is sent as an integer numerator and denominator, which compress better than their quotient.
    """
    table, buffered = None, []
    for table, _, partial_counts in (
        lower.with_table(loads) if lower else ((None, *batch) for batch in loads)
    ):
        buffered = (
            [katz.merge_ngram_counts(np.hstack(buffered)), partial_counts]
            if len(buffered) > 2
            else [*buffered, partial_counts]
        )
    if not buffered:
        return
    buffered = [np.hstack(buffered)]
    partial_counts = None
    records = np.pad(katz.merge_ngram_counts(buffered.pop()), ((2, 0), (0, 0)))
    (suffix_totals, suffix_counts, counts), ngrams = records[:3], records[3:]
    yield _build_stats_packet(
        shard, _KIND_FREQUENCIES, *np.unique(counts, return_counts=True)
    )
    shards = _assign_ngram_shards(exchange, KeyIndex(split.value), ngrams)
    suffix_totals[:] = apply_blockwise(table.totals, ngrams[1:]) if lower else 1
    if lower:
        suffix_counts[:] = apply_blockwise(
            lambda suffixes: np.maximum(
                lower.head.counts(suffixes), table.counts(suffixes)
            ),
            ngrams[1:],
        )
    # Pruned n-grams are not stored in the table, so only their context is needed.
    is_pruned = counts < min_count
    ngrams[-1][is_pruned] = suffix_counts[is_pruned] = 0
    yield from exchange.send(_KIND_MERGED_COUNTS, records, shards)


def _estimate_shard(
    lower: _OrderState | None,
    discounts: np.ndarray,
    split: Broadcast,
    head_count: float,
    shard: int,
    loads: ShardBatches,
) -> Iterator[Packet]:
    """Estimate one shard of a model table and emit it with the shard's contribution to the head."""

    def compute_suffix_probs(records: np.ndarray) -> np.ndarray:
        return (
            katz.discount(records[1], lower.discounts) / records[0]
            if lower
            else np.zeros(records.shape[1])
        )

    merged = np.hstack([records for _, records in loads])
    sort_indices, starts = grouping_order(apply_blockwise(katz.keys_of, merged[3:-1]))
    counts = merged[2].take(sort_indices)
    last_words = merged[-1].take(sort_indices)
    context_words = merged[3:-1].take(sort_indices[starts], axis=1)
    keys = apply_blockwise(katz.keys_of, context_words)
    discounted = apply_blockwise(partial(katz.discount, discounts=discounts), counts)
    suffix_probs = apply_blockwise(compute_suffix_probs, merged).take(sort_indices)
    sums = np.array(
        [
            np.add.reduceat(values, starts)
            for values in (counts, discounted, suffix_probs)
        ]
    )
    totals, backoffs = katz.normalise(*sums)
    num_continuations = np.add.reduceat(discounted > 0, starts, dtype=np.uint64)
    contexts = np.vstack(
        [
            num_continuations,
            totals.astype(np.uint64),
            backoffs.view(np.uint64),
            context_words,
        ]
    )
    yield Packet(
        shard, _KIND_CONTEXTS, pack(contexts.compress(num_continuations > 0, axis=1))
    )
    yield Packet(
        shard,
        _KIND_CONTINUATIONS,
        pack(np.vstack([last_words, counts]).compress(discounted > 0, axis=1)),
    )
    in_head = (counts > head_count) & (discounted > 0)
    is_split = apply_blockwise(KeyIndex(split.value).holds, keys)
    yield _build_stats_packet(
        shard,
        _KIND_HEAD_NGRAMS,
        katz.keys_of(merged[3:, sort_indices[in_head]]),
        counts[in_head],
    )
    yield _build_stats_packet(
        shard, _KIND_HEAD_CONTEXTS, keys[is_split], *sums[:, is_split]
    )


def _emit_initial_lookups(
    vocabulary: _Vocabulary,
    orders: tuple[_OrderState, ...],
    base_total: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Packet]:
    """Emit each token's highest-order lookup and its base-model cost or rare-word lookup in one packet stream."""
    unigrams = orders[0]
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], BATCH_BYTES):
            # Sort by key because ascending keys compress very well in a packet.
            sorted_batch = batch[chunk].sort_by("key")
            lookups = vocabulary.records(
                sorted_batch["text"],
                sorted_batch["key"].to_numpy().view(np.uint64),
                len(orders),
            )
            counts = apply_blockwise(unigrams.head.counts, lookups[-1:])
            yield from _emit_base_costs(
                unigrams.exchange,
                lookups[0][counts > 0],
                counts[counts > 0],
                base_total,
            )
            rare_words = lookups.compress(counts == 0, axis=1)[[0, -1]]
            yield from unigrams.exchange.send(
                _KIND_RARE_WORDS, rare_words, unigrams.shards_of(rare_words[1:])
            )
            del sorted_batch, counts
            yield from _route_lookups(orders[-1], lookups, unigrams.exchange)
            del lookups


def _route_lookups(
    order: _OrderState, lookups: np.ndarray, cost_exchange: Exchange
) -> Iterator[Packet]:
    """Emit costs for n-grams found in the order's broadcast head and route the rest to their shards."""
    in_head = order.is_in_head(lookups[1:])
    head_hits = lookups.compress(in_head, axis=1)
    shards = order.shards_of(lookups[1:])
    yield from _emit_costs(
        cost_exchange,
        head_hits[0],
        apply_blockwise(order.head.look_up, head_hits[1:])[0],
    )
    shards[in_head] = NO_SHARD
    yield from order.exchange.send(_KIND_LOOKUPS, lookups, shards)


def _resolve_lookups(
    orders: tuple[_OrderState, ...], base_total: float, shard: int, loads: ShardBatches
) -> Iterator[Packet]:
    """Run one step of the backoff recursion on one shard of the highest order in ``orders``."""
    *lower_orders, order = orders
    cost_exchange = order.exchange.coarser(_SHARDS_PER_SCORE_REDUCER)
    for table, kind, records in order.with_table(loads):
        if kind == _KIND_LOOKUPS:
            probabilities, backoffs = apply_blockwise(table.look_up, records[1:])
            yield from _emit_costs(
                cost_exchange,
                records[0],
                np.where(probabilities > 0, probabilities, backoffs),
            )
            if lower_orders:
                backoff_lookups = np.delete(
                    records.compress(probabilities == 0, axis=1), 1, axis=0
                )
                yield from _route_lookups(
                    lower_orders[-1], backoff_lookups, cost_exchange
                )
        elif kind != _KIND_RARE_WORDS:
            yield from cost_exchange.send(
                kind, records, _hash_to_shards(cost_exchange, records[0])
            )
        elif lower_orders:
            yield from order.exchange.send(
                kind, records, np.full(records.shape[1], shard)
            )
        else:
            yield from _emit_base_costs(
                cost_exchange, records[0], table.counts(records[1:]), base_total
            )


def _emit_costs(
    exchange: Exchange, doc_keys: np.ndarray, factors: np.ndarray
) -> Iterator[Packet]:
    costs = apply_blockwise(
        lambda block: np.rint(np.log10(block) / -_COST_UNIT).astype(np.int64), factors
    )
    return _send_sums(exchange, _KIND_COST_SUMS, doc_keys, costs)


def _emit_base_costs(
    exchange: Exchange, doc_keys: np.ndarray, counts: np.ndarray, base_total: float
) -> Iterator[Packet]:
    costs = apply_blockwise(
        lambda block: np.rint(
            np.log10((block + 0.5) / base_total) / -_BASE_UNIT
        ).astype(np.int64),
        counts,
    )
    return _send_sums(
        exchange,
        _KIND_BASE_SUMS,
        doc_keys,
        np.ones(len(counts), bool),
        counts > 0,
        costs,
    )


def _send_sums(
    exchange: Exchange, kind: int, doc_keys: np.ndarray, *values: np.ndarray
) -> Iterator[Packet]:
    starts = run_starts(doc_keys)
    sums = [
        np.add.reduceat(column, starts, dtype=np.int64).view(np.uint64)
        for column in values
    ]
    return exchange.send(
        kind,
        np.vstack([doc_keys[starts], *sums]),
        _hash_to_shards(exchange, doc_keys[starts]),
    )


def _sum_costs_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of cost records into one row per document."""
    for _, shard_batches in iter_shard_batches(batches):
        for kind, records in shard_batches:
            doc_indices, keys = pd.factorize(records[0].view(np.int64))
            sums = [
                np.bincount(doc_indices, values)
                for values in records[1:].view(np.int64)
            ]
            zeros = np.zeros(len(keys))
            n_tokens, n_known, base_cost, cost = (
                [*sums, zeros]
                if kind == _KIND_BASE_SUMS
                else [zeros, zeros, zeros, *sums]
            )
            yield pa.record_batch(
                {
                    "key": keys,
                    "n_tokens": n_tokens.astype(np.int64),
                    "n_known": n_known.astype(np.int64),
                    "base_score": base_cost * -_BASE_UNIT,
                    "score": cost * -_COST_UNIT,
                }
            )
