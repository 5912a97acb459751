"""Per-shard computations and lookup tables for a Katz backoff model (Katz, 1987).

    P(w | h) = discounted count of (h, w) / count of h     if (h, w) is in the table,
               backoff(h) * P(w | h without its first word)    otherwise.

N-grams are stored as matrices of word IDs with one column per n-gram, and are compared by 64-bit keys.
"""

from typing import NamedTuple

import numpy as np

from riskweir.llm.arrays import (
    KeyIndex,
    apply_blockwise,
    grouping_order,
    mix64,
    run_starts,
)

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


class NgramEntries(NamedTuple):
    """N-gram keys and counts, with the keys, counts and backoff weights of their contexts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray


class NgramTable:
    """Lookup table for n-grams of one order. Pass ``context_indices``, one per n-gram, to save a context lookup."""

    def __init__(
        self,
        entries: NgramEntries,
        discounts: np.ndarray,
        context_indices: np.ndarray | None = None,
    ):
        has_dense_keys = np.array_equal(entries.grams, np.arange(len(entries.grams)))
        self._grams = None if has_dense_keys else KeyIndex(entries.grams)
        self.contexts = KeyIndex(entries.contexts)
        # Missing keys map to the last position, which holds the default values.
        self._counts = np.append(entries.counts, 0)
        self._discounts = discounts
        self._owners = context_indices
        self._totals = np.append(entries.totals, 1)
        self._backoffs = np.append(entries.backoffs, 1)

    def counts(self, grams: np.ndarray) -> np.ndarray:
        return self._counts.take(self._places(keys_of(grams)))

    def totals(self, grams: np.ndarray) -> np.ndarray:
        """Return the denominator for each n-gram's context."""
        return self._totals.take(self.contexts.places(keys_of(grams[:-1])))

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """Return two rows: each n-gram's probability (0 if unseen) and, if unseen, its context's backoff weight."""
        contexts = keys_of(grams[:-1])
        positions = self._places(extend_context_keys(contexts, grams[-1]))
        result = np.zeros((2, len(contexts)))
        discounted = discount(self._counts.take(positions), self._discounts)
        seen = np.flatnonzero(discounted > 0)
        unseen = np.flatnonzero(discounted == 0)
        context_indices = (
            self.contexts.places(contexts[seen])
            if self._owners is None
            else self._owners.take(positions[seen])
        )
        result[0][seen] = discounted[seen] / self._totals.take(context_indices)
        result[1][unseen] = self._backoffs.take(self.contexts.places(contexts[unseen]))
        return result

    def _places(self, keys: np.ndarray) -> np.ndarray:
        if self._grams is None:
            return np.minimum(keys, len(self._counts) - 1).view(np.int64)
        return self._grams.places(keys)


def stems(contexts: np.ndarray) -> np.ndarray:
    """Hash the context keys. Adding the last word's ID to the result gives the n-gram key."""
    return mix64(contexts.copy())


def extend_context_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one word to each context."""
    return stems(contexts) + words


def keys_of(grams: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram. An empty n-gram has key 0, and a unigram's key is its word ID."""
    keys = grams[0] if len(grams) else np.zeros(grams.shape[1], np.uint64)
    for words in grams[1:]:
        keys = extend_context_keys(keys, words)
    return keys


def merge_ngram_counts(records: np.ndarray) -> np.ndarray:
    """Sum the counts of identical n-grams. Each record is a positive count followed by the word IDs.

    The IDs of frequent words can be bit-packed into one integer and sorted without moving the records. The first
    word occupies the least significant bits, so packed n-grams with the same suffix end up adjacent.
    """
    n = len(records) - 1
    shifts = (-np.arange(n) % n * (64 // n)).astype(np.uint64)[:, None]
    max_word_id = np.uint64(2 ** (64 // n) - 1)
    is_packable = apply_blockwise(
        lambda grams: grams.max(axis=0) <= max_word_id, records[1:]
    )
    packed = apply_blockwise(lambda grams: (grams << shifts).sum(axis=0), records[1:])
    packed, counts = _sum_packed_counts(packed, records[0], is_packable)
    overflow = _merge_counts_by_key(records.compress(~is_packable, axis=1))
    merged = np.empty((n + 1, len(packed) + overflow.shape[1]), np.uint64)
    merged[0, : len(packed)], merged[:, len(packed) :] = counts, overflow
    words = np.right_shift(packed, shifts, out=merged[1:, : len(packed)])
    words &= max_word_id
    return merged


def _sum_packed_counts(
    packed: np.ndarray, counts: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct packed n-grams selected by ``mask`` in ascending order, and the total count of each."""
    keys = packed[mask]
    repeated = np.flatnonzero(mask & (counts > 1))
    keys.sort()
    starts = run_starts(keys)
    repeated = repeated[np.argsort(packed[repeated])]
    sums = np.diff(starts, append=len(keys)).view(np.uint64)
    keys = keys[starts]
    np.add.at(sums, np.searchsorted(keys, packed[repeated]), counts[repeated] - 1)
    return keys, sums


def _merge_counts_by_key(records: np.ndarray) -> np.ndarray:
    order, starts = grouping_order(apply_blockwise(keys_of, records[1:]))
    merged = records.take(order[starts], axis=1)
    merged[0] = np.add.reduceat(records[0][order], starts)
    return merged


def good_turing_discounts(frequencies: dict[int, float], min_count: int) -> np.ndarray:
    """Return the Good-Turing discount ratio for each count, given the number of n-grams with each count.

    The last entry applies to all higher counts. A ratio outside (0, 1], which only occurs with sparse data, is
    replaced by 1. Counts below ``min_count`` get a ratio of 0.
    """
    discounts = np.ones(max(MAX_DISCOUNTED_COUNT + 1, min_count) + 1)
    if singletons := frequencies.get(1):
        correction = (
            (MAX_DISCOUNTED_COUNT + 1)
            * frequencies.get(MAX_DISCOUNTED_COUNT + 1, 0)
            / singletons
        )
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            if frequencies.get(count) and correction < 1:
                turing_ratio = (
                    (count + 1)
                    * frequencies.get(count + 1, 0)
                    / (count * frequencies[count])
                )
                ratio = (turing_ratio - correction) / (1 - correction)
                discounts[count] = ratio if 0 < ratio <= 1 else 1
    discounts[:min_count] = 0
    return discounts


def discount(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1).astype(np.intp)]


def normalise(
    totals: np.ndarray, discounted: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the denominators and backoff weights that make each context's probabilities sum to exactly 1.

    The arguments are per-context sums: ``totals`` of the raw n-gram counts, ``discounted`` of the discounted counts,
    and ``lower_mass`` of the next lower order's probabilities for the n-grams in the table. If nothing was discounted
    for a context, its total is incremented by 1 so that no following word has zero probability.
    """
    totals = totals + (discounted >= totals)
    return totals, (totals - discounted) / totals / (1 - lower_mass)
