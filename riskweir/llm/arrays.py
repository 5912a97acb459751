"""Small numpy idioms for ragged data and hashing, used inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
# Work on this many numbers stays in the processor's cache.
_BLOCK_SIZE = 1 << 14


class KeyIndex:
    """The places of distinct 64-bit keys. The earlier ones are the quickest to find."""

    def __init__(self, keys: np.ndarray):
        bits = max(len(keys).bit_length() + 1, 16)
        self._keys = np.append(keys, np.uint64(0))
        self._absent = len(keys)
        self._shift = 64 - bits
        self._slots = np.full(1 << bits, self._absent, np.int32)
        slots = apply_blockwise(self._slot_of, keys)
        places = np.arange(len(keys), dtype=np.int32)
        self._slots[slots[::-1]] = places[::-1]
        # The few keys that lost their slot to another are scrambled, and indexed apart.
        displaced = np.flatnonzero(self._slots.take(slots) != places)
        self._displaced = (
            KeyIndex(mix64(keys[displaced]) + GOLDEN_GAMMA) if len(displaced) else None
        )
        self._displaced_places = np.append(displaced, self._absent)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place or, if it is absent, the place after the last."""
        places = self._slots.take(self._slot_of(keys)).astype(np.intp)
        clashes = np.flatnonzero(
            (self._keys.take(places) != keys) & (places != self._absent)
        )
        places[clashes] = self._absent
        if self._displaced and len(clashes):
            places[clashes] = self._displaced_places.take(
                self._displaced.places(mix64(keys[clashes]) + GOLDEN_GAMMA)
            )
        return places

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return self.places(keys) != self._absent

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_GAMMA >> self._shift).view(np.int64)


def apply_blockwise(
    function: Callable[[np.ndarray], np.ndarray], columns: np.ndarray
) -> np.ndarray:
    """Apply a function that treats every column alone to a block at a time, so that its interim results are small."""
    first = function(columns[..., :_BLOCK_SIZE])
    count = columns.shape[-1]
    results = np.empty((*first.shape[:-1], count), first.dtype)
    results[..., :_BLOCK_SIZE] = first
    for start in range(_BLOCK_SIZE, count, _BLOCK_SIZE):
        results[..., start : start + _BLOCK_SIZE] = function(
            columns[..., start : start + _BLOCK_SIZE]
        )
    return results


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values in place, one to one."""
    for shift, factor in _MIX_STEPS:
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def hash_columns(columns: Iterable[np.ndarray], length: int) -> np.ndarray:
    """A 64-bit hash of each of ``length`` tuples, given column by column."""
    hashes = np.full(length, GOLDEN_GAMMA)
    for column in columns:
        hashes += column
        mix64(hashes)
    return hashes


def group_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of these sizes, its group and its place in the group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - group_offsets(sizes)[groups]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def grouping_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal 64-bit keys next to each other, and where each run of them begins in it."""
    hashes = mix64(keys.copy())
    place_bits = len(keys).bit_length()
    # Sorting values is five times faster than sorting places, so each place rides in the low bits of its hash.
    packed = hashes >> place_bits << place_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & ((1 << place_bits) - 1)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        order, ordered = order[mended], ordered[mended]
    return order, run_starts(ordered)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all items. In each, the sizes before the last add up to less than ``limit``."""
    cuts = run_starts(group_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))
