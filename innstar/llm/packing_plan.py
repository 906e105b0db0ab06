"""Plan which chunk lengths share a sequence, using only a histogram of lengths.

A *pattern* is a combination of lengths, repeated for as many sequences as the remaining chunks
allow. Planning time and plan size therefore scale with sequence capacity, not with corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

UNDO_STEPS = 8


class PackingPattern(NamedTuple):
    """Chunk counts by length (``pieces``) and ``free`` capacity, repeated ``sequences`` times."""

    pieces: Counter
    sequences: int
    free: int = 0


class _ChunkInventory:
    """Remaining chunk counts, with lookup tables for finding lengths that add up to a given sum.

    The tables are indexed by sum and count the ordered pairs and triples of available lengths, so
    a single lookup shows whether the search for a gap can be skipped.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._singles, self._pairs, self._triples = np.zeros(
            (3, capacity + 1), np.int64
        )
        for length, count in counts.items():
            self.counts[length] = count
            self._triples += self._triples_with(length)
            self._pairs += self._pairs_with(length)
            self._singles[length] = 1

    def longest(self, max_length: int) -> int:
        """Return the largest available length up to ``max_length``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: max_length + 1]).max(initial=0))

    def remove(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            self._singles[length] = 0
            self._pairs -= self._pairs_with(length)
            self._triples -= self._triples_with(length)

    def exact_fill(self, gap: int) -> Counter | None:
        """Pick the longest chunks until up to three more fill the gap exactly, or return None."""
        selected, complement = [], None
        while complement is None and (length := self.longest(gap)):
            selected.append(length)
            self.counts[length] -= 1
            gap -= length
            complement = self._complement(gap)
        np.add.at(self.counts, selected, 1)
        return None if complement is None else Counter([*selected, *complement])

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        if not gap:
            return ()
        return (gap,) if self.counts[gap] else self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> tuple[int, int] | None:
        """Find the most balanced pair summing to ``gap``, saving short chunks for small gaps."""
        if not self._pairs[gap]:
            return None
        shorter = np.arange(gap // 2, 0, -1)
        required = np.where(2 * shorter == gap, 2, 1)
        matches = shorter[
            (self.counts[shorter] >= required) & (self.counts[gap - shorter] > 0)
        ]
        return (int(matches[0]), gap - int(matches[0])) if len(matches) else None

    def _triple(self, gap: int) -> tuple[int, int, int] | None:
        if not self._triples[gap]:
            return None
        lengths = np.arange(gap // 3, 0, -1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._pairs[gap - lengths] > 0)
        ]:
            self.counts[length] -= 1
            pair = self._pair(gap - int(length))
            self.counts[length] += 1
            if pair:
                return (int(length), *pair)
        return None

    def _pairs_with(self, length: int) -> np.ndarray:
        """Count, by sum, the pairs that a new length would add to the tables."""
        return 2 * self._shifted(self._singles, length) + self._shifted([1], 2 * length)

    def _triples_with(self, length: int) -> np.ndarray:
        once = self._shifted(self._pairs, length)
        twice = self._shifted(self._singles, 2 * length)
        return 3 * (once + twice) + self._shifted([1], 3 * length)

    def _shifted(self, table, offset: int) -> np.ndarray:
        shifted = np.zeros_like(self.counts)
        truncated = table[: max(len(shifted) - offset, 0)]
        shifted[offset : offset + len(truncated)] = truncated
        return shifted


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns covering all chunks: exact fits first, then best fit for the remainder.

    An exact fit of two chunks is always optimal, but larger ones can consume short chunks needed
    elsewhere. Unless the plan reaches the lower bound set by the token count, those larger fits are
    rolled back in steps, last first, and the plan with the fewest sequences is returned.
    """
    if not all(
        0 < length <= capacity and count > 0 for length, count in counts.items()
    ):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    exact_fits = find_exact_fit_patterns(counts, capacity)
    optimal = [fit for fit in exact_fits if fit.pieces.total() <= 2]
    greedy = [fit for fit in exact_fits if fit.pieces.total() > 2]
    plans = []
    for step in range(UNDO_STEPS, -1, -1):
        selected = optimal + greedy[: len(greedy) * step // UNDO_STEPS]
        remaining = Counter(counts)
        for chunks, sequences, _ in selected:
            remaining.subtract(
                {length: per_seq * sequences for length, per_seq in chunks.items()}
            )
        plans.append(selected + pack_best_fit_decreasing(+remaining, capacity))
        if sequence_count(plans[-1]) == lower_bound:
            break
    return min(plans, key=sequence_count)


def sequence_count(patterns: Iterable[PackingPattern]) -> int:
    return sum(pattern.sequences for pattern in patterns)


def find_exact_fit_patterns(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Find patterns that fill a sequence exactly, longest chunks first. Skip chunks with no fit."""
    inventory = _ChunkInventory(counts, capacity)
    patterns = []
    while longest := inventory.longest(capacity):
        if chunks := inventory.exact_fill(capacity):
            sequences = min(
                int(inventory.counts[length]) // per_seq
                for length, per_seq in chunks.items()
            )
            patterns.append(PackingPattern(chunks, sequences))
            for length, per_seq in chunks.items():
                inventory.remove(length, per_seq * sequences)
        else:
            inventory.remove(longest, inventory.counts[longest])
    return patterns


def pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place chunks, longest first, where they leave the least space. Equal lengths are batched."""
    patterns: list[PackingPattern] = []
    sort_key = attrgetter("free")
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=sort_key)
            fits = index < len(patterns)
            target = (
                patterns.pop(index)
                if fits
                else PackingPattern(Counter(), remaining, capacity)
            )
            per_seq = min(target.free // length, remaining)
            filled = min(target.sequences, remaining // per_seq)
            chunks = target.pieces + Counter({length: per_seq})
            insort(
                patterns,
                PackingPattern(chunks, filled, target.free - per_seq * length),
                key=sort_key,
            )
            if fits and filled < target.sequences:
                insort(
                    patterns,
                    target._replace(sequences=target.sequences - filled),
                    key=sort_key,
                )
            remaining -= per_seq * filled
    return patterns
