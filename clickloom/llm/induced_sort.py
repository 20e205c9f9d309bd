"""External-memory induced suffix sorting with longest common prefix (LCP) values (Bingmann, Fischer and Osipov, 2013).

A suffix is S-type if it is smaller than its successor and L-type if it is larger. An LMS (leftmost S-type) suffix is
an S-type suffix with an L-type predecessor. Once the LMS suffixes are sorted, an ascending scan induces the L-type
suffixes from their successors, and a descending scan induces the S-type suffixes. Induced suffixes are buffered in a
disk-backed priority queue, keyed by first symbol, together with their LCP with the previous suffix. The LMS suffixes
are sorted by recursing on a reduced text of at most half the length, whose symbols are the ranks of the LMS substrings.

A suffix tuple is packed into one integer: ``position << LCP_BITS | lcp``. In a queue, an ``lcp`` of 0 means "unknown".
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from clickloom.llm.spilling import MemoryBudget, SpillingQueue
from clickloom.llm.words import concat_ranges

LCP_BITS = 16
MAX_LCP = 2**LCP_BITS - 1
BANDS_PER_LEVEL = 64
MIN_BAND_SUFFIXES = 8192


def sort_suffixes(text: np.ndarray, max_lcp: int, budget: MemoryBudget) -> np.ndarray:
    """Return the sorted suffix tuples of ``text``, each with its LCP with the previous suffix, capped at ``max_lcp``.

    Symbols start at 1, and the text ends with a 0 sentinel. One counter is allocated per value up to the largest symbol.
    """
    alphabet_size = int(text.max()) + 1
    counts = sum(
        np.bincount(text[chunk], minlength=alphabet_size)
        for chunk in budget.slices(len(text))
    )
    ranks = np.arange(0, len(text), _band_size(len(text), budget))
    return _Level.of(
        text, alphabet_size, np.searchsorted(np.cumsum(counts), ranks, "right"), budget
    ).sort(max_lcp)


def unpack_suffix_tuples(tuples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack suffix tuples into positions and LCP values."""
    return tuples >> LCP_BITS, tuples.astype(np.uint16)


@dataclass(frozen=True)
class _Level:
    """One recursion level. Its alphabet is partitioned into bands, each one symbol or small enough to sort in memory."""

    text: np.ndarray
    band_of: np.ndarray
    band_widths: np.ndarray
    budget: MemoryBudget

    @classmethod
    def of(
        cls,
        text: np.ndarray,
        alphabet_size: int,
        quantiles: np.ndarray,
        budget: MemoryBudget,
    ) -> "_Level":
        frequent_symbols = quantiles[1:][quantiles[1:] == quantiles[:-1]]
        edges = np.unique(
            np.concatenate([[0, alphabet_size], quantiles, frequent_symbols + 1])
        )
        band_of = budget.array(alphabet_size, np.min_scalar_type(len(edges)))
        for band, (start, end) in enumerate(zip(edges, edges[1:])):
            band_of[start:end] = band
        return cls(text, band_of, np.diff(edges), budget)

    def sort(self, max_lcp: int) -> np.ndarray:
        lms_positions = self._valleys()
        sorted_lms = self._sort_valleys(lms_positions, (max_lcp + 1) // 2)
        seeds = SpillingQueue(self.budget)
        self._enqueue(seeds, lms_positions[-1:] << LCP_BITS)
        for chunk in self.budget.slices(len(sorted_lms), start=1):
            lms_indices, reduced_lcp = unpack_suffix_tuples(sorted_lms[chunk])
            positions = lms_positions[lms_indices]
            prev_positions = lms_positions[
                sorted_lms[chunk.start - 1 : chunk.stop - 1] >> LCP_BITS
            ]
            base_lcp = lms_positions[lms_indices + reduced_lcp] - positions
            lcp = base_lcp + _common_prefix_lengths(
                self.text,
                positions + base_lcp,
                prev_positions + base_lcp,
                max_lcp - base_lcp,
            )
            self._enqueue(seeds, positions << LCP_BITS | lcp)
        return self._induce(seeds, max_lcp)

    def _valleys(self) -> np.ndarray:
        text = self.text
        lms_queue = SpillingQueue(self.budget)
        last_run_start = np.empty(0, np.int64)
        for chunk in self.budget.slices(len(text), start=1):
            changes = (
                np.flatnonzero(text[chunk] != text[chunk.start - 1 : chunk.stop - 1])
                + chunk.start
            )
            run_starts = np.concatenate([last_run_start, changes])
            is_descent = text[run_starts] < text[run_starts - 1]
            lms_queue.append(
                run_starts[np.flatnonzero(is_descent[:-1] & ~is_descent[1:])]
            )
            last_run_start = run_starts[-1:]
        lms_queue.append(np.array([len(text) - 1]))
        return lms_queue.pop_all()

    def _sort_valleys(self, lms_positions: np.ndarray, max_lcp: int) -> np.ndarray:
        """Return tuples of LMS indices in suffix order, with LCP values measured in whole LMS substrings."""
        budget, num_lms = self.budget, len(lms_positions)
        lms_lookup = budget.array(len(self.text), np.min_scalar_type(num_lms))
        seeds = SpillingQueue(budget)
        for chunk in budget.slices(num_lms):
            lms_lookup[lms_positions[chunk]] = np.arange(chunk.start, chunk.stop) + 1
            self._enqueue(
                seeds,
                lms_positions[chunk][_stable_order(self.text[lms_positions[chunk]])]
                << LCP_BITS,
            )
        by_substring = self._induce(seeds, 0)

        ranks = budget.array(num_lms, lms_lookup.dtype)
        sorted_lms = budget.array(num_lms, np.int64)
        sorted_lms[0], num_filled, rank = num_lms - 1, 1, 0
        for chunk in budget.slices(len(by_substring), start=1):
            indices = lms_lookup[by_substring[chunk] >> LCP_BITS]
            indices = np.concatenate(
                [
                    sorted_lms[num_filled - 1 : num_filled],
                    indices[np.flatnonzero(indices)].astype(np.int64) - 1,
                ]
            )
            starts = lms_positions[indices]
            lengths = lms_positions.take(indices + 1, mode="clip") - starts + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = (
                _common_prefix_lengths(self.text, starts[1:], starts[:-1], limits)
                < lengths[1:]
            )
            ranks[indices[1:]], sorted_lms[num_filled : num_filled + len(is_new)] = (
                rank + np.cumsum(is_new),
                indices[1:],
            )
            rank = rank + int(is_new.sum())
            num_filled = num_filled + len(is_new)
        if rank + 1 == num_lms:
            return np.left_shift(sorted_lms, LCP_BITS, out=sorted_lms)
        quantiles = ranks[sorted_lms[:: _band_size(num_lms, budget)]].astype(np.int64)
        del lms_lookup, by_substring, sorted_lms
        return _Level.of(ranks, rank + 1, quantiles, budget).sort(max_lcp)

    def _enqueue(self, queue: SpillingQueue, tuples: np.ndarray) -> None:
        queue.push(self.band_of.take(self.text.take(tuples >> LCP_BITS)), tuples)

    def _induce(self, lms_queue: SpillingQueue, max_lcp: int) -> np.ndarray:
        """Return all suffix tuples in the order induced by the queued LMS suffixes."""
        result = self.budget.array(len(self.text) + 1, np.int64)
        num_filled = 0
        for tuples, is_seed in self._scan(lms_queue, True, max_lcp):
            induced = tuples[~is_seed]
            result[num_filled : num_filled + len(induced)] = induced
            num_filled += len(induced)
        # The descending scan reverses the order, so each suffix needs its LCP with the next suffix instead.
        seeds = SpillingQueue(self.budget)
        for chunk in reversed(list(self.budget.slices(num_filled))):
            realigned = (
                result[chunk] & ~MAX_LCP
                | result[chunk.start + 1 : chunk.stop + 1] & MAX_LCP
            )
            self._enqueue(seeds, realigned[::-1])
        end = len(self.text)
        for tuples, _ in self._scan(seeds, False, max_lcp):
            result[end - len(tuples) : end] = tuples[::-1] & ~MAX_LCP
            result[end - len(tuples) + 1 : end + 1] |= tuples[::-1] & MAX_LCP
            end -= len(tuples)
        result[0] = len(self.text) - 1 << LCP_BITS
        return result[:-1]

    def _scan(
        self, seeds: SpillingQueue, ascending: bool, max_lcp: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of seeds and their induced suffixes in scan order, each with a mask identifying the seeds."""
        queue = SpillingQueue(self.budget)
        last_position = len(self.text) - 1
        for band in range(len(self.band_widths))[:: 1 if ascending else -1]:
            for tuples, is_seed, is_processed in self._pop_band(
                band, queue, seeds, ascending
            ):
                positions, lcp = unpack_suffix_tuples(tuples)
                if max_lcp:
                    unknown = np.flatnonzero(lcp == 0)
                    prev_positions = np.where(
                        unknown > 0, positions[unknown - 1], last_position
                    )
                    lcp[unknown] = _common_prefix_lengths(
                        self.text,
                        positions[unknown],
                        prev_positions,
                        np.full(len(unknown), max_lcp),
                    )
                    tuples = tuples | lcp
                    last_position = positions[-1]
                yield tuples, is_seed

                symbols, induces = self._predecessors(positions, is_seed, ascending)
                inducers = np.flatnonzero(induces & ~is_processed)
                inducers = inducers[_stable_order(symbols[inducers])]
                symbols = symbols[inducers]
                induced = positions[inducers] - 1 << LCP_BITS
                if max_lcp:
                    repeat_indices = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
                    inducer_lcp = _range_minima(
                        lcp, inducers[repeat_indices - 1] + 1, inducers[repeat_indices]
                    )
                    induced[repeat_indices] |= np.minimum(inducer_lcp, max_lcp - 1) + 1
                queue.push(self.band_of.take(symbols), induced)

    def _predecessors(
        self, positions: np.ndarray, is_seed: np.ndarray, ascending: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol preceding each suffix, and whether this scan induces the suffix starting there."""
        previous = self.text.take(positions - 1, mode="wrap")
        current = self.text.take(positions, mode="wrap")
        return (
            previous,
            (previous > current if ascending else (previous < current) & (previous > 0))
            | (previous == current) & ~is_seed,
        )

    def _pop_band(
        self, band: int, queue: SpillingQueue, seeds: SpillingQueue, ascending: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield a band's tuples in scan order, with masks for seeds and for suffixes whose predecessor is already induced."""
        if self.band_widths[band] == 1:
            for source in (queue, seeds):
                for tuples in source.drain(band):
                    yield tuples, np.full(len(tuples), source is seeds), np.zeros(
                        len(tuples), bool
                    )
            return
        queued_tuples = queue.pop_all(band)
        seed_tuples = seeds.pop_all(band)
        if num_popped := len(queued_tuples) + len(seed_tuples):
            tuples = np.concatenate([queued_tuples, seed_tuples])
            chained, successors = self._induced_within(
                band, tuples >> LCP_BITS, len(queued_tuples), ascending
            )
            tuples = np.concatenate([tuples, chained << LCP_BITS])
            is_seed, is_processed = np.zeros((2, len(tuples)), bool)
            is_seed[len(queued_tuples) : num_popped] = is_processed[successors] = True
            # Order within a symbol's bucket: suffixes induced by earlier bands, then by this band, then the seeds.
            keys = self.text.take(tuples >> LCP_BITS).astype(np.int64) * (
                3 if ascending else -3
            )
            keys[num_popped:] += 1
            keys[len(queued_tuples) : num_popped] += 2
            order = _argsort_by_key_and_successor(
                keys - keys.min(),
                np.concatenate([np.arange(num_popped), successors]),
                num_popped,
            )
            yield tuples.take(order), is_seed.take(order), is_processed.take(order)

    def _induced_within(
        self, band: int, positions: np.ndarray, first_seed: int, ascending: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix chains ``positions`` induce within the band, and successor indices into the combined array."""

        def induces_in_band(starts: np.ndarray, is_seed: np.ndarray) -> np.ndarray:
            symbols, induces = self._predecessors(starts, is_seed, ascending)
            return induces & (self.band_of.take(symbols) == band)

        heads = np.flatnonzero(
            induces_in_band(positions, np.arange(len(positions)) >= first_seed)
        )
        chain_starts = positions[heads] - 1
        lengths = 1 + _run_lengths(
            lambda rows, offsets: induces_in_band(
                chain_starts[rows] - offsets, np.False_
            ),
            chain_starts,
        )
        successors = len(positions) - 1 + np.arange(lengths.sum())
        successors[np.cumsum(lengths) - lengths] = heads
        return -concat_ranges(-chain_starts, lengths), successors


def _band_size(length: int, budget: MemoryBudget) -> int:
    return min(max(length // BANDS_PER_LEVEL, MIN_BAND_SUFFIXES), budget.chunk)


def _stable_order(keys: np.ndarray) -> np.ndarray:
    if keys.max(initial=0) < 2**16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    index_bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


def _argsort_by_key_and_successor(
    keys: np.ndarray, successors: np.ndarray, first_chained: int
) -> np.ndarray:
    """Argsort by key, breaking ties from index ``first_chained`` onwards by successor rank, using pointer doubling."""
    order = _stable_order(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    slots = np.flatnonzero(order >= first_chained)
    chained = order[slots]
    keys = keys[chained]
    while not (is_group_start := np.diff(keys, prepend=-1) != 0).all():
        ranks[chained] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        keys = ranks[chained] * len(order) + ranks[successors[chained]]
        successors[chained] = successors[successors[chained]]
        permutation = np.argsort(keys)
        chained = chained[permutation]
        keys = keys[permutation]
    order[slots] = chained
    return order


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, capped at the pair's limit."""

    def symbols_match(rows: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        return text.take(left.take(rows) + offsets, mode="wrap") == text.take(
            right.take(rows) + offsets, mode="wrap"
        )

    return _run_lengths(symbols_match, limits)


def _run_lengths(
    predicate: Callable[[np.ndarray, np.ndarray | int], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Count consecutive offsets from 0 that satisfy ``predicate``, up to each row's limit. Long runs are tested in batches."""
    lengths = limits.copy()
    rows = np.flatnonzero(limits > 0)
    offset = 0
    while rows.size:
        if offset < 4 and rows.size > 512:
            width, run_continues = 1, predicate(rows, offset)
            lengths[rows] = offset + run_continues
        else:
            width = min(max(offset, 8, 4096 // rows.size), 64)
            matches = predicate(rows[:, None], offset + np.arange(width))
            first_failure = matches.argmin(axis=1)
            run_continues = (first_failure == 0) & matches[:, 0]
            lengths[rows] = offset + first_failure + width * run_continues
        offset += width
        rows = rows.compress(run_continues & (limits.take(rows) > offset))
    return np.minimum(lengths, limits)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start : end + 1]`` for each range, building a sparse table one level at a time."""
    minima = values[ends]
    pending = np.flatnonzero(ends > starts)
    width = 1
    while pending.size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
        start, end = starts[pending], ends[pending]
        minima[pending] = np.minimum(values[start], values[end - width + 1])
        pending = pending[np.flatnonzero(end - start >= 2 * width)]
    return minima
