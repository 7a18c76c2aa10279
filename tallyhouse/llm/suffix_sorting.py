"""External-memory induced sorting of a shard's suffixes, with longest common prefix (LCP) lengths.

A suffix is S-type (`rising`) if it is smaller than the next suffix, and L-type otherwise. An S-type
suffix that follows an L-type one is leftmost S-type (LMS). Two passes induce the order of all
suffixes from that of the LMS suffixes, which are sorted by recursing on a text of at most half the
length. Pending suffixes are held in priority queues, as tuples that carry their LCP with the
preceding tuple (Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory").

Memory use is bounded to a few blocks of suffixes, regardless of shard size. Queues spill to disk
beyond that, and text-sized arrays are memory-mapped. Those arrays are accessed randomly, so a shard
that exceeds the page cache needs an SSD.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np

from tallyhouse.llm.arrays import changes, concat_ranges, runs

# Each tuple is packed into one integer: the suffix position, then this many low bits for its LCP.
PREFIX_BITS = 15
MAX_PREFIX = (1 << PREFIX_BITS) - 2

# Sentinel LCP for adjacent suffixes from different sources, resolved by comparing them directly.
UNKNOWN = -1

# Suffix positions in sorted order, and each suffix's LCP with its predecessor.
Suffixes = tuple[np.ndarray, np.ndarray]


def sorted_suffixes(text: np.ndarray, max_lcp: int, block: int) -> Iterator[Suffixes]:
    """Yield all suffixes in descending order, about `block` at a time, capping LCPs at `max_lcp`."""
    if not len(text):
        return
    level = _RecursionLevel(text, block)
    lms_positions = level.find_valleys()

    def sort_lms_suffixes() -> Iterator[Suffixes]:
        # Each symbol of the reduced text covers at least two symbols, so the LCP cap is halved.
        previous = len(text)
        for indices, reduced_lcp in sorted_suffixes(
            level.name(lms_positions), (max_lcp + 1) // 2, block
        ):
            positions = lms_positions[indices]
            known_lcp = np.minimum(
                lms_positions[indices + reduced_lcp] - positions, max_lcp
            )
            compare_starts = (
                positions + known_lcp,
                _shift_right(positions, previous) + known_lcp,
            )
            yield positions, known_lcp + level.common_prefix(
                *compare_starts, max_lcp - known_lcp
            )
            previous = positions[-1]

    yield from level.induce(sort_lms_suffixes(), max_lcp)


def open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file on the executor's spill disk. It is deleted on close."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def allocate_spillable_array(size: int, dtype: type, block: int) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped if it is larger than a few blocks."""
    if size <= 4 * block:
        return np.zeros(size, dtype)
    with open_spill_file() as file:
        return np.memmap(file, dtype, "w+", shape=size).view(np.ndarray)


def block_slices(size: int, block: int) -> list[slice]:
    """Return the slices that split an array of length `size` into blocks."""
    return [slice(start, min(start + block, size)) for start in range(0, size, block)]


class SuffixQueue:
    """A spillable priority queue, ordered by band (range of first symbols), then by insertion."""

    def __init__(self, file: BinaryIO, capacity: int) -> None:
        self._file, self._room = file, capacity
        self._bands: dict[int, deque[np.ndarray | tuple[int, int]]] = defaultdict(deque)

    def __contains__(self, band: int) -> bool:
        return bool(self._bands[band])

    def push(
        self, bands: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
    ) -> None:
        """Enqueue suffixes that are already grouped by band."""
        packed = positions << PREFIX_BITS | lcp
        for run in runs(bands):
            chunk = packed[run]
            pending = self._bands[int(bands[run.start])]
            if len(chunk) <= self._room:
                self._room -= len(chunk)
                pending.append(chunk.copy())
            else:
                pending.append(
                    (self._file.seek(0, os.SEEK_END), self._file.write(chunk.data))
                )

    def pop(self, band: int, approx_count: float, backwards: bool = False) -> Suffixes:
        """Dequeue a band's first suffixes, or its last ones in reverse order if `backwards`."""
        pending = self._bands[band]
        chunks = [np.empty(0, np.int64)]
        while pending and approx_count > 0:
            chunk = pending.pop() if backwards else pending.popleft()
            if isinstance(chunk, tuple):
                self._file.seek(chunk[0])
                chunk = np.frombuffer(self._file.read(chunk[1]), np.int64)
            else:
                self._room += len(chunk)
            chunks.append(chunk[::-1] if backwards else chunk)
            approx_count -= len(chunk)
        packed = np.concatenate(chunks)
        lcp = packed.astype(np.int16) & ((1 << PREFIX_BITS) - 1)
        return packed >> PREFIX_BITS, _shift_right(lcp, 0) if backwards else lcp


class _RecursionLevel:
    """The text at one recursion level, with its alphabet split into bands scanned as units."""

    def __init__(self, text: np.ndarray, block: int) -> None:
        self.text = text
        self.block = block
        self.bounds = _band_bounds(text, block)
        self.band = allocate_spillable_array(
            len(text), np.min_scalar_type(len(self.bounds) - 1), block
        )
        self.rising = allocate_spillable_array(len(text), bool, block)
        padded = allocate_spillable_array(len(text) + 8, text.dtype, block)
        padded[: len(text)] = text
        self.eights = np.ndarray(len(text) + 1, "<u8", padded, strides=padded.strides)
        for chunk in reversed(block_slices(len(text), block)):
            symbols = text[chunk]
            next_symbols = text[chunk.start + 1 : chunk.stop + 1]
            self.band[chunk] = _assign_bands(symbols, self.bounds)
            # Every position in a run of equal symbols has the same type (S or L) as the last one.
            run_ends = np.flatnonzero(symbols[: len(next_symbols)] != next_symbols)
            is_s_type = np.append(
                symbols[run_ends] < next_symbols[run_ends],
                self.rising[chunk.stop : chunk.stop + 1].any(),
            )
            self.rising[chunk] = np.repeat(
                is_s_type, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
            )

    def find_valleys(self) -> np.ndarray:
        """Return the LMS positions in ascending order."""
        lms_positions = allocate_spillable_array(
            len(self.text) // 2, np.int64, self.block
        )
        count = 0
        for chunk in block_slices(len(self.text) - 1, self.block):
            positions = (
                np.flatnonzero(self.rising[1:][chunk] & ~self.rising[chunk])
                + chunk.start
                + 1
            )
            lms_positions[count : count + len(positions)] = positions
            count += len(positions)
        return lms_positions[:count]

    def name(self, lms_positions: np.ndarray) -> np.ndarray:
        """Build the reduced text by giving each LMS substring an order-preserving integer name."""
        count = len(lms_positions)
        chunks = block_slices(len(lms_positions), self.block)
        index_dtype = np.min_scalar_type(-count - 1)
        names = allocate_spillable_array(count, index_dtype, self.block)
        lms_indices = allocate_spillable_array(
            len(self.text) // 2 + 1, index_dtype, self.block
        )
        is_lms = allocate_spillable_array(len(self.text), bool, self.block)
        for chunk in chunks:
            is_lms[lms_positions[chunk]] = True
            lms_indices[lms_positions[chunk] >> 1] = np.arange(chunk.start, chunk.stop)
        last_name, last_start, last_size = count, 0, 0
        unsorted_lms = (
            (lms_positions[chunk], np.zeros_like(lms_positions[chunk]))
            for chunk in chunks
        )
        for positions, _ in self.induce(unsorted_lms, 0):
            starts = positions[np.flatnonzero(is_lms[positions])]
            if len(starts):
                indices = lms_indices[starts >> 1].astype(np.intp)
                # The last LMS substring is unique, so it gets a size that no other has.
                sizes = lms_positions[np.minimum(indices + 1, count - 1)] - starts + 1
                compare_lengths = sizes * (sizes == _shift_right(sizes, last_size))
                is_distinct = (
                    self.common_prefix(
                        starts, _shift_right(starts, last_start), compare_lengths
                    )
                    < sizes
                )
                names[indices] = last_name - np.cumsum(is_distinct)
                last_name = names[indices[-1]]
                last_start = starts[-1]
                last_size = sizes[-1]
        return names

    def induce(
        self, lms_suffixes: Iterator[Suffixes], max_lcp: int
    ) -> Iterator[Suffixes]:
        """Induce all suffixes in descending order from the LMS suffixes in descending order."""
        with open_spill_file() as file:
            lms_seeds, l_seeds, l_queue, s_queue = (
                SuffixQueue(file, 2 * self.block) for _ in range(4)
            )
            for positions, lcp in lms_suffixes:
                bands = self.band[positions]
                order = np.argsort(bands, kind="stable")
                lms_seeds.push(bands[order], positions[order], lcp[order])
            l_queue.push(self.band[-1:], np.array([len(self.text) - 1]), 0)
            for positions, lcp in _InductionPass(
                self, l_queue, lms_seeds, rising=False
            ).run(max_lcp):
                is_l_type = ~self.rising[positions]
                positions = positions[is_l_type]
                l_seeds.push(self.band[positions], positions, lcp[is_l_type])
            yield from _InductionPass(self, s_queue, l_seeds, rising=True).run(max_lcp)

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
    ) -> np.ndarray:
        """Compute LCPs eight bytes at a time. The lowest differing bit locates the mismatch."""
        max_lcp = np.minimum(max_lcp, len(self.text) - np.maximum(left, right))
        stride = 8 // self.text.itemsize

        def words_match(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            offsets = stride * steps
            return (
                self.eights[left[rows] + offsets] == self.eights[right[rows] + offsets]
            )

        num_matched = stride * _count_leading_matches(
            words_match, (max_lcp - 1) // stride
        )
        diff_bits = self.eights[left + num_matched] ^ self.eights[right + num_matched]
        equal_bits = np.bitwise_count((diff_bits - 1) & ~diff_bits)
        return np.minimum(num_matched + equal_bits // (8 * self.text.itemsize), max_lcp)


class _InductionPass:
    """One induced-sorting pass, which merges the queue and the seeds in sorted order.

    The L-type pass scans suffixes in ascending order, and the S-type pass in descending order.
    Suffix i enqueues suffix i - 1 into its `target` band if that suffix has the type being induced.
    """

    def __init__(
        self,
        level: _RecursionLevel,
        queue: SuffixQueue,
        seeds: SuffixQueue,
        rising: bool,
    ) -> None:
        self.level = level
        self.queue = queue
        self.seeds = seeds
        self.rising = rising
        self.nowhere = level.band.dtype.type(len(level.bounds) - 1)
        self.target = allocate_spillable_array(
            len(level.text), level.band.dtype, level.block
        )
        self.target[0] = self.nowhere
        for chunk in block_slices(len(level.text) - 1, level.block):
            is_other_type = level.rising[chunk] != rising
            self.target[1:][chunk] = np.maximum(
                level.band[chunk], is_other_type * self.nowhere
            )

    def run(self, max_lcp: int) -> Iterator[Suffixes]:
        """Yield the suffixes in scan order. A `max_lcp` of 0 skips LCP computation."""
        level, bands = self.level, range(self.nowhere)
        min_lcp = np.zeros(len(bands), np.int16)
        previous = len(level.text)
        for band in reversed(bands) if self.rising else bands:
            while band in self.queue or band in self.seeds:
                if level.bounds[band + 1] - level.bounds[band] == 1:
                    positions, targets, lcp = self._next_block(band)
                else:
                    positions, targets, lcp = self._whole_band(band, max_lcp > 0)
                if max_lcp:
                    lcp[0] = UNKNOWN
                    unresolved = np.flatnonzero(lcp == UNKNOWN)
                    predecessors = np.where(
                        unresolved > 0, positions[unresolved - 1], previous
                    )
                    lcp[unresolved] = level.common_prefix(
                        positions[unresolved], predecessors, max_lcp
                    )
                lcp = lcp.clip(0, max_lcp)
                yield positions, lcp
                previous = positions[-1]

                indices = np.argsort(targets, kind="stable")[
                    : np.count_nonzero(targets != self.nowhere)
                ]
                targets = targets[indices]
                propagated_lcp = (
                    _propagate_lcp(lcp, indices, targets, min_lcp) if max_lcp else 0
                )
                self.queue.push(targets, positions[indices] - 1, propagated_lcp)

    def _next_block(self, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next positions, targets and LCPs from a single-symbol band of any size.

        Its suffixes are enqueued in sorted order, so only one block is loaded at a time.
        """
        if band not in self.queue:
            positions, lcp = self.seeds.pop(band, self.level.block, backwards=True)
            return positions, self.target[positions], lcp
        queued, lcp = self.queue.pop(band, self.level.block)
        max_depth = 0 if band in self.queue else self.level.block // len(queued)
        positions, targets, _, steps = self._with_chains(queued, band, max_depth)
        depth_order = len(queued) + np.argsort(steps, kind="stable")
        positions[len(queued) :], targets[len(queued) :] = (
            positions[depth_order],
            targets[depth_order],
        )
        return (
            positions,
            targets,
            np.append(lcp + 1, np.full(len(steps), UNKNOWN, np.int16)),
        )

    def _whole_band(
        self, band: int, compute_lcp: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all positions, targets and LCPs of a multi-symbol band, which fits in memory.

        For each symbol, queued suffixes come first, then chained suffixes, then seeds.
        """
        queued, queued_lcp = self.queue.pop(band, np.inf)
        seeds, seed_lcp = self.seeds.pop(band, np.inf, backwards=True)
        dequeued = np.concatenate([queued, seeds])
        text = self.level.text
        positions, targets, roots, steps = self._with_chains(dequeued, band, len(text))
        queued_indices, seed_indices, chain_indices = np.split(
            np.arange(len(positions)), [len(queued), len(dequeued)]
        )

        low, high = self.level.bounds[band : band + 2]
        keys = high - text[positions] if self.rising else text[positions] - low
        keys = keys.astype(np.min_scalar_type(high - low))
        order = np.r_[queued_indices, chain_indices, seed_indices]
        order = order[np.argsort(keys[order], kind="stable")]
        if len(chain_indices):
            parents = np.concatenate(
                [
                    queued_indices,
                    seed_indices,
                    np.where(steps == 1, roots, chain_indices - 1),
                ]
            )
            _sort_chained_suffixes(order, chain_indices, keys[chain_indices], parents)

        lcp = np.zeros(len(order), np.int16)
        if compute_lcp:
            source = (order >= len(queued)).view(np.int8) + (order >= len(dequeued))
            same_symbol = ~changes(keys[order])
            lcp += same_symbol * np.int16(UNKNOWN)
            same_symbol_and_source = same_symbol & ~changes(source)
            indices = np.flatnonzero(same_symbol_and_source & (source == 0))
            lcp[indices] = 1 + _range_minima(
                queued_lcp, order[indices - 1] + 1, order[indices] + 1
            )
            indices = np.flatnonzero(same_symbol_and_source & (source == 1))
            lcp[indices] = seed_lcp[order[indices] - len(queued)]
        return positions[order], targets[order], lcp

    def _with_chains(
        self, positions: np.ndarray, band: int, max_depth: int
    ) -> tuple[np.ndarray, ...]:
        """Append the chains of successively longer suffixes that would be induced into this band.

        Return all positions and targets, plus each appended suffix's root and distance from it.
        Only the last suffix of a chain keeps a target.
        """
        targets = self.target[positions]
        heads = np.flatnonzero(targets == band)
        starts = positions[heads]

        def targets_same_band(rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
            return self.target[starts[rows] - steps] == band

        chain_lengths = _count_leading_matches(
            targets_same_band, np.minimum(starts, max_depth)
        )
        roots = np.repeat(heads, chain_lengths)
        steps = concat_ranges(1, chain_lengths)
        chain_positions = positions[roots] - steps
        targets[roots] = self.nowhere
        chain_targets = np.where(
            steps == np.repeat(chain_lengths, chain_lengths),
            self.target[chain_positions],
            self.nowhere,
        )
        return (
            np.concatenate([positions, chain_positions]),
            np.concatenate([targets, chain_targets]),
            roots,
            steps,
        )


def _band_bounds(text: np.ndarray, block: int) -> np.ndarray:
    """Range-partition the alphabet by sampling, into bands of one symbol or under `block` suffixes."""
    num_bands = max(min(len(text) // 8192, 32), 4 * len(text) // block, 1)
    sample_positions = np.random.default_rng(0).integers(len(text), size=32 * num_bands)
    sample = np.sort(text[sample_positions]).astype(np.int64)
    heavy_hitters = sample[8:][sample[8:] == sample[:-8]]
    return np.unique(
        np.r_[
            text.min(),
            int(text.max()) + 1,
            sample[32::32],
            heavy_hitters,
            heavy_hitters + 1,
        ]
    )


def _assign_bands(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Map each symbol to its band, using a lookup table if the alphabet is small enough."""
    if bounds[-1] > len(symbols):
        return np.searchsorted(bounds[1:], symbols, "right")
    bands = np.arange(len(bounds) - 1, dtype=np.min_scalar_type(len(bounds)))
    return np.repeat(bands, np.diff(bounds[1:], prepend=0))[symbols]


def _sort_chained_suffixes(
    order: np.ndarray, chain_indices: np.ndarray, keys: np.ndarray, parents: np.ndarray
) -> None:
    """Sort each symbol's chained suffixes in place by their parents, using prefix doubling."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    slots = np.sort(rank[chain_indices])
    while True:
        key_order = np.argsort(keys)
        is_distinct = changes(keys[key_order])
        if is_distinct.all():
            order[slots] = chain_indices[key_order]
            return
        rank[chain_indices[key_order]] = np.maximum.accumulate(slots * is_distinct)
        keys = rank[chain_indices] * len(rank) + rank[parents[chain_indices]]
        parents[chain_indices] = parents[parents[chain_indices]]


def _propagate_lcp(
    lcp: np.ndarray, indices: np.ndarray, bands: np.ndarray, min_lcp: np.ndarray
) -> np.ndarray:
    """Return the LCP of each suffix at `indices` with the previous one targeting the same band.

    `min_lcp` holds each band's minimum since that suffix and is updated in place for the next block.
    """
    is_first = changes(bands)
    propagated_lcp = _range_minima(
        lcp, np.where(is_first, 0, _shift_right(indices, 0) + 1), indices + 1
    )
    propagated_lcp[is_first] = np.minimum(
        propagated_lcp[is_first], min_lcp[bands[is_first]]
    )
    np.minimum(min_lcp, lcp.min(), out=min_lcp)
    for run in runs(bands):
        min_lcp[bands[run.start]] = lcp[indices[run.stop - 1] + 1 :].min(
            initial=MAX_PREFIX
        )
    return propagated_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries by covering each with two overlapping power-of-two ranges."""
    minima, width = values[starts], 1
    long_ranges = np.flatnonzero(ends - starts > 1)
    levels = np.frexp((ends - starts)[long_ranges])[1].astype(np.int8)
    for level in range(2, levels.max(initial=0) + 1):
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        rows = long_ranges[levels == level]
        minima[rows] = np.minimum(values[starts[rows]], values[ends[rows] - width])
    return minima


def _count_leading_matches(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray], max_steps: np.ndarray
) -> np.ndarray:
    """Count each row's consecutive steps from 0 that satisfy `predicate`, up to its `max_steps`."""
    lengths = np.zeros(len(max_steps), np.int64)
    rows = np.flatnonzero(max_steps > 0)
    offset = 0
    while len(rows):
        width = max(min(offset, 65_536 // len(rows)), 1)
        limits = max_steps[rows]
        matches = predicate(
            rows, np.minimum(np.arange(offset, offset + width)[:, None], limits - 1)
        )
        num_matched = (
            matches[0] if width == 1 else np.logical_and.accumulate(matches).sum(axis=0)
        )
        lengths[rows] = np.minimum(num_matched + offset, limits)
        offset += width
        rows = rows[np.flatnonzero((num_matched == width) & (limits > offset))]
    return lengths


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values], dtype=values.dtype)[:-1]
