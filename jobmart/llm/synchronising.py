"""Find all runs (maximal repetitions) in a string using string synchronising sets (Kempa and Kociumaka, STOC 2019).

At scale t, every window of t symbols is hashed. A position is *synchronising* if the minimum hash of the t + 1 windows
starting there belongs to the first or last window. This depends only on the position's *context*, the next 2t symbols,
so two occurrences of a substring select the same positions, about two in every t. Windows with a period of at most
t / 2 are excluded, since otherwise every position in such a *highly periodic region* would be selected. Any other
substring of 3t - 1 symbols contains a complete synchronising context.

A run of period q contains two occurrences of a substring of at least q symbols, q positions apart. So for q from 3t - 1
up to the next scale's minimum period, either two synchronising positions with equal contexts yield q as a candidate, or
both occurrences lie in adjacent highly periodic regions. Periods too small for the initial scale are detected directly
and provide the initial regions; the runs found at each scale become the regions for larger scales.

Hashes only generate candidates. Each run is verified by comparing symbols, so the result is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from jobmart.llm.batches import concat_ranges
from jobmart.llm.symbols import SymbolSequence
from jobmart.llm.words import scrambled

_INITIAL_SCALE = 2
_SENTINEL_HASH = np.iinfo(np.uint64).max


class Runs(NamedTuple):
    """Half-open intervals [``start``, ``end``) in which symbols ``period`` positions apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    @property
    def length(self) -> np.ndarray:
        return self.end - self.start

    def at(self, indexer: np.ndarray | slice) -> "Runs":
        return self._make(column[indexer] for column in self)


def find_all_runs(symbols: SymbolSequence) -> Runs:
    """Return every maximal interval that spans its smallest period at least twice, sorted by start and period."""
    runs = _deduplicate_runs(
        [
            _find_runs_with_period(symbols, period)
            for period in range(1, _periods_for_scale(_INITIAL_SCALE).start)
        ]
    )
    positions, scale = np.arange(len(symbols.values)), _INITIAL_SCALE
    window_hashes = _double_window_hashes(scrambled(symbols.values.view(np.uint64)), 1)
    while len(positions) >= 2 * _periods_for_scale(scale).start:
        context_hashes = _double_window_hashes(window_hashes, scale)
        regions = runs.at((2 * runs.period <= scale) & (runs.length >= scale))
        is_periodic = symbols.within(regions.start, regions.end - scale + 1)[positions]
        sync_indices = _find_synchronising_positions(
            np.where(is_periodic, _SENTINEL_HASH, window_hashes >> 1), scale
        )
        sync_indices = sync_indices[
            _find_duplicate_indices(context_hashes[sync_indices])
        ]
        regions = regions.at(regions.length >= _periods_for_scale(scale).start)
        new_runs = [
            _extended(symbols, seeds)
            for seeds in _seeds_from_equal_contexts(
                positions[sync_indices], context_hashes[sync_indices], scale
            )
        ]
        new_runs.append(
            _extended(
                symbols,
                _seeds_from_adjacent_regions(
                    symbols, regions, positions, window_hashes, scale
                ),
            )
        )
        runs = _deduplicate_runs([runs, *new_runs])

        # Prune texts with neither duplicate contexts nor a long periodic region: larger scales cannot find runs there.
        has_repeats = np.zeros(symbols.texts + 1, bool)
        has_repeats[
            symbols.text_at(np.append(positions[sync_indices], regions.start))
        ] = True
        keep_mask = has_repeats[symbols.text_at(positions)]
        positions, window_hashes, scale = (
            positions[keep_mask],
            context_hashes[keep_mask],
            2 * scale,
        )
    return runs


def _periods_for_scale(scale: int) -> range:
    return range(3 * scale - 1, 6 * scale - 1)


def _find_runs_with_period(symbols: SymbolSequence, period: int) -> Runs:
    is_match = symbols.values[period:] == symbols.values[:-period]
    starts, ends = (np.flatnonzero(np.diff(is_match)) + 1).reshape(-1, 2).T
    return Runs(starts, ends + period, np.full(len(starts), period)).at(
        ends - starts >= period
    )


def _double_window_hashes(window_hashes: np.ndarray, scale: int) -> np.ndarray:
    """Hash windows of twice the length. A window past the end of its text contains a separator and matches no other."""
    return scrambled(window_hashes * np.uint64(3) + np.roll(window_hashes, -scale))


def _find_synchronising_positions(window_hashes: np.ndarray, scale: int) -> np.ndarray:
    rolling_min, width = window_hashes, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(window_hashes[:-scale], window_hashes[scale:])
    return np.flatnonzero(
        (endpoint_min <= rolling_min[:-1]) & (endpoint_min != _SENTINEL_HASH)
    )


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur more than once, sorted by value and then by index."""
    order = np.argsort(values)
    equals_next = np.diff(values[order]) == 0
    duplicate_indices = np.union1d(order[:-1][equals_next], order[1:][equals_next])
    return duplicate_indices[np.argsort(values[duplicate_indices], kind="stable")]


def _seeds_from_equal_contexts(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> Iterator[Runs]:
    """Yield one-period seeds from each position to the next occurrence of its context, then the second next, and so on.

    Equal contexts are more than half a scale apart, so fewer than twelve lie within the scale's maximum period.
    """
    periods = _periods_for_scale(scale)
    candidates = np.arange(len(positions))
    offset = 1
    while len(candidates := candidates[candidates + offset < len(positions)]):
        candidates = candidates[
            (context_hashes[candidates] == context_hashes[candidates + offset])
            & (positions[candidates + offset] - positions[candidates] < periods.stop)
        ]
        seeds = Runs(
            positions[candidates],
            positions[candidates + offset],
            positions[candidates + offset] - positions[candidates],
        )
        yield seeds.at(seeds.period >= periods.start)
        offset += 1


def _seeds_from_adjacent_regions(
    symbols: SymbolSequence,
    regions: Runs,
    positions: np.ndarray,
    window_hashes: np.ndarray,
    scale: int,
) -> Runs:
    """Return seeds that span the boundary between two regions with the same pattern, as in "ababa ababa".

    Matching contexts do not cover this case. Every shift that aligns the two regions in phase is a period, within the
    extent of both regions.
    """
    boundaries = np.flatnonzero(
        (regions.end[:-1] >= regions.start[1:]) & (np.diff(regions.period) == 0)
    )
    periods = _periods_for_scale(scale)
    shift_counts = (
        np.minimum(regions.length[boundaries] + 1, periods.stop) - periods.start
    )
    boundaries = np.repeat(boundaries, shift_counts)
    period = concat_ranges(periods.start, shift_counts)
    end_indices = np.searchsorted(positions, regions.end[boundaries])
    in_phase = window_hashes[end_indices - period] == window_hashes[end_indices]
    left = regions.at(boundaries[in_phase])
    right = regions.at(boundaries[in_phase] + 1)
    period = period[in_phase]
    seeds = Runs(
        np.maximum(left.start, right.start - period),
        np.minimum(left.end + period, right.end),
        period,
    )
    return seeds.at(
        symbols.common_lengths(left.end - period, left.end, left.period) == left.period
    )


def _extended(symbols: SymbolSequence, seeds: Runs) -> Runs:
    """Extend seeds into maximal runs. Each stops at the next seed with the same period, so a run is scanned once."""
    start, end, period = seeds.at(
        np.argsort(seeds.period * len(symbols.values) + seeds.start)
    )
    max_extension = np.full(len(start), len(symbols.values))
    with_successor = np.flatnonzero(np.diff(period) == 0)
    max_extension[with_successor] = np.maximum(
        start[with_successor + 1] + period[with_successor] - end[with_successor], 0
    )
    extension = symbols.common_lengths(end - period, end, max_extension)
    last_indices = np.flatnonzero(extension < max_extension)
    first_indices = np.append(0, last_indices + 1)[:-1]
    start = start[first_indices]
    end = (end + extension)[last_indices]
    period = period[first_indices]
    start = start - symbols.common_lengths(start - 1, start + period - 1, step=-1)
    return Runs(start, end, period).at(end - start >= 2 * period)


def _deduplicate_runs(parts: list[Runs]) -> Runs:
    """Deduplicate runs by (start, end), keeping the smallest period, since multiples of it may also be detected."""
    runs = Runs(*map(np.concatenate, zip(*parts)))
    runs = runs.at(np.lexsort((runs.period, runs.start)))
    _, first_indices = np.unique(runs.start << 32 | runs.end, return_index=True)
    return runs.at(np.sort(first_indices))
