"""Frequent prefix counting over many short rows using multikey quicksort (Bentley and Sedgewick, SODA 1997)."""

from typing import NamedTuple

import numpy as np

# Sentinel that follows the last key of a row shorter than the matrix width.
END_KEY = -1


class Prefixes(NamedTuple):
    """Parallel arrays of each prefix's representative ``row``, its ``length`` in keys and its weighted ``count``."""

    row: np.ndarray
    length: np.ndarray
    count: np.ndarray


def find_frequent_prefixes(
    keys: np.ndarray, weights: np.ndarray, split_depths: np.ndarray, min_count: int
) -> Prefixes:
    """Return the row prefixes of a key matrix whose weighted count is at least ``min_count``.

    Each partition of pointers is split three ways around a pivot key. The equal partition gives the count of a prefix,
    and only its pointers advance to the next key. Partitions too small to contain a frequent prefix are pruned without
    sorting. All partitions are split in one vectorised step, so the iteration count is about logarithmic in the rows.

    Prefixes within a row's first ``split_depths`` keys also occur outside this matrix, so they are always counted.
    """
    width = keys.shape[1]
    flat_keys = keys.ravel()
    rng = np.random.default_rng(0)
    prune_weights = np.where(
        np.arange(width) < split_depths[:, None], min_count, weights[:, None]
    ).ravel()
    pointers, sizes, prefixes = (
        np.arange(len(keys)) * width,
        np.array([len(keys)]),
        [np.empty((3, 0), np.int64)],
    )
    while len(pointers):
        starts, current_keys = np.cumsum(sizes) - sizes, flat_keys[pointers]
        pivots = np.repeat(current_keys[starts + rng.integers(sizes)], sizes)
        less, greater, (equal, equal_sizes) = (
            _prune_partitions(
                pointers.compress(mask),
                np.add.reduceat(mask, starts, dtype=np.int64),
                prune_weights,
                min_count,
            )
            for mask in (
                current_keys < pivots,
                current_keys > pivots,
                (current_keys == pivots) & (current_keys != END_KEY),
            )
        )
        equal_starts = np.cumsum(equal_sizes) - equal_sizes
        row, depth = np.divmod(equal[equal_starts], width)
        prefixes.append(
            [
                row,
                depth + 1,
                np.add.reduceat(weights[equal // width], equal_starts, dtype=np.int64),
            ]
        )
        advanced = _select_partitions(equal + 1, equal_sizes, depth + 1 < width)
        pointers, sizes = map(np.concatenate, zip(less, advanced, greater))
    return Prefixes(*np.concatenate(prefixes, axis=1))


def _prune_partitions(
    pointers: np.ndarray, sizes: np.ndarray, prune_weights: np.ndarray, min_count: int
) -> tuple:
    sizes = sizes[sizes > 0]
    totals = np.add.reduceat(
        prune_weights[pointers], np.cumsum(sizes) - sizes, dtype=np.int64
    )
    return _select_partitions(pointers, sizes, totals >= min_count)


def _select_partitions(
    pointers: np.ndarray, sizes: np.ndarray, mask: np.ndarray
) -> tuple:
    """Return the pointers and sizes of the partitions selected by ``mask``."""
    return pointers[np.repeat(mask, sizes)], sizes[mask]
