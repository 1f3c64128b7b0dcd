"""Find maximal repeats using a word-level suffix array and its longest common prefix (LCP) intervals."""

from typing import NamedTuple

import numpy as np

from jobmart.llm.symbols import SymbolSequence


def build_suffix_array(values: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence whose last symbol is unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, "Faster suffix
    sorting", 2007). Natural-language text converges in three or four passes.
    """
    suffix_array = np.arange(len(values))
    ranks = np.empty(len(values), np.int64)
    unsorted_indices = suffix_array.copy()
    keys = values
    prefix_length = 1
    while len(unsorted_indices):
        key_order = np.argsort(keys)
        suffixes = suffix_array[unsorted_indices[key_order]]
        keys = keys[key_order]
        suffix_array[unsorted_indices] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(unsorted_indices * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unsorted_indices = unsorted_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * len(values) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: SymbolSequence, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length in words of the longest common prefix of each suffix and its predecessor in ``suffix_array``.

    If both are preceded by the same word, their LCP is one less than that of the two suffixes starting at that word.
    Only the remaining, irreducible values are computed by direct comparison (Kärkkäinen, Manzini and Puglisi,
    "Permuted longest-common-prefix array", 2009).
    """
    positions = np.arange(len(suffix_array))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.flatnonzero(
        symbols.values[positions - 1] != symbols.values[predecessors - 1]
    )
    match_ends = positions.copy()
    match_ends[irreducible] += symbols.common_lengths(
        irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


class MaximalRepeats(NamedTuple):
    """Word sequences that repeat within a text and cannot be extended left or right without losing an occurrence.

    ``examples`` holds one position per repeat. ``starts`` and ``lengths`` describe a subset of the occurrences whose
    spans cover all the others, since the total number of occurrences can be quadratic.
    """

    examples: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def find_maximal_repeats(
    symbols: SymbolSequence, suffix_array: np.ndarray, lcp: np.ndarray, least_words: int
) -> MaximalRepeats:
    """Find the maximal repeats of at least ``least_words`` words from a suffix array and its LCP array.

    An LCP interval, a range of suffixes that share a longer prefix with each other than with their neighbours, is a
    right-maximal repeat. It is also left-maximal if its suffixes are not all preceded by the same word.
    """
    meets_min_length = lcp >= least_words
    in_interval = meets_min_length | np.append(meets_min_length[1:], False)
    suffix_array = suffix_array[in_interval]
    lcp = (lcp * meets_min_length)[in_interval]
    lcp_indices = np.flatnonzero(lcp)
    left_bounds = _previous_smaller_indices(lcp)[lcp_indices]
    right_bounds = (
        len(lcp) - 2 - _previous_smaller_indices(lcp[::-1])[::-1][lcp_indices]
    )
    left_context_changes = np.cumsum(
        np.diff(symbols.values[suffix_array - 1], prepend=-1) != 0
    )
    is_maximal = left_context_changes[right_bounds] > left_context_changes[left_bounds]
    _, unique_indices = np.unique(
        (left_bounds * len(lcp) + right_bounds)[is_maximal], return_index=True
    )
    lcp_indices = lcp_indices[is_maximal]
    return MaximalRepeats(
        suffix_array[lcp_indices[unique_indices]],
        np.append(suffix_array[lcp_indices - 1], suffix_array[lcp_indices]),
        np.tile(lcp[lcp_indices], 2),
    )


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each element, or -1 if there is none."""
    values, result = values.tolist(), []
    for index, value in enumerate(values):
        candidate = index - 1
        while candidate >= 0 and values[candidate] >= value:
            candidate = result[candidate]
        result.append(candidate)
    return np.array(result, np.int64)
