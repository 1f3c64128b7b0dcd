"""Array operations for the partition filter of a set similarity join, run locally within a task.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (VLDB 2016).
The token universe is partitioned into segments. Each segment of a set is assigned a depth of 0, 1 or 2, such that the
depths sum to more than the number of tokens in which a matching set can differ. By the pigeonhole principle, some
segment then differs in fewer tokens than its depth: it is equal in both sets, or equal after one deletion.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobmart.llm.batches import concat_ranges, start_offsets
from jobmart.llm.words import Words, hash_words, scrambled

# Index entry kinds: a set's non-empty subset in one segment, an empty subset, or a subset with one token deleted.
SUBSET, EMPTY_SUBSET, DELETION = 0, 1, 2

_TOKENS_PER_MATMUL = 4096


def compute_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, concatenated, and the number of hashes per text."""
    words = Words.of(pc.ascii_lower(texts))
    sizes = np.where(words.counts > 0, np.maximum(words.counts - length + 1, 1), 0)
    tokens = words.ngram_hashes(hash_words(words.distinct)[words.codes], length)
    tokens = tokens[concat_ranges(start_offsets(words.counts), sizes)]
    starts = start_offsets(sizes)
    for start, end in zip(starts.tolist(), (starts + sizes).tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = tokens[1:] != tokens[:-1]
    is_first[starts[sizes > 0]] = True
    return tokens[is_first], np.bincount(
        np.repeat(np.arange(len(sizes)), sizes)[is_first], minlength=len(sizes)
    )


class SegmentSubsets(NamedTuple):
    """Sets partitioned into segments. Each segment has an ``owner`` set, a ``number`` within it, and a subset ``key``.

    A key is the sum of the subset's ``tokens`` and a salt. ``slots`` maps each token to its segment.
    """

    owner: np.ndarray
    number: np.ndarray
    key: np.ndarray
    tokens: np.ndarray
    slots: np.ndarray

    def filled(self) -> np.ndarray:
        return np.bincount(self.slots, minlength=len(self.key)) > 0

    def deletion_keys(self) -> np.ndarray:
        """Return, for each token, the key of its subset with that token deleted."""
        return self.key[self.slots] - self.tokens


class SizeBands:
    """Set size bands, fewer than 64, that grow by a factor of 1.5. A pair is compared in its smaller set's band."""

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("the similarity must be a percentage above 0")
        lower_bounds = [1]
        while lower_bounds[-1] < 1 << 31:
            lower_bounds.append(lower_bounds[-1] * 3 // 2 + 1)
        self.lows = np.array(lower_bounds)
        self.percent = percent

    def placements(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of set indices and bands, covering every band in which a set can have a match."""
        min_band, max_band = (
            np.searchsorted(
                self.lows, [-(-sizes * self.percent // 100), sizes], "right"
            )
            - 1
        )
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        return np.repeat(np.arange(len(sizes)), band_counts), concat_ranges(
            min_band, band_counts
        )

    def differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set and a match in the given band."""
        upper_bound = self.lows[bands + 1] - 1
        max_match_size = np.where(
            sizes <= upper_bound, sizes * 100 // self.percent, upper_bound
        )
        return (sizes + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def segments(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count: 25% over the pigeonhole minimum, so sets can skip frequent subsets."""
        return (self.differences(self.lows[bands + 1] - 1, bands) + 1) * 5 // 4 + 1

    def cut(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        set_indices: np.ndarray,
        bands: np.ndarray,
    ) -> SegmentSubsets:
        """Partition each set into its band's segments. Owners index the parallel ``set_indices`` and ``bands``."""
        segment_counts = self.segments(bands)
        set_sizes = sizes[set_indices]
        tokens = tokens[concat_ranges(start_offsets(sizes)[set_indices], set_sizes)]
        token_segments = (tokens >> 32) * np.repeat(
            segment_counts.astype(np.uint64), set_sizes
        ) >> 32
        slots = np.repeat(
            start_offsets(segment_counts), set_sizes
        ) + token_segments.view(np.int64)
        keys = scrambled(
            concat_ranges((bands + 1) << 40, segment_counts).view(np.uint64)
        )
        np.add.at(keys, slots, tokens)
        return SegmentSubsets(
            np.repeat(np.arange(len(set_indices)), segment_counts),
            concat_ranges(0, segment_counts),
            keys,
            tokens,
            slots,
        )


def allocate_probe_depths(
    depth1_cost: np.ndarray, depth2_cost: np.ndarray | None, differences: int
) -> np.ndarray:
    """Greedily assign segment depths that sum to ``differences + 1``, taking the cheapest increments first.

    The costs are the number of index entries a segment matches at depth 1, and the additional number at depth 2.
    """
    step_costs = (
        depth1_cost
        if depth2_cost is None
        else np.append(depth1_cost, np.maximum(depth1_cost, depth2_cost))
    )
    selected_steps = np.argsort(step_costs, kind="stable")[: differences + 1]
    return np.bincount(selected_steps % len(depth1_cost), minlength=len(depth1_cost))


def compute_intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes between two blocks of sets by multiplying their incidence matrices."""
    common_tokens = pa.array(np.intersect1d(left[0], right[0]))

    def iter_incidence_matrices(tokens: np.ndarray, sizes: np.ndarray):
        rows = np.repeat(np.arange(len(sizes)), sizes)
        columns = pc.index_in(tokens, common_tokens).fill_null(-1).to_numpy()
        for start in range(0, len(common_tokens), _TOKENS_PER_MATMUL):
            matrix = np.zeros(
                (len(sizes), min(_TOKENS_PER_MATMUL, len(common_tokens) - start)),
                np.float32,
            )
            in_chunk = (columns >= start) & (columns < start + _TOKENS_PER_MATMUL)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    intersection_sizes = np.zeros((len(left[1]), len(right[1])), np.int64)
    for left_matrix, right_matrix in zip(
        iter_incidence_matrices(*left), iter_incidence_matrices(*right)
    ):
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection_sizes
