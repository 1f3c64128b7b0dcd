"""Ratcliff-Obershelp similarity: twice the number of matching characters divided by the total length of both names."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from jobmart.functions.text import Text


def similarity(first: str, second: str) -> float:
    """Score two names by matching their longest common substring, then recursing to its left and right.

    Ties go to the earliest substring in ``first``, so swapping the names can change the score.
    """
    matched_chars, stack = 0, [(first, second)]
    while stack:
        left, right = stack.pop()
        start = size = cursor = 0
        while cursor + size < len(left):
            if left[cursor : cursor + size + 1] in right:
                start, size = cursor, size + 1
            else:
                cursor += 1
        if size:
            before, _, after = right.partition(left[start : start + size])
            matched_chars += size
            stack += [(left[:start], before), (left[start + size :], after)]
    return 2 * matched_chars / (len(first) + len(second))


def _to_code_point_matrix(names: list[str], padding: int) -> np.ndarray:
    """Convert names to a padded matrix of code points, with one column per name."""
    matrix = np.array(names, dtype=str).view(np.int32).reshape(len(names), -1).T
    return np.ascontiguousarray(np.where(matrix == 0, padding, matrix))


def similarity_upper_bounds(names_a: list[str], names_b: list[str]) -> np.ndarray:
    """Return an upper bound on each pair's similarity, based on its longest common subsequence (LCS).

    The bound holds because matching characters always form a common subsequence. The LCS is vectorized across pairs,
    which are bucketed by length to limit padding.
    """
    total_lengths = np.array(
        [len(first) + len(second) for first, second in zip(names_a, names_b)],
        dtype=np.int64,
    )
    upper_bounds = np.zeros(len(total_lengths))
    for bucket in np.unique(total_lengths // 32):
        indices = np.flatnonzero(total_lengths // 32 == bucket)
        chars_b = _to_code_point_matrix([names_b[i] for i in indices], padding=-1)
        lcs_lengths = np.zeros(
            (len(chars_b) + 1, len(indices)), np.min_scalar_type(len(chars_b))
        )
        for chars_a in _to_code_point_matrix([names_a[i] for i in indices], padding=-2):
            np.maximum(
                lcs_lengths[1:],
                lcs_lengths[:-1] + (chars_b == chars_a),
                out=lcs_lengths[1:],
            )
            np.maximum.accumulate(lcs_lengths, axis=0, out=lcs_lengths)
        upper_bounds[indices] = 2.0 * lcs_lengths[-1] / total_lengths[indices]
    return upper_bounds


def bidirectional_similarity(name_a: Text, name_b: Text, threshold: float) -> Column:
    """Return a struct of ``score_ab`` and ``score_ba``, the similarity of two non-empty names in each direction.

    Both scores are 0 for pairs whose upper bound is below the threshold.
    """

    @arrow_udf("score_ab double, score_ba double")
    def score_pairs(names_a: pa.Array, names_b: pa.Array) -> pa.Array:
        values_a = names_a.to_pylist()
        values_b = names_b.to_pylist()
        forward, backward = np.zeros((2, len(values_a)))
        for i in np.flatnonzero(
            similarity_upper_bounds(values_a, values_b) >= threshold
        ).tolist():
            forward[i] = similarity(values_a[i], values_b[i])
            backward[i] = similarity(values_b[i], values_a[i])
        return pa.StructArray.from_arrays([forward, backward], ["score_ab", "score_ba"])

    return score_pairs(name_a, name_b)


def minhash_bands(name: Text, num_bands: int, band_size: int) -> Column:
    """Return one deterministic hash per LSH band of the MinHash signature of a name's character bigrams."""
    multipliers = (
        np.random.RandomState(0).randint(
            1 << 63, size=(num_bands, band_size, 2), dtype=np.uint64
        )
        * 2
        + 1
    )

    @arrow_udf("array<bigint>")
    def compute_band_hashes(names: pa.Array) -> pa.Array:
        padded = [f" {value}" for value in names.to_pylist()]
        code_points = np.frombuffer(
            f"{''.join(padded)} ".encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        bigrams, bigram_indices = np.unique(
            code_points[:-1] << 21 | code_points[1:], return_inverse=True
        )
        starts = np.cumsum([0, *map(len, padded)])[:-1]
        signatures = np.zeros((len(padded), num_bands), np.uint64)
        for band, hash_functions in enumerate(multipliers):
            for multiplier_a, multiplier_b in hash_functions:
                mixed = bigrams * multiplier_a
                min_hashes = np.minimum.reduceat(
                    ((mixed ^ mixed >> 32) * multiplier_b)[bigram_indices], starts
                )
                signatures[:, band] += min_hashes * multiplier_a
        return pa.ListArray.from_arrays(
            np.arange(len(padded) + 1) * num_bands, signatures.view(np.int64).ravel()
        )

    return compute_band_hashes(name)
