"""Where to cut the names of each length into segments, so that few of them share a signature by chance.

The similarity join is exact wherever the cuts lie. But equal cuts make signatures out of words like "groupe" or
"services", and all names that end in such a word then meet. So the substrings of each length are counted, and borders
are moved for as long as that lowers the number of look-ups that would hit a name.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import combinations, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, get, xxhash64

from jobmart.functions.literals import collection_literal
from jobmart.operators.numbering import top_per_group

# Substrings are counted in this many names of each length, chosen by hash. That affects the work, never the pairs.
MEASURED_NAMES = 400
# Measuring would cost more than it saves for a length with fewer names than that, or with more characters than this.
MAX_TUNED_LENGTH = 48
# Keeps rounding in threshold * length from demanding one matching character too many.
EPSILON = 1e-9

_HASH_BASE = 0x9E3779B97F4A7C15


class Cut(NamedTuple):
    """Segment i of a name of ``long_size`` characters has its head between ``borders`` 2i and 2i + 1, and its tail
    up to the next. Without any segment, the names of that length are found by their length alone.
    """

    long_size: int
    borders: Sequence[int]

    @classmethod
    def equal(cls, size: int, names: int, threshold: float) -> "Cut":
        """One segment more than a pair can have characters to spare.

        A length with no more names than that gets none, which keeps a few very long names from causing millions of
        look-ups.
        """
        parts = 1 + max(
            total - 2 * min_matching_chars(total, threshold)
            for total in (2 * size - 1, 2 * size)
        )
        ends = (
            [part * size // parts for part in range(parts + 1)] if names > parts else []
        )
        return cls(
            size,
            [
                0,
                *(
                    border
                    for start, end in pairwise(ends)
                    for border in ((start + end + 1) // 2, end)
                ),
            ],
        )

    @property
    def parts(self) -> int:
        return len(self.borders) // 2

    def partners(self, threshold: float) -> Iterator[tuple[int, int, int]]:
        """Each length of a similar name that is no longer, and how many characters the longer and it can spare."""
        for size in range(1, self.long_size + 1):
            if (
                matching := min_matching_chars(size + self.long_size, threshold)
            ) <= size:
                yield size, self.long_size - matching, size - matching


def min_matching_chars(total_size: int, threshold: float) -> int:
    """How many characters of each must match for two names of this total length to reach the threshold."""
    return math.ceil(threshold / 2 * total_size - EPSILON)


class CutCache:
    """Cuts that serve one search after another. A length is measured again only once its names have doubled.

    ``measured`` lists each measured length, how many names it had then, and its borders. It can be stored as JSON.
    """

    def __init__(self, measured: Sequence[Sequence] = ()):
        self.measured = list(measured)

    def cuts_for(
        self, names: DataFrame, names_by_size: Mapping[int, int], threshold: float
    ) -> list[Cut]:
        valid = [
            (size, count, borders)
            for size, count, borders in self.measured
            if 0 < names_by_size.get(size, 0) < 2 * count
            and len(borders)
            == len(Cut.equal(size, names_by_size[size], threshold).borders)
        ]
        kept = [Cut(size, borders) for size, _, borders in valid]
        cuts = measured_cuts(names, names_by_size, threshold, kept)
        fresh = (
            cut for cut in cuts if cut not in kept and _should_tune(cut, names_by_size)
        )
        self.measured = [
            *valid,
            *((size, names_by_size[size], borders) for size, borders in fresh),
        ]
        return cuts


def _should_tune(cut: Cut, names_by_size: Mapping[int, int]) -> bool:
    return (
        cut.parts > 1
        and cut.long_size <= MAX_TUNED_LENGTH
        and names_by_size[cut.long_size] >= MEASURED_NAMES
    )


def measured_cuts(
    names: DataFrame,
    names_by_size: Mapping[int, int],
    threshold: float,
    kept: Sequence[Cut] = (),
) -> list[Cut]:
    """The cut for each ``size`` of a ``name``. Each length not ``kept`` is measured in a task, with its partners."""
    cuts = {
        size: Cut.equal(size, count, threshold) for size, count in names_by_size.items()
    }
    cuts |= {cut.long_size: cut for cut in kept}
    long_sizes = [[] for _ in range(MAX_TUNED_LENGTH + 1)]
    for cut in cuts.values():
        if cut not in kept and _should_tune(cut, names_by_size):
            for size, _, _ in cut.partners(threshold):
                long_sizes[size].append(cut.long_size)
    if not any(long_sizes):
        return list(cuts.values())

    def measure(sample: pa.Table) -> pa.Table:
        cut = cuts[sample["long_size"][0].as_py()]
        return pa.Table.from_pylist(
            [
                tune_cut(
                    cut, sample["name"].to_pylist(), names_by_size, threshold
                )._asdict()
            ]
        )

    chosen = top_per_group(
        names.select("name", "size"), ["size"], [xxhash64("name")], MEASURED_NAMES
    )
    dealt = chosen.withColumn(
        "long_size",
        explode(get(collection_literal(long_sizes, "array<array<bigint>>"), "size")),
    )
    dealt = dealt.repartition(
        min(len(cuts), names.sparkSession.sparkContext.defaultParallelism), "long_size"
    )
    found = (
        dealt.groupBy("long_size")
        .applyInArrow(measure, "long_size bigint, borders array<bigint>")
        .collect()
    )
    return list((cuts | {row.long_size: Cut(*row) for row in found}).values())


def tune_cut(
    cut: Cut, sample: Sequence[str], names_by_size: Mapping[int, int], threshold: float
) -> Cut:
    """Shift runs of neighbouring borders by one character, until no such shift spares the sample a hit.

    No single shift gets a segment out of a long common word, so the search starts from the best of the cuts that leave
    some characters at either end to the outer segment.
    """
    hits_on = cache(_NameSample(cut, sample, names_by_size, threshold).hits)

    def hits(borders: list[int]) -> float:
        padded = [0, 0, *borders]
        return sum(
            hits_on(part, *padded[2 * part : 2 * part + 3], padded[2 * part + 4])
            for part in range(cut.parts)
        )

    def squeezed(before: int, after: int) -> list[int]:
        size = cut.long_size
        return [
            0,
            *(
                before + border * (size - before - after) // size
                for border in cut.borders[1:-1]
            ),
            size,
        ]

    margins = range(cut.long_size // 2 + 1)
    best = min(
        (squeezed(*ends) for margin in margins for ends in ((0, margin), (margin, 0))),
        key=hits,
    )
    fewest, settled = hits(best), False
    while not settled:
        settled = True
        for (first, last), step in product(
            combinations(range(1, len(best)), 2), (-1, 1)
        ):
            moved = [
                *best[:first],
                *(border + step for border in best[first:last]),
                *best[last:],
            ]
            if moved == sorted(moved) and (found := hits(moved)) < fewest:
                best, fewest, settled = moved, found, False
    return cut._replace(borders=best)


class _NameSample:
    """Some names of one length and of its partner lengths, with the look-ups that each would make for each segment."""

    def __init__(
        self,
        cut: Cut,
        names: Sequence[str],
        names_by_size: Mapping[int, int],
        threshold: float,
    ):
        sizes = np.array([len(name) for name in names])
        letters = (
            np.array(names, f"U{cut.long_size}").view(np.uint32).reshape(len(names), -1)
        )
        self.prefixes = np.zeros((cut.long_size + 1, len(names)), np.uint64)
        for place, column in enumerate(letters.T):
            self.prefixes[place + 1] = (
                self.prefixes[place] * np.uint64(_HASH_BASE) + column
            )
        self.long_names = np.flatnonzero(sizes == cut.long_size)
        self.weights = (
            np.array([names_by_size[size] for size in sizes.tolist()])
            / np.bincount(sizes)[sizes]
        )
        look_ups = [[np.empty((3, 0), np.int64)] for _ in range(cut.parts)]
        for size, long_spare, short_spare in cut.partners(threshold):
            for x, y in product(range(long_spare + 1), range(short_spare + 1)):
                look_ups[x + y].append(
                    np.broadcast_arrays(np.flatnonzero(sizes == size), x, y)
                )
        self.look_ups = [np.concatenate(columns, axis=1) for columns in look_ups]

    def hits(self, part: int, head: int, tail: int, start: int, end: int) -> float:
        """How many look-ups find a name under a segment's signatures, given the head and tail of the one before."""
        names, x, y = self.look_ups[part]
        own = self._hashes(self.long_names, tail, end)
        sought = self._hashes(names, tail, end, y - x)
        with_tail = self._meetings(own, sought, names)
        if part == 0:
            return with_tail
        slips = np.repeat([1, -1], [np.count_nonzero(x), np.count_nonzero(y)])
        names, shifts = (
            np.append(column[x > 0], column[y > 0]) for column in (names, y - x)
        )
        own = (
            self._hashes(self.long_names, start, end)
            ^ self._hashes(self.long_names, head, tail) << 1
        )
        sought = (
            self._hashes(names, start, end, shifts)
            ^ self._hashes(names, head, tail, shifts + slips) << 1
        )
        return with_tail + self._meetings(own, sought, names)

    def _hashes(
        self, names: np.ndarray, start: int, end: int, shifts: np.ndarray | int = 0
    ) -> np.ndarray:
        before, through = (
            self.prefixes[np.clip(at + shifts, 0, len(self.prefixes) - 1), names]
            for at in (start, end)
        )
        return (
            through - before * np.uint64(pow(_HASH_BASE, end - start, 1 << 64))
        ) * np.uint64(_HASH_BASE)

    def _meetings(
        self, own: np.ndarray, sought: np.ndarray, seekers: np.ndarray
    ) -> float:
        signatures, counts = np.unique(own, return_counts=True)
        nearest = np.minimum(np.searchsorted(signatures, sought), len(signatures) - 1)
        return float(
            (counts[nearest] * self.weights[seekers])[
                signatures[nearest] == sought
            ].sum()
        )
