"""Candidate generation for similar names. Signatures are computed locally in each task and are never shuffled.

A name probes hundreds of signatures but can only match a few lengths. The names of each length are therefore
partitioned across the rows of a grid, and their potential shorter matches across its columns. Every pair falls in
exactly one tile, which joins and filters its names as described in ``similar_names``, in bounded chunks.

Names are shuffled in bundles: many names of the same length concatenated into one string. Replicating them to the tiles
then adds no per-name overhead, and Spark sorts and serializes a single row for thousands of names.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, concat_ws, expr, pmod

from jobmart.operators.frames import create_small_df
from jobmart.operators.segment_borders import Cut

# Approximate maximum number of names on each side of a tile. A long name counts once per _NAME_SIZE characters.
TILE_NAMES, _NAME_SIZE = 150_000, 32
# Approximate number of bundles on each side of a full tile, which is enough to distribute them evenly.
_BUNDLES_PER_TILE = 64
# Approximate number of index probes, and then of matched pairs, that a tile processes at a time.
_CHUNK_SIZE = 1 << 17
# The longest common subsequence (LCS) is computed in _WORD_BITS-bit words, for names that fit in _MOST_WORDS words.
_WORD_BITS, _MOST_WORDS = 63, 4
_NUM_LETTER_CLASSES = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)

_CLASS_KEY = ["size", "side", "sought"]
_TILE_KEY = ["long_size", "long_side", "tile_row", "tile_column"]
_ROUTES_SCHEMA = "size int, side int, sought int, long_size int, long_side int, indexed boolean, blocks int, copies int"


def find_tiled_candidates(
    names: DataFrame,
    class_counts: Sequence[Row],
    cuts: Sequence[Cut],
    threshold: float,
    tile_size: int = TILE_NAMES,
) -> DataFrame:
    """Return candidate pairs of ``short_name`` and ``long_name`` for the long name lengths covered by ``cuts``.

    ``side`` is the long name's side, which equals the short name's ``sought``. ``class_counts`` holds the counts of
    ``names`` grouped by ``size``, ``side`` and ``sought``.
    """
    spark = names.sparkSession
    cuts_by_size = {cut.long_size: cut for cut in cuts}

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        indexed = tile.filter(pc.field("indexed"))
        probes = tile.filter(~pc.field("indexed"))
        if not (indexed.num_rows and probes.num_rows):
            return
        cut = cuts_by_size[tile["long_size"][0].as_py()]
        probe_sizes = set(probes["size"].unique().to_pylist())
        index = _SignatureIndex("".join(indexed["names"].to_pylist()), cut)
        for size, max_deletions, max_insertions in cut.partners(threshold):
            if size in probe_sizes:
                probe_bundle = "".join(
                    probes["names"].filter(pc.equal(probes["size"], size)).to_pylist()
                )
                for short_names, long_names in index.candidates(
                    probe_bundle, max_deletions, max_insertions
                ):
                    side = pa.repeat(tile["long_side"][0], len(long_names))
                    yield pa.record_batch(
                        {
                            "short_name": short_names,
                            "long_name": long_names,
                            "side": side,
                        }
                    )

    routes = dict(
        route
        for cut in cuts
        for route in _plan_routes(class_counts, cut, threshold, tile_size)
    )
    routed = _bundle_names(names, class_counts, tile_size).join(
        broadcast(create_small_df(spark, list(routes), _ROUTES_SCHEMA)), _CLASS_KEY
    )
    block_id = pmod(F.hash(*_CLASS_KEY) + col("bundle"), "blocks").alias("own")
    replicated = routed.select(
        "*", block_id, expr("explode(sequence(0, copies - 1)) AS every")
    )
    tile_coords = {
        "tile_row": expr("if(indexed, own, every)"),
        "tile_column": expr("if(indexed, every, own)"),
    }
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(2 * sum(routes.values()) / TILE_NAMES),
    )
    tiled = (
        replicated.withColumns(tile_coords)
        .select(*_TILE_KEY, "indexed", "size", "names")
        .repartition(num_tasks, *_TILE_KEY)
    )
    return tiled.groupBy(_TILE_KEY).applyInArrow(
        search_tile, "short_name string, long_name string, side int"
    )


def _bundle_names(
    names: DataFrame, class_counts: Sequence[Row], tile_size: int
) -> DataFrame:
    """Concatenate the ``names`` of each class into bundles of roughly equal size, numbered from 0."""

    def count_bundles(row: Row) -> int:
        return math.ceil(
            math.ceil(row.size / _NAME_SIZE)
            * row["count"]
            * _BUNDLES_PER_TILE
            / tile_size
        )

    bundle_counts = [
        (row.size, row.side, row.sought, count_bundles(row)) for row in class_counts
    ]
    bundle_counts = create_small_df(
        names.sparkSession,
        bundle_counts,
        "size int, side int, sought int, bundles bigint",
    )
    bucketed = names.join(broadcast(bundle_counts), _CLASS_KEY).withColumn(
        "bundle", pmod(F.hash("name"), "bundles")
    )
    total_names = sum(row["count"] for row in class_counts)
    num_tasks = max(
        names.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_names / TILE_NAMES),
    )
    partitioned = bucketed.repartition(num_tasks, *_CLASS_KEY, "bundle")
    return partitioned.groupBy(*_CLASS_KEY, "bundle").agg(
        concat_ws("", collect_list("name")).alias("names")
    )


def _plan_routes(
    class_counts: Sequence[Row], cut: Cut, threshold: float, tile_size: int
) -> Iterator[tuple[tuple, int]]:
    """Yield each class's route (a _ROUTES_SCHEMA row) to the grids of one length, and its replicated name count."""
    partner_sizes = {size for size, _, _ in cut.partners(threshold)}
    weight = math.ceil(cut.long_size / _NAME_SIZE)
    members = [
        (row, row.side, True) for row in class_counts if row.size == cut.long_size
    ]
    members += [
        (row, row.sought, False) for row in class_counts if row.size in partner_sizes
    ]
    totals = Counter()
    for row, side, indexed in members:
        totals[side, indexed] += row["count"]
    for row, side, indexed in members:
        blocks, copies = (
            math.ceil(weight * totals[side, role] / tile_size)
            for role in (indexed, not indexed)
        )
        if copies:
            yield (
                row.size,
                row.side,
                row.sought,
                cut.long_size,
                side,
                indexed,
                blocks,
                copies,
            ), copies * row["count"]


class _NameBlock:
    """Equal-length names. Letter ``classes``, hashed ``prefixes`` and letter ``masks`` have one column per name."""

    def __init__(self, bundle: str, size: int):
        self.bundle, self.size = bundle, size
        self.names = names = np.frombuffer(bundle.encode("utf-32-le"), f"<U{size}")
        code_points = names.view("<u4").reshape(-1, size).T.copy()
        self.classes = (code_points % _NUM_LETTER_CLASSES).astype(np.uint8)
        powers = np.cumprod(np.full((len(code_points), 1), _BASE), axis=0)
        self.prefixes = np.zeros((len(code_points) + 1, len(names)), np.uint64)
        np.cumsum(code_points * powers, axis=0, out=self.prefixes[1:])
        bins = self.classes + _NUM_LETTER_CLASSES * np.arange(len(names))
        histogram = np.bincount(
            bins.ravel(), minlength=_NUM_LETTER_CLASSES * len(names)
        ).reshape(len(names), -1)
        self.masks = (
            np.packbits(np.hstack([histogram > count for count in range(4)]), axis=1)
            .view(np.uint64)
            .T.copy()
        )

    def spelled(self, indices: np.ndarray) -> list[str]:
        return [
            self.bundle[start : start + self.size]
            for start in (indices * self.size).tolist()
        ]

    def signatures(
        self,
        cut: Cut,
        segment: np.ndarray,
        with_head: np.ndarray,
        shift: np.ndarray | int = 0,
        head_shift: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return a row of hashes per ``segment``, each combining it with the previous segment's tail or head."""
        borders = np.array([0, 0, *cut.borders, 0, 0])
        head, tail, start, end = (
            borders[2 * segment + offset] + shift for offset in (0, 1, 2, 4)
        )
        half_hash = self._hashes(
            *np.where(with_head, [head + head_shift, tail + head_shift], [tail, start])
        )
        signature_type = (2 * segment + with_head).astype(np.uint64)[:, None]
        return (
            (half_hash * _MIX + signature_type) * _MIX + self._hashes(start, end)
        ) * _MIX

    def _hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        start, end = np.clip([start, end], 0, len(self.classes))
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        return (self.prefixes[end] - self.prefixes[start]) * (
            inverse ** start.astype(np.uint64)
        )[:, None]


class _SignatureIndex(_NameBlock):
    """Hash index of a tile's longer names, bucketed by the leading bits of their signatures."""

    def __init__(self, bundle: str, cut: Cut):
        super().__init__(bundle, cut.long_size)
        names = self.names
        signatures = self.signatures(
            cut, *np.divmod([0, *range(2, 2 * cut.parts)], 2)
        ).ravel()
        self.cut = cut
        self.bits = len(signatures).bit_length() + 1
        slots = self._slots(signatures)
        self.owners = np.argsort(slots) % len(names)
        self.lacking = ~self.masks[0][self.owners]
        self.counts = np.bincount(slots, minlength=1 << self.bits).astype(np.int32)
        self.ends = np.cumsum(self.counts, dtype=np.int32)
        num_words = math.ceil(cut.long_size / _WORD_BITS)
        self.places = np.zeros(
            (
                num_words if num_words <= _MOST_WORDS else 0,
                _NUM_LETTER_CLASSES * len(names),
            ),
            np.uint64,
        )
        for position, classes in enumerate(
            self.classes[: len(self.places) * _WORD_BITS]
        ):
            word, bit = divmod(position, _WORD_BITS)
            self.places[
                word, classes + _NUM_LETTER_CLASSES * np.arange(len(names))
            ] |= np.uint64(1 << bit)

    def candidates(
        self, bundle: str, max_deletions: int, max_insertions: int
    ) -> Iterator[tuple[list[str], list[str]]]:
        """Yield batches of candidate pairs as (shorter names from ``bundle``, indexed names).

        Up to ``max_deletions`` characters of the indexed name and ``max_insertions`` of the shorter may be unmatched.
        """
        size = self.size - max_deletions + max_insertions
        max_dels, max_ins = (
            (max_deletions, max_insertions) if self.cut.parts else (0, 0)
        )
        dels, ins, head_shift = lookups = np.mgrid[
            : max_dels + 1, : max_ins + 1, -1:2
        ].reshape(3, -1)
        dels, ins, head_shift = lookups[:, (-ins <= head_shift) & (head_shift <= dels)]
        for start in range(
            0, len(bundle), step := size * max(_CHUNK_SIZE // max(len(dels), size), 1)
        ):
            probes = _NameBlock(bundle[start : start + step], size)
            slots = self._slots(
                probes.signatures(
                    self.cut, dels + ins, head_shift != 0, ins - dels, head_shift
                )
            )
            for short_idx, long_idx in self._meetings(probes, slots, max_insertions):
                short_masks = probes.masks.take(short_idx, axis=1)
                long_masks = self.masks.take(long_idx, axis=1)
                mask_ok = (_popcount(short_masks & ~long_masks) <= max_insertions) & (
                    _popcount(long_masks & ~short_masks) <= max_deletions
                )
                pairs = np.sort(long_idx[mask_ok] << 32 | short_idx[mask_ok])
                long_idx, short_idx = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
                )
                if max_deletions == max_insertions:
                    in_order = probes.names[short_idx] < self.names[long_idx]
                    short_idx = short_idx[in_order]
                    long_idx = long_idx[in_order]
                if len(long_idx) and len(self.places):
                    lcs_ok = (
                        self._common(probes, short_idx, long_idx)
                        >= self.cut.long_size - max_deletions
                    )
                    short_idx = short_idx[lcs_ok]
                    long_idx = long_idx[lcs_ok]
                if len(long_idx):
                    yield probes.spelled(short_idx), self.spelled(long_idx)

    def _slots(self, signatures: np.ndarray) -> np.ndarray:
        return (signatures >> np.uint64(64 - self.bits)).view(np.int64)

    def _meetings(
        self, probes: _NameBlock, slots: np.ndarray, max_insertions: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of index pairs that share a hash slot and pass the filter on the first mask word.

        All pairs for a given shorter name are in the same chunk.
        """
        counts = self.counts.take(slots)
        chunk_ids = np.cumsum(counts.sum(axis=0)) // _CHUNK_SIZE
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(chunk_ids)]
        ):
            lookup_idx, short_idx = np.nonzero(counts[:, start:end])
            short_idx += start
            hit_counts = counts[lookup_idx, short_idx]
            entries = np.repeat(
                self.ends.take(slots[lookup_idx, short_idx]) - np.cumsum(hit_counts),
                hit_counts,
            )
            entries += np.arange(len(entries))
            unmatched_bits = np.repeat(
                probes.masks[0][short_idx], hit_counts
            ) & self.lacking.take(entries)
            matches = np.flatnonzero(np.bitwise_count(unmatched_bits) <= max_insertions)
            yield np.repeat(short_idx, hit_counts)[matches], self.owners[
                entries[matches]
            ]

    def _common(
        self, probes: _NameBlock, short_idx: np.ndarray, long_idx: np.ndarray
    ) -> np.ndarray:
        """Return the LCS length of each pair's letter classes, using the bit-parallel algorithm of Hyyrö (2004)."""
        word_mask = np.uint64((1 << _WORD_BITS) - 1)
        offsets = _NUM_LETTER_CLASSES * long_idx
        unmatched = np.full((len(self.places), len(long_idx)), word_mask)
        for classes in probes.classes:
            mask_idx = offsets + classes.take(short_idx)
            carry = np.uint64(0)
            for position_masks, word in zip(self.places, unmatched):
                matched = word & position_masks.take(mask_idx)
                total = word + matched + carry
                word[:], carry = (
                    total | word - matched
                ) & word_mask, total >> np.uint64(_WORD_BITS)
        return len(unmatched) * _WORD_BITS - _popcount(unmatched)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=0, dtype=np.int16)
