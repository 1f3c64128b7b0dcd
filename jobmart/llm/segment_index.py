"""Distributed inverted index of segment subsets for the Jaccard similarity join.

``compute_band_stats`` counts the subsets of all documents. Most documents have enough unique subsets to rule out any
match. ``build_probe_plans`` indexes the rest and selects, for each, the cheapest posting lists that are guaranteed to
contain all its matches. One-deletion neighbourhoods are indexed only for *crowded* sets, which have too few rare
subsets to probe at depth 1 alone. This does not reduce recall, because a set that is not crowded finds all its matches
with its own probes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    octet_length,
    struct,
)

from jobmart.llm.batches import (
    from_lists,
    slice_by_size,
    to_python_strings,
    iter_text_slices,
)
from jobmart.llm.segments import (
    DELETION,
    EMPTY_SUBSET,
    SUBSET,
    SizeBands,
    allocate_probe_depths,
    compute_shingle_sets,
)
from jobmart.sources.workspace import stage

# Maximum length of a rare posting list. Only rare lists are expanded into candidate pairs.
MAX_RARE_COUNT = 8

# Each bucket is counted in memory. This much text yields about a million subsets.
_TEXT_BYTES_PER_BUCKET = 16 << 20
_TOKENS_PER_SLICE = 1 << 18
_BAND_MASK = np.uint64(63)

# ``own`` and ``rare`` are a set's numbers of unique and rare subsets, minus the number that can differ in a match.
# Rows with band -1 hold the set size.
_COUNT_COLUMNS = ("doc_id", "band", "n_shingles", "n_rows", "own", "rare")
_PAYLOAD_COLUMNS = ("keys", "owners", "crowded_keys")
_SCATTER_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("bucket", *_COUNT_COLUMNS), pa.int64())
    | dict.fromkeys(_PAYLOAD_COLUMNS, pa.binary())
)
_COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
_SCATTER_SCHEMA = (
    f"bucket bigint, {_COUNT_SCHEMA}, keys binary, owners binary, crowded_keys binary"
)

_ENTRY_SCHEMA = "set_no bigint, band bigint, size bigint, crowded boolean, segment bigint, kind bigint, key bigint"
_PLAN_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("set_no", "size", "anchor", "typicality"), pa.int64())
    | dict.fromkeys(("probes", "postings"), pa.list_(pa.int64()))
)
_PLAN_SCHEMA = "set_no long, size long, anchor long, typicality long, probes array<long>, postings array<long>"


def compute_band_stats(
    texts: DataFrame, bands: SizeBands, shingle_words: int
) -> DataFrame:
    """Return ``n_shingles``, ``n_rows`` and the ``open_bands`` and ``crowded_bands`` bitmasks for each ``doc_id``.

    A band is open if the document may have a match in it. Subsets are shuffled as packed binary payloads, one per text
    slice and key bucket. A key that is already hot within a slice is sent only once, to avoid skewed buckets.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // _TEXT_BYTES_PER_BUCKET,
        2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield from _scatter_to_buckets(batch, bands, shingle_words, num_buckets)

    def mask_bands_without_surplus(surplus_col: str):
        # Rows with a duplicate doc_id have their counts merged, so those counts cannot be used for pruning.
        return expr(
            f"bit_or(if(band >= 0 AND ({surplus_col} <= 0 OR n_rows > 1), shiftleft(1L, int(band)), 0L))"
        )

    counts_df = (
        texts.mapInArrow(scatter, _SCATTER_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_bucket, _COUNT_SCHEMA)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "own", "rare")]
    band_counts_df = counts_df.groupBy("doc_id", "band").agg(
        F.max("n_shingles").alias("n_shingles"), *sum_exprs
    )
    return band_counts_df.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.max("n_rows").alias("n_rows"),
        mask_bands_without_surplus("own").alias("open_bands"),
        mask_bands_without_surplus("rare").alias("crowded_bands"),
    )


def _scatter_to_buckets(
    batch: pa.RecordBatch, bands: SizeBands, shingle_words: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield initial counts that assume every emitted subset is unique, then the payloads used to correct them."""
    ids, has_id = batch["doc_id"].fill_null(0).to_numpy(), batch[
        "doc_id"
    ].is_valid().to_numpy(zero_copy_only=False)
    tokens, sizes = compute_shingle_sets(batch["text"], shingle_words)
    ones = np.ones_like(sizes)
    yield _build_scatter_batch(
        bucket=ids % num_buckets,
        doc_id=batch["doc_id"],
        band=-ones,
        n_shingles=sizes,
        n_rows=ones,
    )

    set_indices, band = bands.placements(sizes * has_id)
    subsets = bands.cut(tokens, sizes, set_indices, band)
    is_nonempty = subsets.filled()
    owners, ids = subsets.owner[is_nonempty], ids[set_indices]
    keys = subsets.key[is_nonempty] & ~_BAND_MASK | band[owners].view(np.uint64)
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[MAX_RARE_COUNT:][
            sorted_keys[MAX_RARE_COUNT:] == sorted_keys[:-MAX_RARE_COUNT]
        ]
    )
    is_locally_rare = ~_isin(keys, hot_keys)
    keys, owners = keys[is_locally_rare], owners[is_locally_rare]
    surplus = np.bincount(owners, minlength=len(set_indices)) - bands.differences(
        sizes[set_indices], band
    )
    yield _build_scatter_batch(
        bucket=ids % num_buckets,
        doc_id=ids,
        band=band,
        n_rows=ones[set_indices],
        own=surplus,
        rare=surplus,
    )

    key_buckets = ((np.append(keys, hot_keys) >> 8) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(key_buckets, kind="stable")
    bucket_ids, bucket_starts = np.unique(key_buckets[order], return_index=True)
    parts = [
        np.split(part, [np.searchsorted(part, len(keys))])
        for part in np.split(order, bucket_starts)[1:]
    ]
    yield _build_scatter_batch(
        bucket=bucket_ids.astype(np.int64),
        keys=[keys[rare_indices].tobytes() for rare_indices, _ in parts],
        owners=[_pack_ids(ids[owners[rare_indices]]) for rare_indices, _ in parts],
        crowded_keys=[
            hot_keys[hot_indices - len(keys)].tobytes() for _, hot_indices in parts
        ],
    )


def _build_scatter_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _SCATTER_ARROW_SCHEMA
        ],
        _SCATTER_ARROW_SCHEMA,
    )


def _isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _pack_ids(ids: np.ndarray) -> bytes:
    """Delta-encode ids and split them into byte planes, so shuffle compression leaves about one byte per id."""
    return np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_ids(packed: bytes) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(packed, np.uint8).reshape(8, -1).T.ravel().view(np.int64)
    )


def _count_bucket(bucket: pa.Table) -> pa.Table:
    """Return the bucket's initial counts, plus a decrement row for each subset that is not unique."""
    payloads = bucket.filter(bucket["keys"].is_valid())
    initial_counts = bucket.filter(bucket["keys"].is_null())
    keys, owners, hot_keys = (
        to_python_strings(payloads[name].combine_chunks()) for name in _PAYLOAD_COLUMNS
    )
    keys, hot_keys = (
        np.frombuffer(b"".join(packed), np.uint64) for packed in (keys, hot_keys)
    )
    owners = np.concatenate([_unpack_ids(packed) for packed in [b"", *owners]])
    distinct_keys, key_counts = np.unique(keys, return_counts=True)
    hot_keys = np.append(hot_keys, distinct_keys[key_counts > MAX_RARE_COUNT])
    is_shared = _isin(keys, np.append(hot_keys, distinct_keys[key_counts > 1]))
    keys = keys[is_shared]
    decrements = _build_scatter_batch(
        doc_id=owners[is_shared],
        band=(keys & _BAND_MASK).view(np.int64),
        own=np.full(len(keys), -1),
        rare=-_isin(keys, hot_keys).astype(np.int64),
    )
    return pa.concat_tables(
        [
            initial_counts.select(_COUNT_COLUMNS),
            pa.table(decrements.select(_COUNT_COLUMNS)),
        ]
    )


def build_probe_plans(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """For each set and open band, return the posting lists to look up (``probes``) and that contain it (``postings``).

    A list of subsets is identified by its key, and a list of deletions by the key's bitwise complement. A set that
    needs more than rare lists also gets an ``anchor``, a frequent subset that it shares with similar sets, and a
    ``typicality`` score.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["tokens"].value_lengths().to_numpy(), _TOKENS_PER_SLICE
            ):
                yield _build_index_entries(batch[row_slice], bands)

    def plan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(batch["entries"].value_lengths().to_numpy())[:-1]
            entries_by_row = zip(
                *(
                    np.split(field.to_numpy(), ends)
                    for field in batch["entries"].flatten().flatten()
                )
            )
            rows = batch.drop_columns("entries").to_pylist()
            plans = [
                _plan_probes(bands, *entries, **row)
                for row, entries in zip(rows, entries_by_row)
            ]
            yield pa.RecordBatch.from_pylist(plans, _PLAN_ARROW_SCHEMA)

    entries_df = sets.mapInArrow(index_partition, _ENTRY_SCHEMA)
    key_counts_df = entries_df.groupBy("key").agg(
        count_if(col("kind") != DELETION).alias("subsets"),
        count_if(col("kind") == DELETION).alias("deletions"),
    )
    # Stage the counts, because Spark applies skew join optimization only if neither side is a direct aggregate output.
    shared_entries_df = entries_df.join(
        stage(key_counts_df.where("subsets > 0 AND subsets + deletions > 1")), "key"
    )
    entries_agg = collect_list(
        struct("segment", "kind", "key", "subsets", "deletions")
    ).alias("entries")
    return (
        shared_entries_df.groupBy("set_no", "band", "size", "crowded")
        .agg(entries_agg)
        .mapInArrow(plan_partition, _PLAN_SCHEMA)
    )


def _build_index_entries(batch: pa.RecordBatch, bands: SizeBands) -> pa.RecordBatch:
    tokens, sizes = from_lists(batch["tokens"])
    set_indices, band = bands.placements(sizes)
    is_open = batch["open_bands"].to_numpy()[set_indices] >> band & 1 == 1
    set_indices = set_indices[is_open]
    band = band[is_open]
    is_crowded = batch["crowded_bands"].to_numpy()[set_indices] >> band & 1 == 1
    subsets = bands.cut(tokens.view(np.uint64), sizes, set_indices, band)
    deletion_mask = is_crowded[subsets.owner[subsets.slots]]
    slots = np.append(np.arange(len(subsets.key)), subsets.slots[deletion_mask])
    owners = subsets.owner[slots]
    return pa.record_batch(
        {
            "set_no": batch["set_no"].to_numpy()[set_indices][owners],
            "band": band[owners],
            "size": sizes[set_indices][owners],
            "crowded": is_crowded[owners],
            "segment": subsets.number[slots],
            "kind": np.append(
                np.where(subsets.filled(), SUBSET, EMPTY_SUBSET),
                np.full(deletion_mask.sum(), DELETION),
            ),
            "key": np.append(subsets.key, subsets.deletion_keys()[deletion_mask]).view(
                np.int64
            ),
        }
    )


def _plan_probes(
    bands: SizeBands,
    segment,
    kind,
    key,
    subset_counts,
    deletion_counts,
    *,
    set_no,
    band,
    size,
    crowded,
) -> dict:
    """Select one set's probes, given its shared entries and the lengths of their subset and deletion posting lists."""
    is_subset = kind != DELETION
    num_segments = bands.segments(band)
    depth1_cost = np.bincount(
        segment[is_subset], subset_counts[is_subset] - 1, num_segments
    )
    depth2_cost = (
        np.bincount(
            segment, np.where(is_subset, deletion_counts, subset_counts), num_segments
        )
        if crowded
        else None
    )
    depth = allocate_probe_depths(
        depth1_cost, depth2_cost, bands.differences(size, band)
    )[segment]
    subset_probe_mask = np.where(
        is_subset, (depth > 0) & (subset_counts > 1), depth == 2
    )
    deletion_probe_mask = is_subset & (depth == 2) & (deletion_counts > 0)
    probes = np.append(key[subset_probe_mask], ~key[deletion_probe_mask])
    list_lengths = np.append(
        subset_counts[subset_probe_mask], deletion_counts[deletion_probe_mask]
    )
    plan = {
        "set_no": set_no,
        "size": size,
        "probes": probes,
        "postings": np.where(is_subset, key, ~key),
    }
    if list_lengths.max(initial=0) > MAX_RARE_COUNT:
        is_nonempty = kind == SUBSET
        anchor = (
            _select_anchor_subset(key[is_nonempty], subset_counts[is_nonempty])
            if is_nonempty.any()
            else probes[list_lengths.argmax()]
        )
        plan |= {"anchor": anchor, "typicality": int(depth1_cost.sum())}
    return plan


def _select_anchor_subset(keys: np.ndarray, counts: np.ndarray) -> int:
    """Return the key of the most frequent subset, skipping high-frequency outliers, which are boilerplate."""
    order = np.lexsort((keys, -counts))
    return keys[
        order[
            np.argmax(counts[order] <= MAX_RARE_COUNT * counts[order[len(order) // 10]])
        ]
    ]
