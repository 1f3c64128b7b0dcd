"""Join helpers that handle skewed keys or reduce how much of a large table is scanned and shuffled."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from jobmart.sources.workspace import stage

# A key with more rows than this on the left side of a many-to-many join is split into tiles.
TILE_ROWS = 2000

# Maximum number of id ranges pushed down to a scan. They are derived from about 2 ** _BIN_BITS equal-width bins.
MOST_SPANS, _BIN_BITS = 64, 12

# Maximum row count for broadcasting a narrow table of a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000

# Lookup keys are broadcast as a bitmap of 2 ** _BITMAP_BITS bits, regardless of the number of keys.
_BITMAP_BITS = 26


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    condition: Column,
    most_rows_per_key: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join on ``key``, filtered by ``condition``. Other column names must not overlap.

    The cost of a key is the product of its row counts on both sides, so it can cause a straggler task long before it
    is large enough in bytes to trigger Spark's skew handling. Each skewed key is therefore salted into a grid of
    tiles: a left row is replicated across one grid row and a right row across one grid column, so every pair is
    joined in exactly one tile.

    ``most_rows_per_key`` is any upper bound for the left side; if it is small, the counting pass is skipped.
    The join is never broadcast, because both sides come from generators, whose size Spark underestimates.
    """
    join_keys = [key]
    if most_rows_per_key > tile_rows:
        skewed_keys = left.groupBy(key).agg(
            ceil(count("*") / tile_rows).cast("int").alias("_side")
        )
        skewed_keys = stage(skewed_keys.where(col("_side") > 1))
        if not skewed_keys.isEmpty():
            left = _replicate_to_tiles(
                left, skewed_keys, key, own="_tile_row", every="_tile_column"
            )
            right = _replicate_to_tiles(
                right, skewed_keys, key, own="_tile_column", every="_tile_row"
            )
            join_keys += ["_tile_row", "_tile_column"]
    return (
        right.join(left.hint("merge"), join_keys).where(condition).drop(*join_keys[1:])
    )


def _replicate_to_tiles(
    df: DataFrame, crowded: DataFrame, key: str, own: str, every: str
) -> DataFrame:
    grid_size = coalesce("_side", lit(1))
    return df.join(crowded, key, "left").select(
        *df.columns,
        pmod(F.hash(*df.columns), grid_size).alias(own),
        explode(sequence(lit(0), grid_size - 1)).alias(every),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is low. Spark would use its file size."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns, using null-safe equality. Reads ``keys`` twice.

    If there are too many keys to broadcast, a semi-join shuffles every row. A bitmap of the key hashes acts as a
    Bloom filter that drops most non-matching rows before the shuffle.
    """
    bit = pmod(xxhash64(*keys.columns), 1 << _BITMAP_BITS)
    word = shiftright(bit, 6)
    mask = call_function("shiftleft", lit(1).cast("bigint"), (bit % 64).cast("int"))
    bitmap = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    lookup = keys.toDF(*(f"_sought_{name}" for name in keys.columns))
    join_condition = [
        col(name).eqNullSafe(col(alias))
        for name, alias in zip(keys.columns, lookup.columns)
    ]
    return df.join(broadcast(bitmap), is_set, "left_semi").join(
        lookup, join_condition, "left_semi"
    )


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is in ``ids``, which must have a single integer column and is read three times.

    Range predicates covering the ids are pushed down to the scan. If the files are sorted by that column, Parquet
    skips the row groups and pages between the ranges, so widely separated ids do not cause a full scan.
    """
    (id_col,) = ids.columns
    in_range = reduce(
        or_,
        (col(id_col).between(*bounds) for bounds in compute_covering_ranges(ids)),
        lit(False),
    )
    return df.where(in_range).join(ids, id_col, "left_semi")


def compute_covering_ranges(
    ids: DataFrame, max_ranges: int = MOST_SPANS
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` inclusive ranges that cover all non-null ids, split at the widest gaps."""
    ids = ids.toDF("id").dropna()
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return []
    bin_id = shiftright("id", max((max_id - min_id).bit_length() - _BIN_BITS, 0))
    _, bin_mins, bin_maxes = zip(
        *sorted(ids.groupBy(bin_id).agg(F.min("id"), F.max("id")).collect())
    )
    widest_gaps = sorted(
        range(1, len(bin_mins)), key=lambda i: bin_maxes[i - 1] - bin_mins[i]
    )
    splits = sorted(widest_gaps[: max_ranges - 1])
    return [
        (bin_mins[start], bin_maxes[end - 1])
        for start, end in zip([0, *splits], [*splits, len(bin_mins)])
    ]
