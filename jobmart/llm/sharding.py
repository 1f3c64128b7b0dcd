"""Shuffle a corpus into training shards in two passes with bounded memory.

The first pass partitions the records into buckets by a seeded hash. The second applies an in-memory Fisher-Yates
shuffle to each bucket and writes it. Concatenated, the buckets form a uniformly random permutation of all records,
which is split into shards whose row counts differ by at most one. The order depends only on the records and the
parameters, so a retried task writes the same rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    format_string,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobmart.llm.batches import start_offsets
from jobmart.llm.bounded import broadcast_if_small, share
from jobmart.sources import filesystem
from jobmart.sources.workspace import stage

BUCKET_BYTES = 32 << 20

_MIN_BUCKETS_PER_SHARD = 8
# Per-row memory overhead, in addition to the row's content.
_ROW_BYTES = 128
_COPIES_PER_RUN = 1000


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    size: Column,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows to a new ``path`` and read them back as ``shard``, zero-based ``slot`` and ``record``.

    ``record`` is a struct of the input columns, regardless of their names. ``size`` estimates a row's size in bytes;
    null counts as zero. Reading the ``shard=<n>/first_slot=<slot>`` directories in lexicographic order yields a shard
    in slot order. Nulls and duplicate rows are preserved, and an empty input produces no shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = coalesce(size, lit(0)).cast("bigint") + _ROW_BYTES
    records_df = df.select(
        struct("*").alias("record"),
        _content_hash(df, seed).alias("key"),
        size.alias("size"),
    )
    key_stats_df = stage(
        records_df.groupBy("key").agg(
            count("*").alias("copies"), F.sum("size").alias("size")
        )
    )
    total_bytes = key_stats_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        -(-total_bytes // bucket_bytes), _MIN_BUCKETS_PER_SHARD * num_shards
    )

    records_df = records_df.drop("size")
    keys_df = key_stats_df.select("key")
    duplicate_keys_df = key_stats_df.where("copies > 1").select("key")
    if not duplicate_keys_df.isEmpty():
        duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
        salted_df = _with_salted_duplicate_keys(
            records_df.join(duplicate_keys_df, "key", "left_semi")
        )
        records_df = records_df.join(duplicate_keys_df, "key", "left_anti").unionByName(
            salted_df
        )
        keys_df = (
            key_stats_df.where("copies = 1")
            .select("key")
            .union(salted_df.select("key"))
        )

    bucket_col = pmod("key", lit(num_buckets)).alias("bucket")
    counts_table = keys_df.groupBy(bucket_col).count().toArrow()
    bucket_counts = np.zeros(num_buckets, np.int64)
    bucket_counts[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()
    bucket_starts = share(df.sparkSession, start_offsets(bucket_counts))
    shard_starts = start_offsets(
        bucket_counts.sum() // num_shards
        + (np.arange(num_shards) < bucket_counts.sum() % num_shards)
    )
    output_schema = (
        StructType.fromDDL("shard int, slot bigint, first_slot bigint")
        .add(records_df.schema["record"])
        .toNullable()
    )

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["bucket"][0].as_py()
        order = np.argsort(bucket["key"].to_numpy())[
            fisher_yates_permutation(len(bucket), (seed % 2**64, bucket_id))
        ]
        positions = bucket_starts.value[bucket_id] + np.arange(len(bucket))
        shard = np.searchsorted(shard_starts, positions, "right") - 1
        slot = positions - shard_starts[shard]
        first_slot = np.maximum(positions[0] - shard_starts[shard], 0)
        return pa.table(
            [shard, slot, first_slot, bucket["record"].take(order)],
            schema=to_arrow_schema(output_schema),
        )

    shuffled_df = (
        records_df.select("*", bucket_col)
        .groupBy("bucket")
        .applyInArrow(shuffle_bucket, output_schema)
    )
    output_df = shuffled_df.withColumn(
        "first_slot", format_string("%013d", "first_slot")
    )
    output_df.sortWithinPartitions("shard", "first_slot", "slot").write.partitionBy(
        "shard", "first_slot"
    ).parquet(path)
    return (
        df.sparkSession.read.schema(output_schema)
        .parquet(filesystem.escape_glob(path))
        .select("shard", "slot", "record")
    )


def fisher_yates_permutation(length: int, seed: tuple[int, ...]) -> list[int]:
    """Return a uniformly random permutation by swapping each position with itself or a later one."""
    order = list(range(length))
    for i, j in enumerate(
        np.random.default_rng(seed).integers(np.arange(length), length).tolist()
    ):
        order[i], order[j] = order[j], order[i]
    return order


def _content_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded hash of all columns. Spark cannot hash maps or variants, so they are cast to strings."""
    columns = [
        (
            struct("*")[name].cast("string")
            if "map<" in dtype or "variant" in dtype
            else struct("*")[name]
        )
        for name, dtype in df.dtypes
    ]
    return xxhash64(lit(seed), *columns)


def _with_salted_duplicate_keys(records_df: DataFrame) -> DataFrame:
    """Count duplicate records and re-expand them with a salted key per copy, so they do not all land in one bucket."""
    counts_df = stage(
        records_df.groupBy("key", "record").agg(count("*").alias("copies"))
    )
    runs_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_RUN}L)) AS first"
    )
    copy_index_expr = f"explode(sequence(first, least(first + {_COPIES_PER_RUN}, copies) - 1)) AS copy"
    copies_df = runs_df.repartition("key", "first").selectExpr(
        "record", "key", copy_index_expr
    )
    return copies_df.select("record", xxhash64("key", "copy").alias("key"))
