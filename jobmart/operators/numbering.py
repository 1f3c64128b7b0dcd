"""Consecutive row numbers and ranks for DataFrames of any size, without moving all rows into a single partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from jobmart.functions.literals import collection_literal, map_lookup
from jobmart.sources.workspace import checkpoint


def index_in_partition() -> Column:
    """Return the row's index within its partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % (1 << 33)


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    after: int = 0,
    within: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``after + 1``. ``order`` must have no ties.

    The rows are globally sorted and checkpointed. A row's number is then its index within its partition plus the
    row count of all preceding partitions. Only those counts are collected to the driver.

    ``within`` names a non-null, low-cardinality string column; numbering restarts for each of its values.
    """
    group_cols = [within] if within else []
    position_cols = {
        "_partition": spark_partition_id(),
        output_col: index_in_partition(),
    }
    indexed = checkpoint(rows.orderBy(*group_cols, *order).withColumns(position_cols))
    row_number = col(output_col) + (after + 1)
    num_partitions = indexed.rdd.getNumPartitions()
    if num_partitions > 1 or within:
        partition_sizes = Counter()
        group_sizes = Counter()
        for partition_id, group, size in (
            indexed.groupBy("_partition", within or lit("")).count().collect()
        ):
            partition_sizes[partition_id] += size
            group_sizes[group] += size
        offsets = _compute_partition_offsets(partition_sizes, range(num_partitions))
        row_number += get(
            collection_literal(list(offsets.values()), "array<bigint>"), "_partition"
        )
        if within:
            row_number -= map_lookup(
                within,
                _compute_partition_offsets(group_sizes, sorted(group_sizes)),
                "bigint",
            )
    return indexed.withColumn(output_col, row_number).drop("_partition")


def _compute_partition_offsets(sizes: Counter, keys: Sequence) -> dict:
    offsets, total = {}, 0
    for key in keys:
        offsets[key] = total
        total += sizes[key]
    return offsets


def get_max_id(rows: DataFrame, column: str) -> int:
    """Return the maximum id in ``column``, or 0 for an empty table."""
    return rows.agg(F.max(column)).first()[0] or 0


def rank_few(groups: DataFrame, count: str, tied: Column | None = None) -> DataFrame:
    """Add each group's ``rank`` by descending count (ties share a rank), plus the ``total`` and ``largest`` count.

    The window moves all rows into one partition, so use this only for small dimensions. ``tied`` is the number of
    groups each row represents and defaults to 1.
    """
    tied = lit(1) if tied is None else tied
    rank_window = Window.orderBy(desc(count))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.select(
        "*",
        (
            F.sum(tied).over(rank_window.rangeBetween(Window.unboundedPreceding, -1))
            + 1
        ).alias("rank"),
        F.sum(tied * col(count)).over(full_window).alias("total"),
        F.max(count).over(full_window).alias("largest"),
    ).fillna(1, ["rank"])


def rank_many(groups: DataFrame, count: str) -> DataFrame:
    """Add the same columns as ``rank_few``, scaling to any number of groups.

    Only the distinct counts are ranked. Counts that sum to N have at most sqrt(2N) distinct values, which bounds
    the size of both the window and the broadcast.
    """
    ranks = rank_few(
        groups.groupBy(count).agg(F.count("*").alias("_tied")), count, col("_tied")
    )
    return groups.join(broadcast(ranks.drop("_tied")), count)


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``position``.

    Spark applies the group limit in every input partition before the shuffle, so large groups do not cause
    skew.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= limit)
