"""Helpers for reshaping and repartitioning DataFrames and for running Spark actions."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, to_json, xxhash64

from jobmart.schemas import column_names


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Using Arrow embeds them in the plan and avoids a Python task."""
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(column_names(schema))
    }
    return spark.createDataFrame(pa.table(columns), schema)


def explode_variants(*variants: dict[str, Column]) -> Column:
    """Return a generator expression that emits one row per variant. All variants must define the same columns."""
    structs = [
        struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return inline(array(*structs))


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of the rows as 16 hex digits."""
    hash_sum = df.agg(
        F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28)"))
    ).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits to keep most of them busy.

    Use before expensive per-row work. Inputs with enough splits, which includes all large ones, are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE does not coalesce it."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def compute_task_count(
    df: DataFrame, rows_per_task: int, weight_col: str | None = None
) -> int:
    """Return the number of tasks needed to use all cores with at most about ``rows_per_task`` rows each.

    Triggers a Spark job to count the rows, or to sum ``weight_col`` if it is given.
    """
    total = (df.agg(F.sum(weight_col)).first()[0] or 0) if weight_col else df.count()
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total / rows_per_task),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that small jobs do not wait for large ones."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
