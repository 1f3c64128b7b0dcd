"""Helpers for broadcasting data to all tasks, each with a size bound that is independent of the corpus size."""

import pickle
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from jobmart.llm.batches import sanitize_text
from jobmart.sources.workspace import stage

# Broadcast limit for rows of a few numeric columns, which amounts to a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


class _CloudpickleWrapper:
    def __init__(self, model: Any):
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model together with its code. Each Python worker loads it once, so caches persist across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a join input of fixed-width rows if it is small; otherwise leave it to a shuffle join."""
    return (
        broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column ``keys_df``."""
    keyed_df = df.select(struct("*").alias("row"), key.alias("key"))
    return keyed_df.join(
        broadcast_if_small(stage(keys_df.toDF("key").distinct())), "key", "left_anti"
    ).select("row.*")


def iter_hash_blocks(
    df: DataFrame, row_size: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct rows in hash-partitioned blocks whose ``row_size`` sums to at most about ``block_bytes``."""
    df = stage(df.distinct())
    num_blocks = -(-(df.agg(F.sum(row_size)).first()[0] or 0) // block_bytes)
    for block_id in range(num_blocks):
        block = df.where(pmod(xxhash64("*"), lit(num_blocks)) == block_id).toArrow()
        if block.num_rows:
            yield block


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``text`` and boolean ``label`` of at most ``max_rows`` documents, sampled by a hash of their ids.

    Null ids and null labels are dropped. Conflicting labels resolve to positive, and documents are deduplicated by id.
    """
    labelled_df = labels_df.select(
        "doc_id", col(label_col).cast("boolean").alias("label")
    ).dropna()
    labelled_df = (
        labelled_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "semi")
    )
    sample_df = labelled_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return (
        texts_df.groupBy("doc_id", "label")
        .agg(F.max(sanitize_text()).alias("text"))
        .drop("doc_id")
    )
