"""Shared streaming helpers for reading a table as a stream and processing each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobmart.sources import filesystem
from jobmart.sources.tables import MissingTableError, Table
from jobmart.sources.zones import Zone

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class Pace(NamedTuple):
    """The maximum number of files per micro-batch and the trigger interval, such as '5 minutes'.

    Without an interval, the stream stops after processing all available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_stream(
    spark: SparkSession, folder: str, table_name: str, trigger: Pace
) -> DataFrame:
    """Read the files arriving in a table's folder as a stream, using the table's declared schema."""
    table = Zone(spark, folder).table(table_name)
    if not filesystem.exists(spark, table.location):
        raise MissingTableError(f"there is no table at {table.location}")
    if table.earlier or table.history.commits():
        raise ValueError(
            f"{table.location} is kept in versions, but a stream needs a folder of plain files"
        )
    parent, _, basename = filesystem.escape_glob(table.location).rpartition("/")
    options = (
        {"maxFilesPerTrigger": trigger.files_per_batch}
        if trigger.files_per_batch
        else {}
    )
    # Use a glob pattern so that the path can be either a single file or a folder.
    return spark.readStream.load(
        f"{parent}/{{{basename}}}", "parquet", table.schema, **options
    )


def run_micro_batches(
    stream_df: DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, str], object],
    trigger: Pace,
    mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, label)`` for each micro-batch whose label is not yet committed to ``target``.

    On restart, Spark replays the in-flight batch; the label shows whether that batch was already committed.
    The stream's checkpoint is stored inside the target, since neither is valid without the other.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch_{batch_id}"
        if target.history.find(label):
            # The state store advances only if the batch is evaluated, so write it to the noop sink.
            batch_df.write.save(format="noop", mode="append")
        else:
            process_batch(batch_df, label)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with _start_lock, _use_rocksdb_state_store(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{target.location}/_stream")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame,
    target: Table,
    trigger: Pace,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to ``target`` and return the table."""
    run_micro_batches(
        stream_df,
        target,
        lambda batch_df, label: target.append(transform(batch_df), label),
        trigger,
    )
    return (
        target.read()
        if target.exists()
        else transform(stream_df.sparkSession.createDataFrame([], stream_df.schema))
    )


def upsert_stream(
    stream_df: DataFrame, target: Table, key: Sequence[str], trigger: Pace
) -> DataFrame:
    """Upsert the groups updated by each micro-batch of a streaming aggregation, and return the table."""
    run_micro_batches(
        stream_df,
        target,
        lambda batch_df, label: target.upsert(batch_df, key, label),
        trigger,
        mode="update",
    )
    return (
        target.read()
        if target.exists()
        else stream_df.sparkSession.createDataFrame([], stream_df.schema)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store, so state can exceed the heap. Session settings take priority."""
    unset_keys = [
        config_key
        for config_key in _ROCKSDB_STATE_CONFIG
        if spark.conf.get(config_key, None) is None
    ]
    for config_key in unset_keys:
        spark.conf.set(config_key, _ROCKSDB_STATE_CONFIG[config_key])
    try:
        yield
    finally:
        for config_key in unset_keys:
            spark.conf.unset(config_key)
