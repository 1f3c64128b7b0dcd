"""The shared folder for intermediate results, named by ``spark.checkpoint.dir``.

What is kept there outlives any executor, so a lost machine never forces a job to start again.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    with _setup_lock:
        folder = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if not folder:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="jobmart-"))
            folder = spark.sparkContext.getCheckpointDir()
        return folder.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage, preserving partitioning and row order."""
    spark = rows.sparkSession
    with _setup_lock:
        folder = get_shared_folder(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, so later reads get column pruning and accurate size statistics."""
    location = new_run_folder(rows.sparkSession, "stage")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def stage_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Like ``stage``, but partition by a low-cardinality column so that filters on it prune partitions."""
    location = new_run_folder(rows.sparkSession, "stage")
    rows.write.partitionBy(partition_column).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
