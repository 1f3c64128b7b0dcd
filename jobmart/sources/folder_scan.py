"""List and read a directory of small files entirely on executors.

Spark's built-in file sources hold the full listing in driver memory, produce no row for empty files and ignore names
that start with an underscore or a dot. This module streams the names into a table that can be filtered and joined like
any other, then opens only the files that remain.
"""

import os
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from jobmart.sources import filesystem
from jobmart.sources.workspace import stage

FILES_PER_TASK = 2000
BYTES_PER_BATCH = 32 << 20

_LISTING_BATCH_SIZE = 10_000


class MountedFolder(NamedTuple):
    """A directory mounted at the same path on every node. Its listing is streamed, never fully held in memory."""

    path: bytes

    def names(self) -> Iterator[bytes]:
        with os.scandir(self.path) as entries:
            yield from (entry.name for entry in entries if entry.is_file())

    def read(self, name: bytes) -> tuple[int, bytes]:
        """Return the file's modification time in nanoseconds and its content."""
        with open(os.path.join(self.path, name), "rb") as file:
            return os.fstat(file.fileno()).st_mtime_ns, file.read()


class RemoteFolder(NamedTuple):
    """An object store or HDFS directory with the ``MountedFolder`` interface. Arrow loads its full listing at once."""

    system: fs.FileSystem
    path: str

    def names(self) -> Iterator[bytes]:
        entries = self.system.get_file_info(fs.FileSelector(self.path))
        return (entry.base_name.encode() for entry in entries if entry.is_file)

    def read(self, name: bytes) -> tuple[int, bytes]:
        path = f"{self.path}/{name.decode()}"
        with self.system.open_input_file(path) as file:
            return self.system.get_file_info(path).mtime_ns, file.read()


Folder = MountedFolder | RemoteFolder


def reachable_folder(spark: SparkSession, location: str) -> Folder | None:
    """Return a directory handle for Python workers, or None if only Spark's connectors can access the location."""
    uri = filesystem.qualify_path(spark, location)
    if uri.startswith("file:"):
        return MountedFolder(uri.removeprefix("file:").encode())
    try:
        arrow_fs, path = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
        )
        return (
            RemoteFolder(arrow_fs, path)
            if arrow_fs.get_file_info(path).type == fs.FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the folder's files non-recursively. ``raw_name`` is binary because file names may not be valid UTF-8."""

    def generate_name_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = folder.names()
        while batch := list(islice(names, _LISTING_BATCH_SIZE)):
            yield pa.record_batch({"raw_name": batch})

    return stage(
        spark.range(1, numPartitions=1).mapInArrow(
            generate_name_batches, "raw_name binary"
        )
    )


def read_files(folder: Folder, files: DataFrame) -> DataFrame:
    """Replace ``raw_name`` with each file's ``modified_at`` and ``content``, dropping files that no longer exist."""
    content_schema = pa.schema(
        {"modified_at": pa.timestamp("us", "UTC"), "content": pa.binary()}
    )

    def read_next_batch(
        batch: pa.RecordBatch, indexed_names: Iterator[tuple[int, bytes]]
    ) -> pa.RecordBatch:
        row_indices = []
        mtimes = []
        contents = []
        total_bytes = 0
        for row_index, name in indexed_names:
            try:
                mtime_ns, content = folder.read(name)
            except FileNotFoundError:
                continue
            row_indices.append(row_index)
            mtimes.append(mtime_ns // 1000)
            contents.append(content)
            if (total_bytes := total_bytes + len(content)) >= BYTES_PER_BATCH:
                break
        found_rows = batch.take(pa.array(row_indices, pa.int64()))
        return pa.record_batch(
            [*found_rows.columns, mtimes, contents],
            pa.schema([*found_rows.schema, *content_schema]),
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_names = enumerate(batch["raw_name"].to_pylist())
            while (output_batch := read_next_batch(batch, indexed_names)).num_rows:
                yield output_batch

    files = stage(files)
    num_partitions = max(
        files.count() // FILES_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    schema = (
        f"{files.schema.toNullable().toDDL()}, modified_at timestamp, content binary"
    )
    return (
        files.repartition(num_partitions, "raw_name")
        .mapInArrow(read_partition, schema)
        .drop("raw_name")
    )
