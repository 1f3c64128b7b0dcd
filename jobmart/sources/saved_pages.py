"""Read saved pages as DataFrames, either from a directory or from the packed ``web_files`` table."""

import logging
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobmart.functions.paths import base_name, decode_path
from jobmart.functions.text import decode_utf8
from jobmart.operators.frames import create_small_df, union_all
from jobmart.sources import filesystem
from jobmart.sources.folder_scan import (
    BYTES_PER_BATCH,
    list_files,
    reachable_folder,
    read_files,
)
from jobmart.sources.tables import MissingTableError
from jobmart.sources.workspace import stage
from jobmart.sources.zones import Zone

log = logging.getLogger(__name__)


class SavedPages(NamedTuple):
    """A lazily loaded source of pages. ``files`` has one row per page, with its ``file_name``. ``fetch`` populates
    ``modified_at`` and binary ``content`` for a subset of those rows, keeps extra columns and opens no other files.
    """

    files: DataFrame
    fetch: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def packed(cls, web_files: DataFrame) -> "SavedPages":
        return cls(
            web_files.select(
                "file_name", "modified_at", col("html").cast("binary").alias("content")
            )
        )

    def read(self, condition: Column) -> DataFrame:
        """Read the pages whose ``file_name`` satisfies ``condition``."""
        return self.fetch(self.files.where(condition))


def load_saved_pages(spark: SparkSession, folder: str) -> SavedPages:
    """Load pages from the folder's ``web_files`` table if it exists, otherwise from the files directly in the folder.

    A crawler may provide a ``file_manifest`` table (``file_name``) alongside the files to avoid a directory listing.
    """
    packed_table, manifest_table = map(
        Zone(spark, folder).table, ("web_files", "file_manifest")
    )
    if packed_table.exists():
        return SavedPages.packed(packed_table.read())
    if not filesystem.exists(spark, folder):
        raise MissingTableError(f"there are no saved pages at {folder}")
    if not (folder_handle := reachable_folder(spark, folder)):
        log.warning("Python tasks cannot open %s, so Spark's driver lists it", folder)
        return SavedPages(_read_files_with_spark(spark, folder))
    if manifest_table.exists():
        valid_entries_df = manifest_table.read().where(
            ~col("file_name").rlike(r"/|\x00|^\.{0,2}\z")
        )
        names_df = valid_entries_df.select(
            col("file_name").cast("binary").alias("raw_name")
        ).distinct()
    else:
        names_df = list_files(spark, folder_handle)
    # Skip the checksum files that Hadoop tools write next to each file they copy.
    files_df = names_df.withColumn("file_name", decode_utf8("raw_name")).where(
        "file_name NOT LIKE '.%.crc'"
    )
    return SavedPages(files_df, partial(read_files, folder_handle))


def decode_html_content(pages_df: DataFrame) -> DataFrame:
    """Decode ``content`` as UTF-8 into ``html``, replacing invalid bytes with U+FFFD."""
    return pages_df.withColumn("html", decode_utf8("content")).drop("content")


def _read_files_with_spark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder with Spark's ``binaryFile`` source. ``modified_at`` is null for empty and hidden files."""
    files_df = spark.read.load(filesystem.escape_glob(folder), "binaryFile")
    non_empty_df = files_df.select(
        base_name("path"), "modificationTime", "content"
    ).toDF("file_name", "modified_at", "content")
    # Spark lists empty files but produces no rows for them. Add them back, since they still count as pages.
    names_df = filesystem.listed_files(files_df).select(
        base_name(decode_path("path")).alias("file_name")
    )
    empty_df = names_df.join(non_empty_df, "file_name", "left_anti").withColumn(
        "content", lit(b"")
    )
    return union_all([non_empty_df, empty_df, *_read_hidden_files(spark, folder)])


def _read_hidden_files(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Read files starting with an underscore or a dot on the driver, in small batches, as Spark sources skip them."""
    paths = filesystem.glob(spark, f"{filesystem.escape_glob(folder)}/[_.]*")
    paths = [path for path in paths if not filesystem.is_folder(spark, path)]
    while paths:
        batch, total_bytes = [], 0
        while paths and total_bytes < BYTES_PER_BATCH:
            batch.append(
                (
                    paths[-1].rpartition("/")[2],
                    filesystem.read_bytes(spark, paths.pop()),
                )
            )
            total_bytes += len(batch[-1][1])
        yield stage(create_small_df(spark, batch, "file_name string, content binary"))
