"""Tables with atomic overwrite, append and upsert, so readers never see a partial write."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, regexp_extract, struct
from pyspark.sql.types import StructType

from jobmart.sources import filesystem
from jobmart.sources.history import (
    APPEND,
    COMMIT_FOLDER_PATTERN,
    FULL,
    MERGED_PREFIX,
    UPSERT,
    Commit,
    History,
)

log = logging.getLogger(__name__)

# Tiered compaction: this many incremental commits are merged into one, and likewise at each higher tier. Reads
# therefore open few folders, while each row is rewritten only a logarithmic number of times.
WRITES_PER_MERGE = 16
# Tombstone flag in an incremental release: a row where this column is true deletes its key from the table.
DELETED_COLUMN = "_deleted"


class FileFormat(NamedTuple):
    name: str
    options: Mapping[str, Any]


PARQUET = FileFormat("parquet", {})


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


class Table:
    """A table stored at one location, either as plain files or as commits tracked in a commit log.

    ``schema`` is the declared schema for plain files. Commits written through this class store their own schema.
    ``earlier`` lists the plain-file locations of previous releases. The files at this location are appended to those
    or, if ``key`` is set, upserted into them. Writes use optimistic concurrency control: a write is rejected if
    another writer has committed since this instance read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        file_format: FileFormat = PARQUET,
        earlier: Sequence[str] = (),
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.file_format = file_format
        self.earlier = earlier
        self.key = key
        self.history = History(spark, location)
        self._next_number: int | None = None
        self._successor = f"{self.history.location}.next"

    def exists(self) -> bool:
        return bool(self.history.commits() or self._plain_location())

    def read(self, as_of: Commit | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the given commit."""
        self._next_number = self._next_number or self.history.next_number()
        live_commits = list(self.history.live(as_of))
        return (
            self.read_commits(*live_commits)
            if live_commits
            else self._read_plain(self.schema)
        )

    def read_as_stored(self) -> DataFrame:
        """Read the current snapshot with the schema of the stored files, ignoring the declared schema."""
        return self.read() if self.history.commits() else self._read_plain(None)

    def read_or_empty(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with the declared schema if the table is missing."""
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], self.schema).limit(0)
        )

    def read_commits(self, *commits: Commit) -> DataFrame:
        """Read only the rows written by the given consecutive commits."""
        metadata = self.history.notes(commits[-1])
        folders = [commit.folder for commit in commits]
        schema = StructType.fromJson(metadata["schema"])
        if commits[-1].kind == UPSERT and len(folders) > 1:
            base_df = self._load_writes(folders[:1], schema)
            changes_df = self._load_writes(folders[1:], schema)
            return _apply_upserts(base_df, changes_df, metadata["key"])
        return self._load_writes(folders, schema)

    def read_backup(self) -> DataFrame:
        """Read the snapshot from before the latest commit."""
        commits = self.history.commits()
        return (
            self.read(as_of=commits[-2])
            if len(commits) > 1
            else self._read_plain(self.schema)
        )

    def require_columns(self, columns: Sequence[str]) -> None:
        stored_columns = self.read_as_stored().columns
        if missing := [column for column in columns if column not in stored_columns]:
            raise ValueError(f"{self.location} lacks the columns {', '.join(missing)}")

    def counts(self) -> dict[str, int]:
        """Return the metrics recorded with the latest write."""
        return self.history.notes(self.history.writes()[-1])["counts"]

    def replace(
        self, df: DataFrame, label: str = "", counts: Callable[[], dict] = dict
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows. ``counts`` is called after they are written."""
        return self._write(df, FULL, label, counts)

    def append(
        self, df: DataFrame, label: str = "", counts: Callable[[], dict] = dict
    ) -> None:
        self.prepare_for(APPEND)
        self._write(df, APPEND, label, counts)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        label: str = "",
        counts: Callable[[], dict] = dict,
    ) -> None:
        """Insert ``df``, replacing stored rows with the same key. ``df`` must be unique on ``key``."""
        self.prepare_for(UPSERT)
        self._write(df, UPSERT, label, counts, key=list(key))

    def catch_up(
        self, source: History, transform: Callable[[list[Commit]], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the unprocessed source commits, append the result and return the full table."""
        self._next_number, target_commits = (
            self.history.next_number(),
            self.history.writes(),
        )
        last_processed = (
            int(target_commits[-1].label.removeprefix("up_to_"))
            if target_commits
            else 0
        )
        if new_commits := [
            commit for commit in source.writes() if commit.number > last_processed
        ]:
            self.append(transform(new_commits), f"up_to_{new_commits[-1].number}")
        return self.read()

    def replace_in_place(
        self, df: DataFrame, counts: Callable[[], dict] = dict
    ) -> None:
        """Like ``replace``, but keep a plain-file table as plain files so external readers also see the new rows.

        The rows are staged next to the table and then swapped in. The old file or folder is kept as a backup.
        """
        if self.earlier:
            raise ValueError(
                f"{self.location} continues an earlier release and cannot be replaced in place"
            )
        if self.history.commits():
            self.replace(df, counts=counts)
            return
        staging_path = f"{self.history.location}.draft-{uuid.uuid4().hex[:12]}"
        self._save(df, staging_path)
        self._finish_exchange()
        filesystem.rename(self.spark, staging_path, self._successor)
        self._finish_exchange()
        log.info("wrote %s %s", self.location, counts() or "")

    def _finish_exchange(self) -> None:
        """Complete a pending swap. After a crash between renames, readers use ``.next`` until a writer finishes it."""
        if filesystem.exists(self.spark, self._successor):
            if filesystem.exists(self.spark, self.location):
                filesystem.rename(
                    self.spark,
                    self.location,
                    f"{self.history.location}.backup-{uuid.uuid4().hex[:12]}",
                )
            filesystem.rename(self.spark, self._successor, self.location)

    def prepare_for(self, kind: str) -> None:
        """Compact recent incremental commits if due, or rewrite the table if its layout cannot accept ``kind``."""
        self._next_number = self._next_number or self.history.next_number()
        live_commits = self.history.live()
        if (
            {commit.kind for commit in live_commits} - {FULL, kind}
            or not live_commits
            and self._plain_location()
        ):
            self._rearrange(self.read(), FULL)
            return
        while (
            len(to_compact := list(live_commits)[-WRITES_PER_MERGE:])
            == WRITES_PER_MERGE
            and live_commits[to_compact[0]] == live_commits[to_compact[-1]]
        ):
            key = self.history.notes(to_compact[-1]).get("key")
            self._rearrange(
                self.read_commits(*to_compact),
                kind,
                f"{MERGED_PREFIX}{len(to_compact)}",
                key=key,
            )
            live_commits = self.history.live()

    def store(
        self,
        df: DataFrame,
        commit: Commit,
        counts: Callable[[], dict] = dict,
        **metadata: Any,
    ) -> DataFrame:
        """Write ``df`` to an open commit, finalize the commit and return the stored rows."""
        self._next_number = None
        self._save(df, commit.folder)
        metrics = counts()
        self.history.finish(
            commit, schema=df.schema.jsonValue(), counts=metrics, **metadata
        )
        log.info("wrote %s %s", commit.folder, metrics or "")
        return self._load_writes([commit.folder], df.schema)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        counts: Callable[[], dict],
        **metadata: Any,
    ) -> DataFrame:
        return self.store(
            df, self.history.begin(kind, label, self._next_number), counts, **metadata
        )

    def _rearrange(
        self, df: DataFrame, kind: str, label: str = "", **metadata: Any
    ) -> None:
        """Commit a rewrite that changes no data, so earlier reads remain valid."""
        commit = self.history.begin(kind, label, self._next_number)
        self.store(df, commit, **metadata)
        self._next_number = commit.number + 1

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.format(self.file_format.name).options(**self.file_format.options).save(
            folder
        )

    def _plain_location(self) -> str | None:
        if self.history.holds_plain_files():
            return self.location
        return (
            self._successor if filesystem.exists(self.spark, self._successor) else None
        )

    def _read_plain(self, schema: str | None) -> DataFrame:
        if not (location := self._plain_location()):
            raise MissingTableError(f"there is no table at {self.location}")
        base_path, *incremental_paths = *self.earlier, location
        if self.key and incremental_paths:
            return _apply_upserts(
                self._load([base_path], schema),
                self._load(incremental_paths, schema),
                self.key,
            )
        return self._load([base_path, *incremental_paths], schema)

    def _load_writes(self, folders: list[str], schema: StructType) -> DataFrame:
        return self._load(folders, schema, recursiveFileLookup=True)

    def _load(
        self, folders: list[str], schema: StructType | str | None, **options: Any
    ) -> DataFrame:
        paths = [filesystem.escape_glob(folder) for folder in folders]
        return self.spark.read.load(
            paths, self.file_format.name, schema, **self.file_format.options, **options
        )


def _apply_upserts(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the latest upserted row for each key, falling back to the base row. Key comparison is null-safe."""
    commit_number = regexp_extract(
        "_metadata.file_path", f"^.*/{COMMIT_FOLDER_PATTERN.pattern}/", 1
    ).cast("bigint")
    latest = changes_df.withColumn("_commit", commit_number).groupBy(*key)
    latest = latest.agg(max_by(struct(*changes_df.columns), "_commit").alias("_row"))
    # Select the key from the grouping columns so that filters on it are pushed down to the file scan.
    latest = latest.select(
        *(
            column if column in key else f"_row.{column}"
            for column in changes_df.columns
        )
    )
    unchanged_df = base_df.join(
        changes_df,
        [base_df[column].eqNullSafe(changes_df[column]) for column in key],
        "left_anti",
    )
    if DELETED_COLUMN in changes_df.columns:
        latest = latest.where(~col(DELETED_COLUMN))
    return unchanged_df.unionByName(latest).drop(DELETED_COLUMN)
