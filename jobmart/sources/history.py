"""Commit log providing atomic writes with optimistic concurrency control, without renaming data files.

Each write goes to a new directory, which becomes visible only once its commit marker has been created::

    <location>/v000001-full--3f9a1c2e/
    <location>/v000002-append-batch_7-b41d07aa/
    <location>/v000003-full--90c2e6d1/                      no marker: an aborted run, invisible to readers
    <location>/_commits/000001/v000001-full--3f9a1c2e       marker holding the commit metadata
    <location>/_commits/000002/v000002-append-batch_7-b41d07aa

A write takes the next commit number after the snapshot it started from. If two writes run concurrently, the second to
commit therefore fails, and an aborted run leaves no lock behind.

A commit labelled ``merged_<n>`` is a compaction that replaces the last n live commits. A full write starts a new
*version* and turns the previous one into a backup; a rollback reverts the current version.
"""

import json
import logging
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from jobmart.sources import filesystem

log = logging.getLogger(__name__)

FULL = "full"
APPEND = "append"
UPSERT = "upsert"
ROLLBACK = "rollback"
MERGED_PREFIX = "merged_"
COMMIT_FOLDER_PATTERN = re.compile(
    rf"v(\d+)-({FULL}|{APPEND}|{UPSERT}|{ROLLBACK})-(\w*)-(\w+)"
)

# Spark config key and default for the number of versions to retain in addition to the current one.
BACKUPS_SETTING = "spark.jobmart.backups"
DEFAULT_BACKUPS = 1

_COMMITS_FOLDER = "_commits"
# Commit directories allocated by this process, keyed by token. Only these are ever deleted.
_own_folders: dict[str, str] = {}


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. None of the failed write is visible, so it is safe to retry."""


class Commit(NamedTuple):
    """A single write. ``label`` identifies its input, so that a restarted job can detect work already committed."""

    number: int
    kind: str
    label: str
    token: str
    folder: str

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


class History:
    """The log of committed writes at one location. ``backups`` overrides the session's version retention setting."""

    def __init__(self, spark: SparkSession, location: str, backups: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.backups = (
            int(spark.conf.get(BACKUPS_SETTING, str(DEFAULT_BACKUPS)))
            if backups is None
            else backups
        )
        if self.backups < 0:
            raise ValueError(f"the number of backups cannot be {self.backups}")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        commits = []
        for marker_path in filesystem.glob(
            self.spark,
            f"{filesystem.escape_glob(self.location)}/{_COMMITS_FOLDER}/[0-9]*/v*",
        ):
            location, _, _, folder = marker_path.rsplit("/", 3)
            if match := COMMIT_FOLDER_PATTERN.fullmatch(folder):
                commits.append(
                    Commit(
                        int(match[1]),
                        match[2],
                        match[3],
                        match[4],
                        f"{location}/{folder}",
                    )
                )
        return sorted(commits)

    def writes(self) -> list[Commit]:
        """Return the commits that wrote new data, excluding compactions and rollbacks."""
        return [
            commit
            for commit in self.commits()
            if not commit.label.startswith(MERGED_PREFIX) and commit.kind != ROLLBACK
        ]

    def versions(self, as_of: Commit | None = None) -> list[list[Commit]]:
        """Group commits by version, excluding rolled-back versions. The last version is the current one."""
        versions = []
        for commit in self.commits():
            if as_of and commit.number > as_of.number:
                break
            if commit.kind == ROLLBACK:
                versions.pop()
            elif commit.kind == FULL or not versions:
                versions.append([commit])
            else:
                versions[-1].append(commit)
        return versions

    def live(self, as_of: Commit | None = None) -> dict[Commit, int]:
        """Map each commit in the current or ``as_of`` snapshot, oldest first, to its number of incremental writes."""
        write_counts = {}
        for commit in (self.versions(as_of) or [[]])[-1]:
            if commit.label.startswith(MERGED_PREFIX):
                write_counts[commit] = sum(
                    write_counts.popitem()[1]
                    for _ in range(int(commit.label.removeprefix(MERGED_PREFIX)))
                )
            else:
                write_counts[commit] = int(commit.kind != FULL)
        return write_counts

    def latest(self) -> Commit | None:
        return max(self.commits(), default=None)

    def find(self, label: str) -> Commit | None:
        return max(
            (commit for commit in self.commits() if commit.label == label), default=None
        )

    def next_number(self) -> int:
        return latest.number + 1 if (latest := self.latest()) else 1

    def begin(
        self, kind: str = FULL, label: str = "", number: int | None = None
    ) -> Commit:
        """Allocate a directory for a write. If it depends on an earlier read, pass the ``next_number`` seen then."""
        number = number or self.next_number()
        token = uuid.uuid4().hex[:12]
        name = f"v{number:06d}-{kind}-{label}-{token}"
        if not COMMIT_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label may hold only letters, digits and underscores: {label!r}"
            )
        _own_folders[token] = f"{self.location}/{name}"
        return Commit(number, kind, label, token, _own_folders[token])

    def finish(self, commit: Commit, **metadata: Any) -> None:
        """Commit a write, making it visible to readers and recording metadata such as row counts."""
        if not filesystem.claim(
            self.spark, self._claim_of(commit), commit.name, json.dumps(metadata)
        ):
            self._remove_if_own(commit)
            raise ConcurrentWriteError(
                f"another writer changed {self.location} first, so this write was dropped"
            )
        if commit.kind == FULL and commit.number > self.backups + 1:
            if stale_folders := [
                expired.folder
                for expired in self.expired()
                if not self._remove_if_own(expired)
            ]:
                log.warning(
                    "earlier runs left backups that have expired and may be deleted: %s",
                    ", ".join(stale_folders),
                )

    def expired(self) -> list[Commit]:
        """Return the commits still in storage that belong to neither the current version nor a retained backup."""
        all_commits = self.commits()
        retained_commits = {
            commit
            for version in self.versions()[-self.backups - 1 :]
            for commit in version
        }
        stored_names = set(filesystem.list_entry_names(self.spark, self.location))
        return [
            commit
            for commit in all_commits
            if commit not in retained_commits and commit.name in stored_names
        ]

    def roll_back(self) -> None:
        """Restore the latest backup as the current version."""
        rollback = self.begin(ROLLBACK)
        versions = self.versions()
        if len(versions) < 2 or not all(
            filesystem.exists(self.spark, commit.folder) for commit in versions[-2]
        ):
            raise FileNotFoundError(f"{self.location} has no backup to go back to")
        self.finish(rollback)

    def notes(self, commit: Commit) -> dict[str, Any]:
        return json.loads(
            filesystem.read_bytes(self.spark, f"{self._claim_of(commit)}/{commit.name}")
        )

    def holds_plain_files(self) -> bool:
        """Return whether the location is, or directly contains, data written by an external tool."""
        names = filesystem.list_entry_names(self.spark, self.location)
        return any(
            not name.startswith(("_", "."))
            and not COMMIT_FOLDER_PATTERN.fullmatch(name)
            for name in names
        )

    def _claim_of(self, commit: Commit) -> str:
        return f"{self.location}/{_COMMITS_FOLDER}/{commit.number:06d}"

    def _remove_if_own(self, commit: Commit) -> bool:
        if folder := _own_folders.pop(commit.token, None):
            filesystem.delete_owned_folder(self.spark, folder)
        return bool(folder)
