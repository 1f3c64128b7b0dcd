"""Data lake zones: folders of tables named ``<table>.parquet`` that can be published atomically as one release."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from jobmart.schemas import SCHEMAS
from jobmart.sources.history import FULL, Commit, History
from jobmart.sources.tables import Table
from jobmart.sources.workspace import new_run_folder

log = logging.getLogger(__name__)


class Zone:
    """The tables in a folder or, if the folder holds releases, in the given release (the latest by default).

    A release records its tables' row ``counts`` and whether they have already been ``cleaned``.
    An incremental (append or upsert) release stores only its new rows and is read together with earlier releases.
    For tables listed in ``keys``, the new rows replace earlier rows with the same key.
    ``hints`` are small JSON values that let the next release skip work. They never affect the output rows.
    """

    def __init__(
        self, spark: SparkSession, location: str, release: Commit | None = None
    ):
        commit_log = History(spark, location)
        *earlier_releases, release = commit_log.live(release) or [None]
        metadata = commit_log.notes(release) if release else {}
        self.spark = spark
        self.release: Commit | None = release
        self.folder = release.folder if release else commit_log.location
        self.earlier = [commit.folder for commit in earlier_releases]
        self.schemas: dict[str, str] = metadata.get("schemas", {})
        self.counts: dict[str, int] = metadata.get("counts", {})
        self.keys: dict[str, Sequence[str]] = metadata.get("keys", {})
        self.cleaned: bool = metadata.get("cleaned", False)
        self.hints: dict = metadata.get("hints", {})

    def table(self, name: str) -> Table:
        *earlier_locations, location = (
            f"{folder}/{name}.parquet" for folder in (*self.earlier, self.folder)
        )
        schema = self.schemas.get(name) or SCHEMAS.get(name)
        return Table(
            self.spark,
            location,
            schema,
            earlier=earlier_locations,
            key=self.keys.get(name, ()),
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table to the zone as plain Parquet, record its row count and return the stored rows."""
        self.schemas[name] = df.schema.toNullable().toDDL()
        table = self.table(name)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(table.location)
        self.counts[name] = observation.get["rows"]
        return table.read()


def resolve_output_zone(spark: SparkSession, output: str | None, job_name: str) -> Zone:
    """Return the zone at ``output``, defaulting to a new folder in the shared workspace."""
    return Zone(spark, output or new_run_folder(spark, job_name))


@contextmanager
def new_release(
    spark: SparkSession,
    location: str,
    label: str = "",
    cleaned: bool = False,
    kind: str = FULL,
    number: int | None = None,
    backups: int | None = None,
) -> Iterator[Zone]:
    """Yield an empty zone that replaces or extends the one at ``location`` if and only if the block succeeds.

    The commit is rejected if another release is published concurrently, or if ``number`` is no longer the next one.
    """
    commit_log = History(spark, location, backups)
    commit = commit_log.begin(kind, label, number)
    zone = Zone(spark, commit.folder)
    zone.release = commit
    yield zone
    commit_log.finish(
        commit,
        schemas=zone.schemas,
        counts=zone.counts,
        keys=zone.keys,
        cleaned=cleaned,
        hints=zone.hints,
    )
    log.info("published %s %s", commit.folder, zone.counts)
