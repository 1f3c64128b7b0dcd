"""The landing zone: raw copies of saved pages and the ingestion ledger that tracks them.

Pages are packed into Parquet and partitioned by route, since billions of small files would overwhelm any file system::

    <root>/1_LANDING_ZONE/site=LINKEDIN/kind=EMP/run=<run>/
    <root>/metadata_technique.csv/
    <root>/landed_paths.parquet/       index of the ledger's paths, so that runs avoid parsing the whole ledger

A run writes its pages first and then appends to the ledger. Only runs committed to the ledger count as ingested, so an
aborted run leaves nothing visible and can simply be retried. If two runs are concurrent, the second to commit fails,
so ids are never assigned twice.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    when,
)

from jobmart.functions.paths import matches_glob
from jobmart.operators.frames import explode_variants, create_small_df
from jobmart.operators.numbering import get_max_id, number_rows
from jobmart.schemas import SCHEMAS
from jobmart.sources import filesystem
from jobmart.sources.csv_tables import CSV
from jobmart.sources.history import APPEND, Commit
from jobmart.sources.saved_pages import SavedPages
from jobmart.sources.tables import FileFormat, Table
from jobmart.sources.workspace import stage
from jobmart.sources.zones import Zone

SOURCE_FOLDER = "0_SOURCE_WEB"
LANDING_FOLDER = "1_LANDING_ZONE"

# Maps file name glob patterns to their target site/kind partition.
ROUTES = {
    "*INFO-EMP*.html": "LINKEDIN/EMP",
    "*INFO-SOC*.html": "GLASSDOOR/SOC",
    "*AVIS-SOC*.html": "GLASSDOOR/AVI",
}

LEDGER_FIELDS = ("fichier_source", "fichier_cible", "date_ingestion")
LEDGER_FORMAT = FileFormat(
    "csv", {**CSV.options, "sep": ";", "quoteAll": True, "lineSep": "\n"}
)

_PAGES_SCHEMA = (
    "file_name string, fichier_cible string, route_no int, n_bytes bigint, content binary, "
    "site string, kind string, run string"
)


def select_ledger_values(ledger_df: DataFrame, field_name: str) -> DataFrame:
    """Return ``object_id`` and the value of one ledger field, in a column named after that field."""
    return ledger_df.where(col("colonne") == field_name).select(
        "object_id", col("valeur").alias(field_name)
    )


def build_source_path() -> Column:
    return concat(lit(f"{SOURCE_FOLDER}/"), "file_name")


def route_files(files_df: DataFrame, routes: Mapping[str, str]) -> DataFrame:
    """Return one row per file and matching route, with the route columns and target path (``fichier_cible``)."""
    variants = []
    for route_no, (pattern, folder) in enumerate(routes.items()):
        site, _, kind = folder.partition("/")
        if not (site and kind):
            raise ValueError(
                f"a route's folder must be written site/kind, not {folder!r}"
            )
        matched_route_no = when(matches_glob("file_name", pattern), route_no)
        variants.append(
            {"route_no": matched_route_no, "site": lit(site), "kind": lit(kind)}
        )
    routed_df = files_df.select("*", explode_variants(*variants)).where(
        isnotnull("route_no")
    )
    return routed_df.withColumn(
        "fichier_cible",
        concat_ws("/", lit(LANDING_FOLDER), "site", "kind", "file_name"),
    )


def _filter_new_files(routed_df: DataFrame, landed_paths_df: DataFrame) -> DataFrame:
    """Drop files that were already ingested, comparing paths only. Content is joined to the smaller of the existing and
    new path sets, which avoids shuffling either a large initial load or a large source with few new files.
    """
    paths_df = routed_df.select("fichier_cible")
    existing_df = stage(
        landed_paths_df.join(paths_df, "fichier_cible", "left_semi").distinct()
    )
    if 2 * existing_df.count() <= paths_df.count():
        return routed_df.join(existing_df, "fichier_cible", "left_anti")
    return routed_df.join(
        stage(paths_df.join(existing_df, "fichier_cible", "left_anti")),
        "fichier_cible",
        "left_semi",
    )


class LandingZone:
    """The ingested pages and their ledger under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/{LANDING_FOLDER}"
        self.ledger = Table(
            spark,
            f"{root}/metadata_technique.csv",
            SCHEMAS["metadata_technique"],
            LEDGER_FORMAT,
        )
        self._landed_paths = Table(spark, f"{root}/landed_paths.parquet")

    def pages(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Return ingested pages, one row per ``fichier_cible``, optionally limited to the given ledger commits."""
        tokens = {
            commit.token
            for commit in (self.ledger.history.writes() if commits is None else commits)
        }
        pattern = f"{filesystem.escape_glob(self.folder)}/site=*/kind=*/run={min(tokens) if len(tokens) == 1 else '*'}"
        folders = [
            folder
            for folder in filesystem.glob(self.spark, pattern)
            if folder.rpartition("=")[2] in tokens
        ]
        if not folders:
            return create_small_df(self.spark, [], _PAGES_SCHEMA)
        paths = [filesystem.escape_glob(folder) for folder in folders]
        return self.spark.read.load(
            paths, "parquet", _PAGES_SCHEMA, basePath=self.folder
        )

    def land(
        self,
        source: SavedPages,
        routes: Mapping[str, str] = ROUTES,
        now: datetime | None = None,
    ) -> DataFrame:
        """Read and ingest only the pages not yet in the ledger, and return one row per newly ingested page."""
        self.ledger.prepare_for(APPEND)
        commit = self.ledger.history.begin(APPEND)
        pending_df = route_files(source.files, routes)
        has_ledger = self.ledger.exists()
        if has_ledger:
            pending_df = _filter_new_files(
                pending_df,
                self._landed_paths.catch_up(self.ledger.history, self._paths_of),
            )
        last_id = self._last_id() if has_ledger else 0

        n_bytes = coalesce(length("content"), lit(0)).cast("bigint")
        pages_df = (
            source.fetch(pending_df)
            .drop("modified_at")
            .withColumns({"n_bytes": n_bytes, "run": lit(commit.token)})
        )
        pages_df.write.partitionBy("site", "kind", "run").parquet(
            self.folder, mode="append"
        )

        landed_df = self.pages([commit]).select(
            "route_no", "file_name", "fichier_cible", "n_bytes"
        )
        entries_df = number_rows(
            landed_df, ["route_no", "file_name"], "object_id", after=last_id
        ).select(
            "fichier_cible",
            build_source_path().alias("fichier_source"),
            "object_id",
            "n_bytes",
            lit(f"{now or datetime.now(UTC):%Y-%m-%d %H:%M:%S}").alias(
                "date_ingestion"
            ),
        )
        counts = {"landings": entries_df.count()}
        if counts["landings"] or not has_ledger:
            counts["last_id"] = last_id + counts["landings"]
            self.ledger.store(
                entries_df.unpivot("object_id", LEDGER_FIELDS, "colonne", "valeur"),
                commit,
                lambda: counts,
            )
        return entries_df

    def _last_id(self) -> int:
        """Return the last id from the previous run's metadata. Only an externally written ledger requires a scan."""
        return self.ledger.counts().get("last_id") or get_max_id(
            self.ledger.read(), "object_id"
        )

    def _paths_of(self, commits: list[Commit]) -> DataFrame:
        return select_ledger_values(
            self.ledger.read_commits(*commits), "fichier_cible"
        ).drop("object_id")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing zone's ledger, falling back to the folder's ``metadata_technique`` table."""
    ledger = LandingZone(spark, folder).ledger
    return (
        ledger.read()
        if ledger.history.commits()
        else Zone(spark, folder).read("metadata_technique")
    )
