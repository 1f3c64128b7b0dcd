"""Versioning for a production zone: releases, change logs, backups and rollback.

A change log is written to ``<zone>/change_logs/`` before its release is committed, becomes valid only after the commit,
and is retained after the release expires or is rolled back. An interrupted run leaves the current release and its
backups intact. If two writers conflict, the later one fails without changing anything.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobmart.functions.companies import DEFAULT_SECTOR_ID
from jobmart.operators.differences import diff_tables
from jobmart.operators.frames import create_small_df
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.plans.model import load_stop_words
from jobmart.plans.publishing import (
    MergedCompanies,
    add_production_tables,
    merge_companies,
    read_raw_star,
)
from jobmart.schemas import FACT_KEYS, STAR_KEYS
from jobmart.sources import filesystem
from jobmart.sources.history import (
    DEFAULT_BACKUPS,
    Commit,
    ConcurrentWriteError,
    History,
)
from jobmart.sources.workspace import new_run_folder
from jobmart.sources.zones import Zone, new_release

_LOG_SCHEMA = (
    "release_no int, table_name string, row_id bigint, change string, n_before bigint, n_after bigint, "
    "changed_columns string"
)


def release_publish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    backups: int = DEFAULT_BACKUPS,
    threshold: float = DEFAULT_THRESHOLD,
    approximate: bool = False,
) -> DataFrame:
    """Publish a raw star schema as the next release of the ``output`` zone and return its change log.

    The log has one row for each id in the seven tables whose rows differ from the previous release; a first release
    logs every id as added. Releases older than the latest ``backups`` backups expire.
    """
    raw_zone = Zone(spark, folder)
    zone = output or new_run_folder(spark, "production")
    release = publish_star(
        read_raw_star(raw_zone),
        load_stop_words(raw_zone),
        zone,
        backups,
        threshold,
        approximate,
    )
    return change_logs(spark, zone, [release])


def release_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the zone's current release, restoring all tables from its backup. Return their row counts."""
    History(spark, folder).roll_back()
    zone = Zone(spark, folder)
    row_counts = [
        (zone.release.number, name, zone.read(name).count())
        for name in sorted(zone.schemas)
    ]
    return create_small_df(
        spark, row_counts, "release_no int, table_name string, n_rows bigint"
    )


def release_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    backups: int = DEFAULT_BACKUPS,
    cuts: Sequence[datetime] = (
        datetime(2021, 1, 1, tzinfo=UTC),
        datetime(2022, 1, 1, tzinfo=UTC),
    ),
) -> DataFrame:
    """Replay a lake's ingestion history as releases and return the change logs of all but the first.

    Each cutoff in ``cuts`` produces a release with the facts ingested before it. A final release contains all facts,
    plus the companies in ``new_companies`` whose ids are not already present.
    """
    raw_zone = Zone(spark, folder)
    zone = output or new_run_folder(spark, "production")
    star = read_raw_star(raw_zone)
    stop_words = load_stop_words(raw_zone)
    snapshots = [
        star
        | {name: star[name].where(col("date_ingestion") < cutoff) for name in FACT_KEYS}
        for cutoff in cuts
    ]
    companies = star["d_entreprise"]
    new_companies = (
        raw_zone.table("new_companies")
        .read_or_empty()
        .join(companies, "id_entreprise", "left_anti")
    )
    snapshots.append(
        star
        | {"d_entreprise": companies.union(new_companies.select(companies.columns))}
    )
    cached_merge = cache(merge_companies)
    releases = [
        publish_star(snapshot, stop_words, zone, backups, merge=cached_merge)
        for snapshot in snapshots
    ]
    return change_logs(spark, zone, releases[1:])


def publish_star(
    star: Mapping[str, DataFrame],
    stop_words: DataFrame,
    zone: str,
    backups: int = DEFAULT_BACKUPS,
    threshold: float = DEFAULT_THRESHOLD,
    approximate: bool = False,
    merge: Callable[..., MergedCompanies] = merge_companies,
) -> Commit:
    """Write the production tables and change log for a raw star schema, and commit them as the zone's current release.

    Releases that share a cached ``merge`` reuse the company matching only when passed the same DataFrame instance.
    """
    spark = stop_words.sparkSession
    try:
        with new_release(spark, zone, cleaned=True, backups=backups) as pending:
            previous = Zone(spark, zone)
            log_folder = _change_log_path(zone, pending.release)
            add_production_tables(
                pending,
                star,
                stop_words,
                threshold,
                approximate,
                DEFAULT_SECTOR_ID,
                merge,
            )
            before, after = (
                {name: snapshot.read(name) for name in snapshot.schemas}
                for snapshot in (previous, pending)
            )
            changes = diff_tables(before, after, STAR_KEYS).withColumn(
                "release_no", lit(pending.release.number)
            )
            changes.write.parquet(log_folder)
    except ConcurrentWriteError:
        filesystem.delete_owned_folder(spark, log_folder)
        raise
    return pending.release


def change_logs(
    spark: SparkSession, zone: str, releases: Sequence[Commit] | None = None
) -> DataFrame:
    """Read the available change logs of ``releases``, by default all releases including expired and rolled-back ones."""
    releases = History(spark, zone).writes() if releases is None else releases
    folders = (_change_log_path(zone, release) for release in releases)
    paths = [
        filesystem.escape_glob(folder)
        for folder in folders
        if filesystem.exists(spark, folder)
    ]
    return spark.read.load(paths, "parquet", _LOG_SCHEMA)


def _change_log_path(zone: str, release: Commit) -> str:
    return f"{zone}/change_logs/{release.number:06d}-{release.token}"
