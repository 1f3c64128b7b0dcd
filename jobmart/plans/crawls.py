"""Append-only loading of a new crawl into a raw star schema. Existing rows are never updated or rewritten."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, when

from jobmart.functions.text import trim
from jobmart.operators.dimensions import (
    LABEL_COLUMNS,
    to_label_members,
    build_label_dimension,
)
from jobmart.operators.frames import run_concurrently, compute_fingerprint, union_all
from jobmart.operators.increments import find_new_label_members
from jobmart.operators.numbering import get_max_id, number_rows
from jobmart.plans.publishing import IntegrityError
from jobmart.plans.star_build import build_star
from jobmart.schemas import (
    DIMENSION_KEYS,
    FACT_KEYS,
    REFERENCED_TABLES,
    STAR_KEYS,
    foreign_keys,
)
from jobmart.sources.history import APPEND, History
from jobmart.sources.workspace import new_run_folder, stage
from jobmart.sources.zones import Zone, new_release

# The natural key column of each dimension, used to match members across crawls.
_NATURAL_KEYS = LABEL_COLUMNS | {"d_note": "note", "d_entreprise": "nom_entreprise"}


def star_crawl_append(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the offers and reviews in the folder's descriptive metadata to the star schema in ``output``.

    The target is initialised as a copy of the star schema in ``folder``. Existing surrogate keys are reused, and only
    new dimension members are added. Returns the id and foreign keys of each appended fact row. The job is idempotent:
    a crawl that is already loaded is not appended again.
    """
    source = Zone(spark, folder)
    location = output or new_run_folder(spark, "star")
    if not History(spark, location).latest():
        with new_release(spark, location, cleaned=source.cleaned) as initial_release:
            run_concurrently(
                spark,
                *(
                    partial(initial_release.add, name, source.read(name))
                    for name in STAR_KEYS
                ),
            )
    appended = append_crawl(source.read("metadata_descriptives"), location)
    return union_all(
        appended.read(name).selectExpr(
            f"'{name}' AS fact", f"{key} AS fact_id", *foreign_keys(name)
        )
        for name, key in FACT_KEYS.items()
    )


def append_crawl(metadata: DataFrame, location: str) -> Zone:
    """Append one crawl as a release of new rows for all seven tables, and return a zone containing only those rows."""
    spark = metadata.sparkSession
    label = f"crawl_{compute_fingerprint(metadata)}"
    commit_log = History(spark, location)
    star = Zone(spark, location)
    if star.cleaned:
        raise ValueError(
            f"a crawl can only be appended to a raw star, but {location} is a cleaned one"
        )
    if all(commit.label != label for commit in commit_log.live()):
        batch = build_star(metadata, new_run_folder(spark, "crawl"))
        with new_release(spark, location, label, kind=APPEND) as release:
            _CrawlAppender(batch, star, release).append()
    return Zone(spark, commit_log.find(label).folder)


def _natural_key(table: str) -> Column:
    return (col("note") if table == "d_note" else trim(_NATURAL_KEYS[table])).alias(
        "identity"
    )


class _CrawlAppender:
    """Writes the tables built from one crawl to a release, remapping their surrogate keys to the stored star schema's."""

    def __init__(self, batch: dict[str, DataFrame], star: Zone, release: Zone):
        self.batch = batch
        self.star = star
        self.release = release
        self.translations: dict[str, DataFrame] = {}

    def append(self) -> None:
        spark = self.star.spark
        existing = union_all(
            to_label_members(self.star.read(name), name) for name in LABEL_COLUMNS
        )
        incoming = union_all(
            to_label_members(self.batch[name], name) for name in LABEL_COLUMNS
        )
        new_labels = find_new_label_members(existing, incoming)
        new_members = {
            name: build_label_dimension(new_labels, name) for name in LABEL_COLUMNS
        } | {"d_note": self._unknown("d_note")}
        run_concurrently(
            spark,
            *(
                partial(self._add_members, *dimension)
                for dimension in new_members.items()
            ),
        )
        self._add_members(
            "d_entreprise",
            self._unknown("d_entreprise", attributes=["taille", "id_secteur"]),
        )
        run_concurrently(spark, *(partial(self._add_fact, name) for name in FACT_KEYS))

    def _translated(self, table: str) -> DataFrame:
        df = self.batch[table]
        for dimension, key in zip(
            REFERENCED_TABLES.get(table, ()), foreign_keys(table)
        ):
            df = (
                df.join(self.translations[dimension], key, "left")
                .drop(key)
                .withColumnRenamed("star_id", key)
            )
        return df

    def _unknown(self, table: str, attributes: Sequence[str] = ()) -> DataFrame:
        """Return the batch's new dimension members, deduplicated, with the first non-null value of each attribute."""
        key = DIMENSION_KEYS[table]
        existing = self.star.read(table)
        incoming = (
            self._translated(table)
            .select("*", _natural_key(table))
            .where(isnotnull("identity"))
        )
        first_values = (
            min_by(column, when(isnotnull(column), col(key))).alias(column)
            for column in attributes
        )
        new_members = incoming.join(
            existing.select(_natural_key(table)).distinct(), "identity", "left_anti"
        )
        new_members = new_members.groupBy(
            col("identity").alias(_NATURAL_KEYS[table])
        ).agg(F.min(key).alias("first"), *first_values)
        return number_rows(new_members, ["first"], key, after=get_max_id(existing, key))

    def _add(self, table: str, df: DataFrame) -> DataFrame:
        target_columns = [
            col(column).cast(dtype) for column, dtype in self.star.read(table).dtypes
        ]
        return self.release.add(table, df.select(target_columns))

    def _extended(self, table: str) -> DataFrame:
        return self.star.read(table).union(self.release.read(table))

    def _add_members(self, table: str, new_members: DataFrame) -> None:
        self._add(table, new_members)
        key = DIMENSION_KEYS[table]
        star_ids = (
            self._extended(table)
            .groupBy(_natural_key(table))
            .agg(F.min(key).alias("star_id"))
        )
        batch_ids = self.batch[table].select(key, _natural_key(table))
        self.translations[table] = stage(
            batch_ids.join(star_ids, "identity").drop("identity")
        )

    def _add_fact(self, table: str) -> None:
        key = FACT_KEYS[table]
        ingestion_columns = {
            key: col(key) + get_max_id(self.star.read(table), key),
            "date_ingestion": lit(datetime.now(UTC)),
        }
        appended = self._add(
            table, self._translated(table).withColumns(ingestion_columns)
        )
        for dimension, foreign_key in zip(
            REFERENCED_TABLES[table], foreign_keys(table)
        ):
            referenced_ids = appended.select(foreign_key).dropna().distinct()
            if not referenced_ids.join(
                self._extended(dimension), foreign_key, "left_anti"
            ).isEmpty():
                raise IntegrityError(
                    f"appended rows of {table} point to no row of {dimension}"
                )
