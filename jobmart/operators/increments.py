"""Change detection for incremental loads. Only the rows to write are returned, so reapplying a batch is
idempotent and produces no changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    struct,
    when,
)

from jobmart.functions.companies import DEFAULT_SECTOR_ID, size_category
from jobmart.functions.literals import map_lookup
from jobmart.functions.text import UNKNOWN, trim
from jobmart.operators.cleaning import COMPANY_COLUMNS
from jobmart.operators.dimensions import LABEL_COLUMNS
from jobmart.operators.frames import union_all
from jobmart.operators.numbering import number_rows
from jobmart.sources.workspace import checkpoint


def find_new_label_members(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's new labels, with ids assigned in batch order after each dimension's maximum id.

    Both DataFrames have ``dimension``, ``id`` and ``label`` columns. The default sector id is reserved.
    """
    max_ids = dict.fromkeys(LABEL_COLUMNS, 0) | dict(
        existing.groupBy("dimension").max("id").collect()
    )
    max_ids["d_secteur"] = max(max_ids["d_secteur"], DEFAULT_SECTOR_ID)
    new_labels = batch.join(
        existing.withColumn("label", trim("label")), ["dimension", "label"], "left_anti"
    )
    numbered = number_rows(new_labels, ["id"], "rank", within="dimension")
    return numbered.select(
        "dimension",
        (col("rank") + map_lookup("dimension", max_ids, "bigint")).alias("id"),
        "label",
    )


def compute_company_upserts(
    existing: DataFrame, pages: DataFrame, sectors: DataFrame, max_id: int
) -> DataFrame:
    """Return the cleaned companies to upsert from company page records, each tagged with its ``action``.

    The latest page for each company name is used. Fields missing from that page keep their existing values.
    """
    latest = pages.where(isnotnull("nom_entreprise")).groupBy(
        col("nom_entreprise").alias("name")
    )
    latest = latest.agg(
        F.max(struct("object_id", col("taille").alias("size"), "secteur")).alias("page")
    )
    sector_ids = checkpoint(
        sectors.groupBy("secteur").agg(F.min("id_secteur").alias("sector"))
    )
    incoming = checkpoint(
        latest.select("name", "page.*").join(sector_ids, "secteur", "left")
    )
    existing = existing.withColumn("name", trim("nom_entreprise"))

    size = coalesce("size", "taille")
    sector = coalesce("sector", "id_secteur")
    updated = (
        existing.join(incoming, "name")
        .where(~(size.eqNullSafe(col("taille")) & sector.eqNullSafe(col("id_secteur"))))
        .withColumns({"taille": size, "id_secteur": sector, "action": lit("updated")})
    )
    new_companies = incoming.join(
        existing.select("name").distinct(), "name", "left_anti"
    )
    inserted = number_rows(
        new_companies, ["object_id"], "id_entreprise", after=max_id
    ).withColumns(
        {
            "nom_entreprise": col("name"),
            "taille": coalesce("size", lit(UNKNOWN)),
            "id_secteur": coalesce("sector", lit(DEFAULT_SECTOR_ID)),
            "action": lit("inserted"),
        }
    )
    upserts = union_all([updated, inserted]).withColumn(
        "categorie", size_category("taille")
    )
    return upserts.select(*COMPANY_COLUMNS, "action")


def get_latest_versions(offers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and ``date_ingestion`` from each offer's latest version, plus its ``first_ingestion``."""
    versions = offers.groupBy("id_offre").agg(
        max_by(struct(*columns, "date_ingestion"), "date_ingestion").alias("latest"),
        F.min("date_ingestion").alias("first_ingestion"),
    )
    return versions.select("id_offre", "latest.*", "first_ingestion")


def filter_to_delivered_keys(
    existing: DataFrame, batch: DataFrame, key: str = "id_offre"
) -> DataFrame:
    """Return the existing rows whose key is in the batch. For a small batch, this avoids shuffling the full table.

    Ids mostly increase over time, so filtering on the batch's key range also lets the scan skip older files.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return existing.where(col(key).between(min_key, max_key)).join(
        batch.select(key).distinct(), key, "left_semi"
    )


def compute_offer_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the current offers changed by a batch from ``get_latest_versions``, each tagged with its ``action``.

    'backdated' marks a late-arriving version older than all stored ones, which only updates ``first_ingestion``.
    """
    version = struct(
        *(column for column in batch.columns if column != "first_ingestion")
    )
    previous = existing.select(
        "id_offre", version.alias("old"), col("first_ingestion").alias("old_first")
    )
    action = (
        when(isnull("old_first"), "inserted")
        .when(col("date_ingestion") > col("old.date_ingestion"), "updated")
        .when(col("first_ingestion") < col("old_first"), "backdated")
    )
    return (
        batch.join(previous, "id_offre", "left")
        .withColumn("action", action)
        .where(isnotnull("action"))
        .withColumn(
            "current", when(col("action") == "backdated", col("old")).otherwise(version)
        )
        .select(
            "current.*",
            least("first_ingestion", "old_first").alias("first_ingestion"),
            "action",
        )
    )
