"""Quarantine corrupt pages before they load blank values into the warehouse, and list the pages to refetch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnotnull, isnull, when

from jobmart.operators.frames import run_concurrently, repartition_small_scan
from jobmart.operators.page_health import (
    summarise_quarantined_pages,
    inspect_pages,
    canonical_page_name,
)
from jobmart.operators.pages import extraction_errors, page_kind_from_path
from jobmart.sources.saved_pages import load_saved_pages
from jobmart.sources.tables import Table
from jobmart.sources.workspace import new_run_folder, stage
from jobmart.sources.zones import Zone, new_release

_STATUS_COLUMNS = (
    "file_name",
    "type_fichier",
    "status",
    "missing_fields",
    "quarantined",
)


def page_quarantine(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Extract the valid pages in a folder and quarantine those that are empty, truncated or without content.

    Returns each file's status, its missing fields and, if it is quarantined, the valid copy that replaces it.
    The release in ``output`` contains the valid pages' ``page_fields``, all ``page_statuses``, ``extraction_errors``
    and ``pages_to_fetch`` (pages with no valid copy). The ``quarantined_pages`` table keeps the original bytes and is
    written to ``quarantine``, which defaults to ``<output>/quarantine``.

    Results are upserted by file name, so a repaired page leaves quarantine. Stored rows for other files are preserved,
    so the folder may contain either a full recrawl or only the repaired pages.
    """
    output_path = output or new_run_folder(spark, "inspection")
    quarantine_table = Zone(spark, quarantine or f"{output_path}/quarantine").table(
        "quarantined_pages"
    )
    pages = repartition_small_scan(
        load_saved_pages(spark, folder).read(
            isnotnull(page_kind_from_path("file_name"))
        )
    )
    inspected = stage(
        inspect_pages(
            pages.withColumn("type_fichier", page_kind_from_path("file_name"))
        )
    )
    fields = inspected.select(
        "file_name", "type_fichier", "quarantined", inline("fields")
    )
    quarantined = inspected.where("quarantined").select(
        "file_name", "modified_at", "type_fichier", "status", "content"
    )

    def merge_with_existing(updates: DataFrame, target: Table) -> DataFrame:
        return (
            updates.unionByName(target.read().join(inspected, "file_name", "left_anti"))
            if target.exists()
            else updates
        )

    with new_release(spark, output_path) as release:
        previous = Zone(spark, output_path)
        tables = {
            "page_statuses": inspected.select(*_STATUS_COLUMNS, "modified_at"),
            "page_fields": fields.where("NOT quarantined").select(
                "file_name", "type_fichier", "colonne", "valeur"
            ),
            "extraction_errors": extraction_errors(fields, "file_name"),
        }
        writes = (
            partial(
                release.add,
                name,
                merge_with_existing(tables[name], previous.table(name)),
            )
            for name in tables
        )
        statuses, *_ = run_concurrently(
            spark,
            *writes,
            partial(
                quarantine_table.replace,
                merge_with_existing(quarantined, quarantine_table),
            ),
        )
        quarantine_summary = summarise_quarantined_pages(statuses)
        release.add(
            "pages_to_fetch",
            quarantine_summary.where(isnull("replacement")).drop("replacement"),
        )
    replacement = when(col("quarantined"), col("replacement")).alias("replacement")
    return (
        inspected.withColumn("page", canonical_page_name())
        .join(quarantine_summary, "page", "left")
        .select(*_STATUS_COLUMNS, replacement)
    )
