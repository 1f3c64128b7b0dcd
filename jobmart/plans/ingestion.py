"""Ingest saved pages into the landing zone and extract their fields into the curated zone's descriptive metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, isnotnull

from jobmart.functions.literals import collection_literal
from jobmart.functions.page_layouts import PAGE_RULES
from jobmart.functions.paths import base_name
from jobmart.operators.frames import run_concurrently, repartition_small_scan
from jobmart.operators.numbering import number_rows
from jobmart.operators.pages import (
    extraction_errors,
    extract_field_rows,
    page_kind_from_path,
)
from jobmart.sources.landing_zone import (
    ROUTES,
    LandingZone,
    select_ledger_values,
    read_ledger,
)
from jobmart.sources.saved_pages import decode_html_content, load_saved_pages
from jobmart.sources.tables import Table
from jobmart.sources.workspace import new_run_folder, stage
from jobmart.sources.zones import Zone, new_release


def landing_zone_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    routes: Mapping[str, str] = ROUTES,
) -> DataFrame:
    """Ingest new source files according to ``routes`` and append them to the ledger. Returns the new landings.

    ``folder`` contains either the ``web_files`` table or the raw files. If it also contains the ledger of previous
    runs, ``metadata_technique``, a new landing zone is initialised with a copy of it.
    """
    landing_zone = LandingZone(spark, output or new_run_folder(spark, "landing"))
    previous_ledger = Zone(spark, folder).table("metadata_technique")
    if previous_ledger.exists() and not landing_zone.ledger.exists():
        landing_zone.ledger.replace(previous_ledger.read())
    return landing_zone.land(load_saved_pages(spark, folder), routes)


def curated_zone_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract every page in the ledger into entity-attribute-value rows, numbered by page type and landing id.

    ``folder`` is a landing zone or contains the ``metadata_technique`` and ``web_files`` tables. The release written
    to ``output`` contains ``metadata_descriptives``; ``page_landings``, which maps each page to its landing;
    ``absent_pages``, the ledger paths whose file is missing; and ``extraction_errors``, the fields that are null
    because extraction failed. A bad page never fails the job.
    """
    return extract_pages(
        spark, folder, output or new_run_folder(spark, "curated")
    ).drop("line_no", "extract_error")


def extract_pages(
    spark: SparkSession,
    folder: str,
    location: str,
    label: str = "",
    pages_folder: str | None = None,
) -> DataFrame:
    """Write the curated release and return its descriptive metadata. ``web_files`` may be in ``pages_folder``.

    Pages are parsed as they are read, so only the extracted fields are joined with the ledger. For a landing zone,
    the fields are cached in ``parsed_pages`` next to the releases, so each run parses only newly landed pages.
    """
    landing_zone = LandingZone(spark, folder)
    ledger_entries = _get_ledger_entries(read_ledger(spark, folder))
    history = landing_zone.ledger.history
    if history.commits() and not pages_folder:
        pages, join_key = landing_zone.pages(), "fichier_cible"
        parse_cache = Table(
            spark, f"{location}/parsed_pages/{history.commits()[0].token}.parquet"
        )
        fields = parse_cache.catch_up(
            history,
            lambda runs: parse_pages(
                decode_html_content(landing_zone.pages(runs)), join_key
            ),
        )
    else:
        pages, join_key = (
            Zone(spark, pages_folder or folder).read("web_files"),
            "file_name",
        )
        fields = parse_pages(pages, join_key).unionByName(
            _parse_misfiled_pages(ledger_entries, pages)
        )
    missing_pages = ledger_entries.join(pages, join_key, "left_anti").select(
        "object_id", "fichier_cible"
    )
    numbered_pages = _number_pages(
        ledger_entries.join(pages, join_key, "left_semi").where(
            isnotnull("type_fichier")
        )
    )
    with new_release(spark, location, label) as curated:
        metadata, landings, _ = run_concurrently(
            spark,
            lambda: curated.add(
                "metadata_descriptives",
                _build_page_metadata(numbered_pages, fields, join_key),
            ),
            lambda: curated.add("page_landings", numbered_pages.drop("file_name")),
            lambda: curated.add("absent_pages", missing_pages),
        )
        metadata_with_landings = metadata.join(
            landings.drop("type_fichier"), "object_id"
        )
        curated.add(
            "extraction_errors",
            extraction_errors(metadata_with_landings, "object_id", "fichier_cible"),
        )
    return metadata


def parse_pages(pages: DataFrame, path_column: str) -> DataFrame:
    """Extract fields from the pages whose type can be inferred from the path or file name in ``path_column``."""
    typed_pages = pages.select(
        path_column, page_kind_from_path(path_column).alias("type_fichier"), "html"
    )
    return extract_field_rows(
        repartition_small_scan(typed_pages.where(isnotnull("type_fichier")))
    )


def _get_ledger_entries(ledger: DataFrame) -> DataFrame:
    derived_columns = {
        "file_name": base_name("fichier_cible"),
        "type_fichier": page_kind_from_path("fichier_cible"),
    }
    return select_ledger_values(ledger, "fichier_cible").withColumns(derived_columns)


def _parse_misfiled_pages(ledger_entries: DataFrame, files: DataFrame) -> DataFrame:
    """Extract fields from the rare files whose ledger folder and file name imply different page types."""
    misfiled = ledger_entries.where(
        isnotnull("type_fichier")
        & ~page_kind_from_path("file_name").eqNullSafe(col("type_fichier"))
    )
    misfiled = stage(misfiled.select("file_name", "type_fichier").distinct())
    fields = extract_field_rows(
        files.select("file_name", "html").join(misfiled, "file_name")
    )
    return fields.limit(0) if misfiled.isEmpty() else fields


def _number_pages(ledger_entries: DataFrame) -> DataFrame:
    """Rename the ledger id to ``landing_id`` and assign a sequential ``object_id`` by page type, then landing id."""
    page_type_order = array_position(
        collection_literal(list(PAGE_RULES), "array<string>"), col("type_fichier")
    )
    return number_rows(
        ledger_entries.withColumnRenamed("object_id", "landing_id"),
        [page_type_order, "landing_id"],
        "object_id",
    )


def _build_page_metadata(
    numbered_pages: DataFrame, fields: DataFrame, join_key: str
) -> DataFrame:
    """Build the descriptive metadata for the numbered pages. A file gets one set of rows each time it was landed."""
    line_no = (
        (col("object_id") - 1) * max(map(len, PAGE_RULES.values()))
        + col("field_no")
        + 1
    )
    metadata = fields.join(numbered_pages, [join_key, "type_fichier"]).withColumn(
        "line_no", line_no
    )
    return metadata.select(
        "line_no", "object_id", "type_fichier", "colonne", "valeur", "extract_error"
    )
