"""Incremental loads into stored tables. All loads are idempotent, so they can be rerun after an interruption.

Target tables are stored in ``output``. A missing target is initialised with a copy of the table in ``folder``.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from jobmart.functions.page_layouts import COMPANY_PAGE
from jobmart.operators.dimensions import (
    COMPANY_FIELDS,
    LABEL_COLUMNS,
    to_label_members,
    build_label_dimension,
)
from jobmart.operators.facts import OFFER_COLUMNS
from jobmart.operators.frames import run_concurrently, union_all
from jobmart.operators.increments import (
    compute_company_upserts,
    filter_to_delivered_keys,
    get_latest_versions,
    find_new_label_members,
    compute_offer_changes,
)
from jobmart.operators.numbering import get_max_id
from jobmart.operators.records import pivot_records
from jobmart.plans.model import StarSchema
from jobmart.plans.star_build import label_dimensions_build
from jobmart.sources.tables import Table
from jobmart.sources.workspace import checkpoint
from jobmart.sources.zones import Zone, resolve_output_zone


def _get_or_create_table(table: Table, original: Callable[[], DataFrame]) -> DataFrame:
    return table.read() if table.exists() else table.replace(original())


def dimension_members_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append a batch's new locations, sectors and job levels to the stored dimensions. Existing keys never change."""
    source = Zone(spark, folder)
    target = resolve_output_zone(spark, output, "dimensions")
    tables = {name: target.table(name) for name in LABEL_COLUMNS}

    def read_members() -> DataFrame:
        return union_all(
            to_label_members(table.read(), name) for name, table in tables.items()
        )

    init_tasks = (
        partial(_get_or_create_table, table, partial(source.read, name))
        for name, table in tables.items()
    )
    batch, *_ = run_concurrently(
        spark, partial(label_dimensions_build, spark, folder), *init_tasks
    )
    existing_members = read_members()
    new_members = find_new_label_members(existing_members, batch)
    run_concurrently(
        spark,
        *(
            partial(table.append, build_label_dimension(new_members, name))
            for name, table in tables.items()
        ),
    )
    return existing_members.withColumn("is_new", lit(False)).union(
        new_members.withColumn("is_new", lit(True))
    )


def company_dimension_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert companies from new company pages: update the size and sector of existing ones and insert the rest."""
    star = StarSchema(spark, folder)
    table = resolve_output_zone(spark, output, "companies").table("d_entreprise")
    existing_companies = _get_or_create_table(table, lambda: star.companies)
    # Facts may still reference rows dropped during cleaning, so those ids must not be reused either.
    raw_companies = star.zone.table("d_entreprise").read_or_empty()
    max_id = get_max_id(
        union_all(
            df.select("id_entreprise") for df in (existing_companies, raw_companies)
        ),
        "id_entreprise",
    )
    pages = pivot_records(
        star.zone.read("metadata_descriptives"),
        COMPANY_FIELDS,
        COMPANY_PAGE,
        keep_empty=False,
    )
    changes = checkpoint(
        compute_company_upserts(
            existing_companies, pages, star.zone.read("d_secteur"), max_id
        )
    )
    table.upsert(changes.drop("action"), ["id_entreprise"])
    actions = changes.select("id_entreprise", "action")
    return (
        table.read()
        .join(actions, "id_entreprise", "left")
        .fillna("unchanged", ["action"])
    )


def upsert_offers(table: Table, deliveries: DataFrame) -> dict[str, int]:
    """Upsert a batch of deliveries into the current offers table. Returns the inserted and updated row counts.

    Batches may arrive out of order and may be replayed.
    """
    latest_offers = get_latest_versions(deliveries, OFFER_COLUMNS[1:])
    changes = compute_offer_changes(
        (
            filter_to_delivered_keys(table.read(), deliveries)
            if table.exists()
            else latest_offers.limit(0)
        ),
        latest_offers,
    )
    observation = Observation()
    count_exprs = (
        count_if(col("action") == action).alias(f"rows_{action}")
        for action in ("inserted", "updated")
    )
    table.upsert(
        changes.observe(observation, *count_exprs).drop("action"),
        ["id_offre"],
        counts=lambda: observation.get,
    )
    return observation.get


def offers_upsert_latest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut: datetime = datetime(2022, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert the latest version of each offer in two batches: deliveries ingested before ``cut``, then the rest."""
    deliveries = Zone(spark, folder).read("f_offres")
    table = resolve_output_zone(spark, output, "offers").table("current_offers")
    is_historical = col("date_ingestion") < cut
    for batch_filter in (is_historical, ~is_historical):
        upsert_offers(table, deliveries.where(batch_filter))
    return table.read()
