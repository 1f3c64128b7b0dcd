"""Incremental company deduplication: update the clusters as new batches (``lot``) of companies arrive.

The store is a series of releases, one per batch, so an interrupted run leaves either the old or the new state intact.
A release holds only the rows of the clusters affected by its batch. Merged on read by a ``Zone``, the releases provide

- ``companies``: every cleaned company so far, with its batch and cluster;
- ``d_entreprise``: the surviving records, and ``company_mapping``: each removed id mapped to its surviving id;
- ``names`` and ``one_way_links``: the state that lets a batch avoid comparing stored names again;
- ``used_ids``: the ids of all ingested rows, including those dropped during cleaning.

Each release also caches the name segment boundaries, so the next batch does not have to recompute them.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, nvl

from jobmart.operators.cleaning import COMPANY_COLUMNS, clean_companies
from jobmart.operators.cluster_growth import (
    StoredClusters,
    update_clusters,
    build_name_entries,
    filter_one_way_links,
)
from jobmart.operators.frames import run_concurrently
from jobmart.operators.resolution import CompanyMatcher, with_match_keys
from jobmart.operators.segment_borders import CutCache
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.sources.history import FULL, UPSERT, History
from jobmart.sources.tables import DELETED_COLUMN
from jobmart.sources.workspace import new_run_folder, stage
from jobmart.sources.zones import Zone, new_release

# Compact the store into a single release after this many batches, to limit the number of folders a read opens.
LOTS_PER_REWRITE = 32

_CLUSTER_COLUMNS = ("cluster_id", "cluster_size", "kept_id", "first_kept_id")
_TABLE_KEYS = dict.fromkeys(
    ("companies", "d_entreprise", "company_mapping"), ("id_entreprise",)
) | {"names": ("name",)}


def company_dedupe_incremental(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Initialise a store from ``d_entreprise`` and merge the batches of ``new_companies`` into it in order.

    Returns every stored company with its final cluster. ``first_kept_id`` is its surviving id as of its own batch.
    """
    source = Zone(spark, folder)
    store_path = output or new_run_folder(spark, "company_store")
    new_companies = source.table("new_companies").read_or_empty()
    merge_company_batch(source.read("d_entreprise"), store_path, 0, threshold)
    for (batch_id,) in sorted(new_companies.select("lot").distinct().collect()):
        merge_company_batch(
            new_companies.where(col("lot") == batch_id), store_path, batch_id, threshold
        )
    return (
        Zone(spark, store_path)
        .read("companies")
        .select("id_entreprise", "lot", "nom_entreprise", *_CLUSTER_COLUMNS)
    )


def merge_company_batch(
    batch: DataFrame,
    store_path: str,
    batch_id: int,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Merge raw companies into the store. Ids already ingested are skipped, so replaying a batch is idempotent.

    The result matches clustering all companies so far: a new company may merge clusters or replace a surviving record.
    """
    spark = batch.sparkSession
    label = f"at_{threshold:f}".replace(".", "_")
    commit_number, store = History(spark, store_path).next_number(), Zone(
        spark, store_path
    )
    if store.release:
        if store.release.label != label:
            raise ValueError(
                f"the store {store_path} was built with another threshold than {threshold}"
            )
        seen_ids = store.read("used_ids").join(batch, "id_entreprise", "left_semi")
        batch = stage(batch.join(seen_ids, "id_entreprise", "left_anti"))
        if batch.isEmpty():
            return
        if len(store.earlier) >= LOTS_PER_REWRITE:
            with new_release(
                spark, store_path, label, cleaned=True, number=commit_number
            ) as compacted:
                _add_tables(
                    compacted, {name: store.read(name) for name in store.schemas}
                )
                compacted.hints = store.hints
            commit_number, store = commit_number + 1, Zone(spark, store_path)

    new_companies = clean_companies(batch).withColumn(
        "lot", lit(batch_id).cast("bigint")
    )
    cuts = CutCache(store.hints.get("cuts", ()))
    if store.release:
        clusters = StoredClusters(*map(store.read, StoredClusters._fields))
        members, one_way_links = update_clusters(
            clusters, with_match_keys(new_companies), threshold, cuts
        )
    else:
        members, one_way_links = _build_initial_clusters(new_companies, threshold, cuts)

    kind = UPSERT if store.release else FULL
    with new_release(
        spark, store_path, label, cleaned=True, kind=kind, number=commit_number
    ) as release:
        release.hints = {"cuts": cuts.measured}
        members = members.withColumn("first_kept_id", nvl("first_kept_id", "kept_id"))
        members = members.select(
            *COMPANY_COLUMNS, "lot", "nom_normalise", "nb_inconnu", *_CLUSTER_COLUMNS
        )
        members = release.add("companies", members.sortWithinPartitions("cluster_id"))
        is_duplicate = expr("id_entreprise != kept_id")
        dimension = members.select(*COMPANY_COLUMNS, is_duplicate.alias(DELETED_COLUMN))
        tables = {
            "d_entreprise": (
                dimension
                if store.release
                else members.where(~is_duplicate).select(*COMPANY_COLUMNS)
            ),
            "company_mapping": members.where(is_duplicate).select(
                "id_entreprise", "kept_id"
            ),
            "names": build_name_entries(members),
            "one_way_links": one_way_links,
            "used_ids": batch.select("id_entreprise"),
        }
        _add_tables(release, tables)


def _build_initial_clusters(
    companies: DataFrame, threshold: float, cuts: CutCache
) -> tuple[DataFrame, DataFrame]:
    """Cluster the first batch of an empty store, returning the same outputs as ``update_clusters``."""
    matcher = CompanyMatcher(companies)
    links = matcher.links(threshold, kept=cuts)
    clusters = matcher.clusters(links, threshold).select(
        "id_entreprise", *_CLUSTER_COLUMNS[:3]
    )
    singleton_defaults = {
        name: coalesce(name, "id_entreprise") for name in ("cluster_id", "kept_id")
    }
    members = (
        matcher.companies.join(clusters, "id_entreprise", "left")
        .withColumns(singleton_defaults)
        .fillna(1, ["cluster_size"])
    )
    return members.withColumn("first_kept_id", col("kept_id")), filter_one_way_links(
        links, threshold
    )


def _add_tables(release: Zone, tables: Mapping[str, DataFrame]) -> None:
    release.keys = _TABLE_KEYS
    run_concurrently(
        release.spark, *(partial(release.add, *table) for table in tables.items())
    )
