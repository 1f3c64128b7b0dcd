"""Incremental clustering of a batch of new companies, on a graph with each stored cluster contracted to one node.

Links are append-only, so a stored cluster never splits and its internal links are not needed again. Its node is its
``cluster_id``, which is its smallest company id; the node of a name in the new batch is the smallest id with that name.
The smallest node of a connected component is therefore the smallest id of the resulting cluster.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, least, nvl, struct

from jobmart.operators.components import connected_components
from jobmart.operators.frames import union_all
from jobmart.operators.joins import filter_by_ids
from jobmart.operators.resolution import to_directed_links
from jobmart.operators.segment_borders import CutCache
from jobmart.operators.similar_names import find_similar_to_new_names
from jobmart.sources.workspace import stage


class StoredClusters(NamedTuple):
    """Persisted state: ``companies`` with match keys and ``cluster_id``, their ``names``, and ``one_way_links``.

    ``names`` is the output of ``build_name_entries``. One-way links are name pairs that are similar in one direction
    only. Such a pair becomes an edge only when a row with its first name has a smaller id than a row with its second
    name, which may happen in a later batch.
    """

    companies: DataFrame
    names: DataFrame
    one_way_links: DataFrame


def build_name_entries(companies: DataFrame) -> DataFrame:
    """Return each non-empty normalised ``name`` with its ``first_id``, ``last_id`` and ``cluster_id``."""
    agg_exprs = [
        "min(id_entreprise) AS first_id",
        "max(id_entreprise) AS last_id",
        "min(cluster_id) AS cluster_id",
    ]
    named_df = companies.withColumnRenamed("nom_normalise", "name").where("name != ''")
    return named_df.groupBy("name").agg(*map(expr, agg_exprs))


def filter_one_way_links(links: DataFrame, threshold: float) -> DataFrame:
    return links.where(least("score_ab", "score_ba") < threshold)


def update_clusters(
    stored: StoredClusters,
    new_companies: DataFrame,
    threshold: float,
    cut_cache: CutCache | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all members of the clusters that contain a new company, and the new one-way links.

    Members get an updated ``cluster_id``, ``cluster_size`` and ``kept_id``. Other stored companies are unaffected.
    """
    new_companies = stage(new_companies.withColumn("cluster_id", col("id_entreprise")))
    batch_names = stage(build_name_entries(new_companies))
    matched_names = stage(stored.names.join(batch_names, "name", "left_semi"))
    new_names = batch_names.join(matched_names, "name", "left_anti").select("name")
    new_links = stage(
        find_similar_to_new_names(
            stored.names.select("name"), new_names, threshold, cut_cache
        )
    )
    affected_links = (
        stored.one_way_links.withColumn("name", _explode_pair_names())
        .join(batch_names, "name", "left_semi")
        .drop("name")
    )
    edges = _build_contracted_edges(
        stored.names,
        batch_names,
        matched_names,
        to_directed_links(new_links.union(affected_links), threshold),
    )

    nodes = edges.select(explode(array(*edges.columns)).alias("cluster_id"))
    affected_companies = filter_by_ids(stored.companies, nodes).drop(
        "cluster_size", "kept_id"
    )
    with_first_id = new_companies.join(
        batch_names.selectExpr("name AS nom_normalise", "first_id"),
        "nom_normalise",
        "left",
    )
    members = union_all(
        [
            affected_companies,
            with_first_id.withColumn("cluster_id", nvl("first_id", "cluster_id")).drop(
                "first_id"
            ),
        ]
    )
    roots = connected_components(edges).withColumnRenamed("node", "cluster_id")
    members = members.join(roots, "cluster_id", "left").withColumn(
        "cluster_id", nvl("root", "cluster_id")
    )
    members = stage(members.drop("root"))
    survivor_id = F.min(struct("nb_inconnu", "id_entreprise")).id_entreprise
    cluster_stats = stage(
        members.groupBy("cluster_id").agg(
            count("*").alias("cluster_size"), survivor_id.alias("kept_id")
        )
    )
    return members.join(cluster_stats, "cluster_id"), filter_one_way_links(
        new_links, threshold
    )


def _explode_pair_names() -> Column:
    return explode(array("name_a", "name_b"))


def _build_contracted_edges(
    stored_names: DataFrame,
    batch_names: DataFrame,
    matched_names: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Return node pairs that share a name, or whose names are linked in the id order of at least one pair of rows."""
    linked_names = stored_names.join(
        links.select(_explode_pair_names().alias("name")), "name", "left_semi"
    )
    agg_exprs = [
        "min(first_id) AS first_id",
        "max(last_id) AS last_id",
        "min(cluster_id) AS node",
    ]
    entries = stage(
        union_all([linked_names, batch_names])
        .groupBy("name")
        .agg(*map(expr, agg_exprs))
    )
    fuzzy_edges = (
        links.join(
            entries.selectExpr("name AS name_a", "first_id", "node AS node_a"), "name_a"
        )
        .join(
            entries.selectExpr("name AS name_b", "last_id", "node AS node_b"), "name_b"
        )
        .where("first_id < last_id AND node_a != node_b")
    )
    exact_edges = batch_names.selectExpr("name", "cluster_id AS node_a").join(
        matched_names.selectExpr("name", "cluster_id AS node_b"), "name"
    )
    return stage(
        union_all(
            edges.select("node_a", "node_b") for edges in (fuzzy_edges, exact_edges)
        )
    )
