"""Entity resolution for companies: fuzzy name matching, clustering, survivorship and foreign key remapping.

Matching runs on distinct normalised names, so a name shared by a million rows costs no more than any other.
Only ``company_pairs`` expands the matches into row-level pairs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    struct,
    when,
)

from jobmart.functions.companies import count_unknown, normalize_company_name
from jobmart.operators.components import connected_components
from jobmart.operators.frames import union_all
from jobmart.operators.joins import filter_by_keys, tiled_join
from jobmart.operators.numbering import number_rows
from jobmart.operators.segment_borders import CutCache
from jobmart.operators.similar_names import (
    likely_similar_names,
    similar_names,
    find_similar_names_between,
)
from jobmart.sources.workspace import checkpoint, stage


def with_match_keys(companies: DataFrame) -> DataFrame:
    """Add the normalised name used for matching and the count of unknown attributes to cleaned companies."""
    unknown_count = count_unknown("nom_entreprise", "taille", "categorie")
    return companies.withColumns(
        {
            "nom_normalise": normalize_company_name("nom_entreprise"),
            "nb_inconnu": unknown_count,
        }
    )


class CompanyMatcher:
    """Match cleaned companies against each other or against external names.

    ``names`` has one row per non-empty normalised ``name``, with its row count (``rows``), id range (``first_id``,
    ``last_id``) and ``best`` record: the one with the fewest unknown attributes, with ties broken by smallest id.
    Methods take the output of ``links`` or ``edges`` as an argument, so that one similarity join can be reused.
    """

    def __init__(self, companies: DataFrame):
        self.companies = checkpoint(with_match_keys(companies))
        self.members = self.companies.withColumnRenamed("nom_normalise", "name").where(
            "name != ''"
        )
        self.names = checkpoint(
            self.members.groupBy("name").agg(
                count("*").alias("rows"),
                F.min("id_entreprise").alias("first_id"),
                F.max("id_entreprise").alias("last_id"),
                F.min(struct("nb_inconnu", "id_entreprise", "nom_entreprise")).alias(
                    "best"
                ),
            )
        )

    def links(
        self, threshold: float, approximate: bool = False, kept: CutCache | None = None
    ) -> DataFrame:
        """Return similar name pairs. ``approximate`` may miss a few, but is much cheaper on a large dimension."""
        find_pairs = (
            likely_similar_names if approximate else partial(similar_names, kept=kept)
        )
        return checkpoint(find_pairs(self.names.select("name"), threshold))

    def company_pairs(self, links_df: DataFrame, threshold: float) -> DataFrame:
        """Return all pairs with ``id_a < id_b`` whose names, compared in that order, ``score`` at least ``threshold``."""
        exact_df = self.names.where("rows > 1").selectExpr(
            "name AS name_a", "name AS name_b", "1d AS score"
        )
        left_df = self.members.selectExpr("name AS name_a", "id_entreprise AS id_a")
        right_df = self.members.selectExpr("name AS name_b", "id_entreprise AS id_b")
        left_links_df = checkpoint(
            left_df.join(
                to_directed_links(links_df, threshold).union(exact_df), "name_a"
            ).drop("name_a")
        )
        pairs_df = tiled_join(
            left_links_df,
            right_df,
            "name_b",
            expr("id_a < id_b"),
            most_rows_per_key=left_links_df.count(),
        )
        return pairs_df.select("id_a", "id_b", "score")

    def edges(self, links_df: DataFrame) -> DataFrame:
        """Enrich links with each name's ``rows`` and ``first_id``, and the highest threshold they meet (``reach``).

        The score is asymmetric and the name with the smaller id goes first, so a direction counts only if at least
        one pair of rows has its ids in that order.
        """
        for suffix in "ab":
            columns = [
                f"{column} AS {column}_{suffix}"
                for column in ("name", "rows", "first_id", "last_id")
            ]
            links_df = links_df.join(self.names.selectExpr(*columns), f"name_{suffix}")
        scores = (
            when(expr(f"first_id_{a} < last_id_{b}"), col(f"score_{a}{b}"))
            for a, b in ("ab", "ba")
        )
        return links_df.withColumn("reach", greatest(*scores)).drop(
            "last_id_a", "last_id_b"
        )

    def nodes(self, edges_df: DataFrame) -> DataFrame:
        """Return one ``node`` per name (its first id), with its ``rows`` and maximum edge ``reach``, or 0 if none."""
        endpoints_df = edges_df.selectExpr(
            "explode(array(first_id_a, first_id_b)) AS node", "0L AS rows", "reach"
        )
        names_df = self.names.selectExpr("first_id AS node", "rows", "0d AS reach")
        return (
            names_df.union(endpoints_df)
            .groupBy("node")
            .agg(F.sum("rows").alias("rows"), F.max("reach").alias("reach"))
        )

    def pair_counts(self, edges_df: DataFrame) -> DataFrame:
        """Count ``company_pairs`` without materialising them. Callers must sum ``n_pairs`` by ``score``."""
        exact_df = self.names.selectExpr(
            "1d AS score", "rows * (rows - 1) div 2 AS n_pairs"
        )
        symmetric_df = edges_df.where("score_ab = score_ba").selectExpr(
            "score_ab AS score", "rows_a * rows_b AS n_pairs"
        )
        asymmetric_df = edges_df.where("score_ab != score_ba").select(
            "name_a", "name_b", "score_ab", "score_ba"
        )
        return union_all(
            [exact_df, symmetric_df, self._ordered_pair_counts(asymmetric_df)]
        )

    def _ordered_pair_counts(self, links_df: DataFrame) -> DataFrame:
        """Count the row pairs in each direction for links with asymmetric scores.

        The number of pairs in which name_a has the smaller id is the Mann-Whitney U statistic of the two id lists,
        computed from their combined ranks.
        """
        endpoints_df = links_df.withColumn("name", explode(array("name_a", "name_b")))
        merged_df = filter_by_keys(
            self.members.select("name", "id_entreprise"), endpoints_df.select("name")
        ).join(endpoints_df, "name")
        ranked_df = number_rows(
            merged_df, ["name_a", "name_b", "id_entreprise"], "rank"
        )
        rank_sums_df = ranked_df.groupBy(*links_df.columns).agg(
            expr("count_if(name = name_a) AS rows_a"),
            expr("count_if(name = name_b) AS rows_b"),
            expr("sum(if(name = name_b, rank :: decimal(28), 0)) AS ranks_b"),
            expr("min(rank) :: decimal(19) AS first_rank"),
        )
        counts_df = rank_sums_df.selectExpr(
            "*",
            "(ranks_b - rows_b * first_rank) :: bigint - rows_b * (rows_b - 1) div 2 AS ab",
        )
        return counts_df.selectExpr(
            "stack(2, score_ab, ab, score_ba, rows_a * rows_b - ab) AS (score, n_pairs)"
        )

    def clustered_names(self, links_df: DataFrame, threshold: float) -> DataFrame:
        """Return ``names`` with a ``cluster_id``: the smallest company id in each name's connected component."""
        roots_df = _find_cluster_roots(
            self.edges(links_df), threshold
        ).withColumnRenamed("node", "first_id")
        return self.names.join(roots_df, "first_id", "left").withColumn(
            "cluster_id", coalesce("root", "first_id")
        )

    def clusters(self, links_df: DataFrame, threshold: float) -> DataFrame:
        """Return one row per company in a non-singleton cluster, with its cluster and the surviving company."""
        names_df = self.clustered_names(links_df, threshold)
        cluster_stats_df = names_df.groupBy("cluster_id").agg(
            F.sum("rows").alias("cluster_size"), F.min("best").alias("kept")
        )
        duplicates_df = names_df.select("name", "cluster_id").join(
            checkpoint(cluster_stats_df.where("cluster_size > 1")), "cluster_id"
        )
        return stage(
            self.members.join(duplicates_df, "name").selectExpr(
                "id_entreprise",
                "nom_entreprise",
                "cluster_id",
                "cluster_size",
                "kept.id_entreprise AS kept_id",
                "kept.nom_entreprise AS kept_nom",
                "id_entreprise != kept.id_entreprise AS removed",
            )
        )

    def best_matches(self, names_df: DataFrame, threshold: float) -> DataFrame:
        """Return the closest company's ``id_entreprise`` and ``score`` for each normalised ``name`` with a match."""
        query_df = names_df.select("name").where("name != ''").distinct()
        exact_df = self.names.join(query_df, "name", "left_semi").selectExpr(
            "name", "1d AS score", "best"
        )
        links_df = checkpoint(
            find_similar_names_between(
                self.names, query_df.join(self.names, "name", "left_anti"), threshold
            )
        )
        fuzzy_df = links_df.where(col("score_ab") >= threshold).join(
            self.names, expr("name = name_a")
        )
        matches_df = exact_df.union(fuzzy_df.select("name_b", "score_ab", "best"))
        best_match_id = expr(
            "min_by(best.id_entreprise, struct(-score, best)) AS id_entreprise"
        )
        return matches_df.groupBy("name").agg(
            best_match_id, F.max("score").alias("score")
        )


def compute_cluster_sizes(
    nodes_df: DataFrame, edges_df: DataFrame, threshold: float
) -> DataFrame:
    """Compute each cluster's ``size`` from a matcher's nodes and edges. Only the ids of linked names are shuffled."""
    is_linked = col("reach") >= threshold
    linked_df = nodes_df.where(is_linked).join(
        _find_cluster_roots(edges_df, threshold), "node", "left"
    )
    sizes_df = linked_df.groupBy(coalesce("root", "node")).agg(
        F.sum("rows").alias("size")
    )
    return sizes_df.select("size").union(nodes_df.where(~is_linked).select("rows"))


def _find_cluster_roots(edges_df: DataFrame, threshold: float) -> DataFrame:
    return connected_components(
        edges_df.where(col("reach") >= threshold).select("first_id_a", "first_id_b")
    )


def to_directed_links(links_df: DataFrame, threshold: float) -> DataFrame:
    """Return one row for each direction of a link whose score meets the threshold."""
    directed_df = links_df.selectExpr(
        "stack(2, name_a, name_b, score_ab, name_b, name_a, score_ba) AS (name_a, name_b, score)"
    )
    return directed_df.where(col("score") >= threshold)


def find_clusters(
    companies: DataFrame, threshold: float, approximate: bool = False
) -> DataFrame:
    """Match and cluster cleaned companies. See ``CompanyMatcher.clusters`` for the output."""
    matcher = CompanyMatcher(companies)
    return matcher.clusters(matcher.links(threshold, approximate), threshold)


def survivors(companies: DataFrame, clusters_df: DataFrame) -> DataFrame:
    return companies.join(clusters_df.where("removed"), "id_entreprise", "left_anti")


def remap_companies(fact_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Remap ``id_entreprise`` to the surviving company, adding ``old_id_entreprise`` and a ``replaced`` flag."""
    mapping_df = clusters_df.where("removed").select("id_entreprise", "kept_id")
    column_updates = {
        "old_id_entreprise": col("id_entreprise"),
        "id_entreprise": coalesce("kept_id", "id_entreprise"),
        "replaced": isnotnull("kept_id"),
    }
    remapped_df = fact_df.join(mapping_df, "id_entreprise", "left").withColumns(
        column_updates
    )
    return remapped_df.select(*fact_df.columns, "old_id_entreprise", "replaced")
