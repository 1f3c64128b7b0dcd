"""Fuzzy matching and deduplication of companies by name.

The similarity search is exact by default. Merge jobs also accept ``approximate``, which may miss a few pairs.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from jobmart.functions.companies import normalize_company_name
from jobmart.functions.page_layouts import JOB_PAGE
from jobmart.operators.frames import run_concurrently, create_small_df, union_all
from jobmart.operators.numbering import number_rows
from jobmart.operators.records import pivot_records
from jobmart.operators.resolution import (
    CompanyMatcher,
    compute_cluster_sizes,
    find_clusters,
    remap_companies,
    survivors,
    with_match_keys,
)
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.plans.model import StarSchema
from jobmart.schemas import FACT_KEYS, column_names
from jobmart.sources.workspace import checkpoint, stage
from jobmart.sources.zones import resolve_output_zone

log = logging.getLogger(__name__)

_REMAP_SCHEMA = "fact string, fact_id bigint, old_id_entreprise bigint, id_entreprise bigint, replaced boolean"


def company_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's normalised name and its number of unknown attributes."""
    return with_match_keys(StarSchema(spark, folder).companies).select(
        "id_entreprise", "nom_normalise", "nb_inconnu"
    )


def company_similar_pairs(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all company pairs with a name similarity of at least ``threshold``, ranked by descending score."""
    matcher = CompanyMatcher(StarSchema(spark, folder).companies)
    pairs = matcher.company_pairs(matcher.links(threshold), threshold)
    return number_rows(pairs, [desc("score"), "id_a", "id_b"], "position")


def approx_company_similar_pairs(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return nearly all similar pairs, with exact scores, for dimensions too large for an exhaustive search."""
    matcher = CompanyMatcher(StarSchema(spark, folder).companies)
    return matcher.company_pairs(matcher.links(threshold, approximate=True), threshold)


def company_clusters(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the members of each cluster of similar companies, along with the cluster's survivor."""
    return find_clusters(StarSchema(spark, folder).companies, threshold)


def company_dedupe(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    approximate: bool = False,
) -> DataFrame:
    """Write the deduplicated company dimension, keeping each cluster's most complete row, and report merge counts."""
    star = StarSchema(spark, folder)
    star.zone.table("d_entreprise").require_columns(["id_entreprise", "nom_entreprise"])
    matcher = CompanyMatcher(star.companies)
    links = matcher.links(threshold, approximate)

    def count_pairs() -> tuple:
        counts_by_score = matcher.pair_counts(stage(matcher.edges(links)))
        return (
            counts_by_score.where(col("score") >= threshold)
            .agg(F.sum("n_pairs"))
            .first()
        )

    clusters, (n_pairs,) = run_concurrently(
        spark, lambda: matcher.clusters(links, threshold), count_pairs
    )
    merge_stats = clusters.selectExpr(
        "count_if(NOT removed) AS clusters", "count_if(removed) AS rows_removed"
    ).first()
    counts = {"pairs": n_pairs or 0} | merge_stats.asDict()
    target = resolve_output_zone(spark, output, "companies").table("d_entreprise")
    return target.replace(survivors(matcher.companies, clusters), counts=lambda: counts)


def facts_company_remap(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    in_place: bool = False,
    approximate: bool = False,
) -> DataFrame:
    """Remap the company key in both fact tables to each cluster's survivor. Returns every row's old and new key.

    The tables are written to ``output`` as ``<fact>_updated``. With ``in_place``, they replace those in ``folder``
    and the originals are kept alongside as backups. A table that is missing or has no company key is skipped.
    """
    star = StarSchema(spark, folder)
    clusters = find_clusters(star.companies, threshold, approximate)
    output_zone = resolve_output_zone(spark, output, "remap")

    def remap_fact(name: str) -> tuple[DataFrame, int]:
        # Read with the stored schema, so that columns outside the declared schema are preserved.
        source = star.zone.table(name)
        if not (
            source.exists()
            and "id_entreprise" in (fact_df := source.read_as_stored()).columns
        ):
            log.warning(
                "%s is missing or has no id_entreprise: skipped", source.location
            )
            return create_small_df(spark, [], _REMAP_SCHEMA), 0
        remapped_df = remap_companies(fact_df, clusters)
        observation = Observation()
        observed_df = remapped_df.observe(
            observation, count_if("replaced").alias("ids_replaced")
        )
        changes = remapped_df.withColumns(
            {"fact": lit(name), "fact_id": col(FACT_KEYS[name])}
        )
        changes = changes.select(column_names(_REMAP_SCHEMA))
        if in_place:
            changes = stage(changes)
            source.replace_in_place(
                observed_df.select(fact_df.columns), counts=lambda: observation.get
            )
        else:
            output_zone.table(f"{name}_updated").replace(
                observed_df.select(fact_df.columns), counts=lambda: observation.get
            )
        return changes, observation.get["ids_replaced"]

    change_dfs, replaced_counts = zip(
        *run_concurrently(spark, *(partial(remap_fact, name) for name in FACT_KEYS))
    )
    log.info("%d company ids replaced in all", sum(replaced_counts))
    return union_all(change_dfs)


def company_match_across_sources(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Match each employer name on newly extracted job pages to the most similar existing company."""
    star = StarSchema(spark, folder)
    pages = pivot_records(
        star.zone.read("metadata_descriptives"),
        ["entreprise"],
        JOB_PAGE,
        keep_empty=False,
    )
    page_counts = pages.groupBy("entreprise").agg(count("*").alias("n_pages"))
    page_counts = page_counts.withColumn("name", normalize_company_name("entreprise"))
    employers, matcher = run_concurrently(
        spark, lambda: checkpoint(page_counts), lambda: CompanyMatcher(star.companies)
    )
    matches = employers.join(matcher.best_matches(employers, threshold), "name", "left")
    return matches.select("entreprise", "n_pages", "id_entreprise", "score")


def company_threshold_sweep(
    spark: SparkSession, folder: str, percentages: Sequence[int] = (80, 85, 90, 95, 100)
) -> DataFrame:
    """How many pairs, clusters and removed companies each threshold would give.

    Names are searched, and turned into a graph of ids, only once. Each threshold then takes its part of that graph.
    """
    matcher = CompanyMatcher(StarSchema(spark, folder).companies)
    edges = stage(matcher.edges(matcher.links(min(percentages) / 100)))
    nodes = stage(matcher.nodes(edges))

    def count_pairs() -> tuple:
        count_exprs = (
            F.sum(when(col("score") >= percentage / 100, col("n_pairs")))
            for percentage in percentages
        )
        return matcher.pair_counts(edges).agg(*count_exprs).first()

    def compute_cluster_stats(percentage: int) -> tuple:
        sizes = compute_cluster_sizes(nodes, edges, percentage / 100)
        return (
            sizes.where("size > 1")
            .selectExpr("count(*)", "sum(size - 1)", "max(size)")
            .first()
        )

    pair_counts, *cluster_stats = run_concurrently(
        spark,
        count_pairs,
        *(partial(compute_cluster_stats, percentage) for percentage in percentages),
    )
    rows = [
        (percentage, n_pairs, *stats)
        for percentage, n_pairs, stats in zip(percentages, pair_counts, cluster_stats)
    ]
    schema = "threshold_pct int, n_pairs bigint, n_clusters bigint, n_removed bigint, largest_cluster bigint"
    return create_small_df(spark, rows, schema).fillna(0)
