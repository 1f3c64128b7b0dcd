"""Deduplicate offers and reviews that were recrawled under new ids, so that reports count each only once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jobmart.operators.cleaning import REVIEW_TEXT_COLUMNS, clean_offers
from jobmart.operators.facts import OFFER_COLUMNS
from jobmart.operators.frames import run_concurrently, create_small_df, union_all
from jobmart.operators.increments import get_latest_versions
from jobmart.operators.recrawls import find_duplicate_facts
from jobmart.operators.resolution import find_clusters, remap_companies
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.plans.model import StarSchema
from jobmart.schemas import FACT_KEYS
from jobmart.sources.workspace import new_run_folder, stage
from jobmart.sources.zones import Zone, new_release

# Columns that identify duplicates. A fact missing either of the first two (company, main text) is never deduplicated.
DEDUPLICATION_KEYS = {
    "f_offres": (
        "id_entreprise",
        "contenu",
        "libelle_emploi",
        "id_type_poste",
        "date_posted",
        "ville",
        "pays",
    ),
    "f_avis": (
        "id_entreprise",
        *REVIEW_TEXT_COLUMNS,
        "id_note",
        "date_publication",
        "date_texte",
    ),
}


def facts_recrawl_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    approximate: bool = False,
) -> DataFrame:
    """Deduplicate the offers and reviews of a raw star schema, keeping the smallest id in each duplicate group.

    Facts are compared after cleaning, merging similar companies and normalising locations to city and country, so
    spelling variants still match. Only the latest version of an offer is used. Returns every fact with its kept id.

    The release in ``output`` contains the deduplicated ``f_offres`` and ``f_avis``, the ``fact_mapping`` from removed
    to kept ids, and a ``merge_report`` with the counts of facts read, removed and written.
    """
    star = StarSchema(spark, folder)
    if star.zone.cleaned:
        raise ValueError(
            f"{folder} is a cleaned star, which no longer tells an offer's latest version"
        )
    is_versioned = "date_ingestion" in star.offers.columns
    offers = (
        get_latest_versions(star.offers, OFFER_COLUMNS[1:])
        if is_versioned
        else star.offers.distinct()
    )
    cleaned_facts = {
        "f_offres": clean_offers(offers),
        "f_avis": star.clean_reviews.distinct(),
    }
    match_companies = partial(find_clusters, star.companies, threshold, approximate)
    clusters, cities, *staged_facts = run_concurrently(
        spark,
        match_companies,
        *(partial(stage, df) for df in (star.cities, *cleaned_facts.values())),
    )

    def deduplicate_fact(
        release: Zone, name: str, df: DataFrame
    ) -> tuple[DataFrame, tuple]:
        key = FACT_KEYS[name]
        dedup_keys = DEDUPLICATION_KEYS[name]
        fact = remap_companies(df, clusters).select(df.columns)
        enriched = (
            fact.join(cities, "id_ville", "left") if "ville" in dedup_keys else fact
        )
        duplicates = find_duplicate_facts(
            enriched, key, dedup_keys, required=dedup_keys[:2]
        )
        release.add(
            name, fact.join(duplicates.where(f"{key} != kept_id"), key, "left_anti")
        )
        n_read = df.count()
        n_written = release.counts[name]
        id_mapping = fact.join(duplicates, key, "left").selectExpr(
            f"'{name}' AS fact",
            f"{key} AS fact_id",
            "id_entreprise",
            f"nvl(kept_id, {key}) AS kept_id",
            "nvl(n_copies, 1) AS n_copies",
        )
        return id_mapping.withColumn("removed", expr("fact_id != kept_id")), (
            name,
            n_read,
            n_read - n_written,
            n_written,
        )

    with new_release(
        spark, output or new_run_folder(spark, "merged_facts"), cleaned=True
    ) as release:
        id_mappings, report_rows = zip(
            *run_concurrently(
                spark,
                *(
                    partial(deduplicate_fact, release, *fact)
                    for fact in zip(cleaned_facts, staged_facts)
                ),
            )
        )
        combined_mapping = stage(union_all(id_mappings))
        release.add(
            "fact_mapping",
            combined_mapping.where("removed").select("fact", "fact_id", "kept_id"),
        )
        report_schema = (
            "fact string, facts_read bigint, facts_removed bigint, facts_written bigint"
        )
        release.add("merge_report", create_small_df(spark, report_rows, report_schema))
    return combined_mapping
