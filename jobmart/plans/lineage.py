"""Row-level lineage for offers and reviews, from source file to warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from jobmart.functions.page_layouts import COMPANY_PAGE
from jobmart.operators import dimensions, facts
from jobmart.operators.cleaning import clean_companies, has_content
from jobmart.operators.frames import run_concurrently, union_all
from jobmart.operators.pages import page_kind_from_path
from jobmart.operators.records import pivot_records, with_reviews
from jobmart.operators.resolution import find_clusters, remap_companies
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.plans.ingestion import extract_pages
from jobmart.plans.publishing import IntegrityError
from jobmart.sources.landing_zone import select_ledger_values, read_ledger
from jobmart.sources.workspace import new_run_folder, stage
from jobmart.sources.zones import Zone, new_release

_LINEAGE_COLUMNS = (
    "object_id",
    "position",
    "landing_id",
    "fichier_cible",
    "fichier_source",
    "date_ingestion",
)


def fact_lineage(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pages_folder: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Trace each fact row built from the ledger's pages to its page, landing, source file and publication outcome.

    ``folder`` is a landing zone or contains ``metadata_technique``, with ``web_files`` there or in ``pages_folder``.
    ``published`` is false for reviews dropped as blank. ``raw_id_entreprise`` and ``id_entreprise`` are the company
    ids before and after similar companies are merged. A file landed twice produces its fact rows twice.

    The release in ``output`` contains ``fact_lineage`` and ``landings_without_facts``, which gives a reason for each
    landing. The release is committed only if every fact row has exactly one landing.
    """
    location = output or new_run_folder(spark, "lineage")
    ledger = read_ledger(spark, folder)
    metadata = extract_pages(
        spark, folder, f"{location}/curated", pages_folder=pages_folder
    )
    pages = Zone(spark, f"{location}/curated").read("page_landings")
    landings = pages
    for attribute in ("fichier_source", "date_ingestion"):
        landings = landings.join(
            select_ledger_values(ledger, attribute).toDF("landing_id", attribute),
            "landing_id",
            "left",
        )
    facts_with_landings = _build_facts_with_pages(metadata, threshold).join(
        landings, "object_id", "left"
    )
    outcome_columns = [
        "published",
        col("old_id_entreprise").alias("raw_id_entreprise"),
        "id_entreprise",
    ]
    with new_release(spark, location) as release:
        lineage = release.add(
            "fact_lineage",
            facts_with_landings.select(
                "fact", "fact_id", *_LINEAGE_COLUMNS, *outcome_columns
            ),
        )
        write_unmatched_landings = partial(
            release.add,
            "landings_without_facts",
            _find_landings_without_facts(ledger, pages, lineage),
        )
        run_concurrently(
            spark,
            write_unmatched_landings,
            partial(_validate_one_landing_per_fact, lineage),
        )
    return lineage


def _build_facts_with_pages(metadata: DataFrame, threshold: float) -> DataFrame:
    """Build fact rows with the same ids and company keys as the star schema build, retaining each row's page id."""
    records = stage(with_reviews(pivot_records(metadata)))

    def build_companies_and_clusters() -> tuple[DataFrame, DataFrame]:
        sectors = dimensions.build_label_dimension(
            dimensions.label_members(records, ["d_secteur"]), "d_secteur"
        )
        company_dim = stage(
            dimensions.build_company_dimension(
                dimensions.company_members(records), sectors
            )
        )
        return company_dim, find_clusters(clean_companies(company_dim), threshold)

    numbering_tasks = (
        partial(assign_ids, records)
        for assign_ids in (facts.number_offers, facts.number_reviews)
    )
    (companies, clusters), offers, reviews = run_concurrently(
        metadata.sparkSession, build_companies_and_clusters, *numbering_tasks
    )
    offers = facts.with_offer_company(offers, records, companies).selectExpr(
        "'f_offres' AS fact",
        "id_offre AS fact_id",
        "object_id",
        "true AS published",
        "id_entreprise",
    )
    reviews = facts.with_review_company(
        reviews.withColumn("published", has_content()), records, companies
    ).selectExpr(
        "'f_avis' AS fact",
        "id_avis AS fact_id",
        "object_id",
        "position",
        "published",
        "id_entreprise",
    )
    return remap_companies(union_all([offers, reviews]), clusters)


def _find_landings_without_facts(
    ledger: DataFrame, pages: DataFrame, lineage: DataFrame
) -> DataFrame:
    target_path = F.max(when(col("colonne") == "fichier_cible", col("valeur"))).alias(
        "fichier_cible"
    )
    reason = (
        when(isnull("fichier_cible"), "interrupted")
        .when(isnull(page_kind_from_path("fichier_cible")), "unknown_kind")
        .when(isnull("type_fichier"), "file_absent")
        .when(col("type_fichier") == COMPANY_PAGE, "company_page")
        .otherwise("nothing_extracted")
    )
    return (
        ledger.groupBy(col("object_id").alias("landing_id"))
        .agg(target_path)
        .join(lineage.select("landing_id").distinct(), "landing_id", "left_anti")
        .join(pages.select("landing_id", "type_fichier"), "landing_id", "left")
        .select("landing_id", "fichier_cible", reason.alias("reason"))
    )


def _validate_one_landing_per_fact(lineage: DataFrame) -> None:
    landing_counts = lineage.groupBy("fact", "fact_id").agg(
        count("landing_id").alias("n")
    )
    if violation := landing_counts.where("n != 1").first():
        raise IntegrityError(
            f"row {violation.fact_id} of {violation.fact} has {violation.n} landings in the ledger"
        )
