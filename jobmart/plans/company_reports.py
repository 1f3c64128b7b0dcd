"""Reports on companies and their employee ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    grouping,
    lit,
    nullifzero,
    year,
    zeroifnull,
)

from jobmart.functions.text import UNKNOWN, trim
from jobmart.operators.frames import union_all
from jobmart.operators.numbering import number_rows, rank_few
from jobmart.operators.ratings import (
    compute_rating_measures,
    count_reviews_by_score,
    with_score_stars,
)
from jobmart.operators.resolution import find_clusters, remap_companies
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.plans.model import StarSchema
from jobmart.plans.offer_reports import count_offers
from jobmart.plans.star_build import company_headquarters
from jobmart.sources.workspace import stage
from jobmart.sources.zones import resolve_output_zone

_COMPANY_ID_AND_NAME = ("id_entreprise", "nom_entreprise")


def _with_attractiveness(
    companies: DataFrame, offers: DataFrame, review_counts: DataFrame
) -> DataFrame:
    """Add counts and ``attractivite``. Each fact table is aggregated per company before the joins to avoid fan-out."""
    with_counts = companies.join(
        count_offers(offers, "id_entreprise"), "id_entreprise", "left"
    )
    with_counts = with_counts.join(review_counts, "id_entreprise", "left").fillna(
        0, ["nb_offres", "nb_avis"]
    )
    return with_counts.withColumn(
        "attractivite", nullifzero(expr("nb_offres * nb_avis"))
    )


def headline_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's unfiltered headline metrics as a single row."""
    star = StarSchema(spark, folder)
    metrics = union_all(
        [
            count_offers(star.offers),
            star.reviews.agg(count_distinct("id_avis").alias("nb_avis")),
            star.zone.read("d_entreprise").agg(count("*").alias("nb_entreprises")),
            star.notes.agg(avg("note").alias("avg_note")),
        ]
    )
    return metrics.agg(*(F.max(metric).alias(metric) for metric in metrics.columns))


def companies_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count companies per size category, with shares and ranks, excluding those of unknown size."""
    companies = StarSchema(spark, folder).companies.where(col("categorie") != UNKNOWN)
    ranked = rank_few(
        companies.groupBy("categorie").agg(count("*").alias("nb_entreprises")),
        "nb_entreprises",
    )
    return ranked.selectExpr(
        "categorie", "nb_entreprises", "nb_entreprises / total AS share", "rank"
    )


def company_attractiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each company as its offer count times its review count, without deduplicating similar names."""
    star = StarSchema(spark, folder)
    review_counts = star.reviews.groupBy("id_entreprise").agg(
        count_distinct("id_avis").alias("nb_avis")
    )
    return _with_attractiveness(
        star.zone.read("d_entreprise").select(*_COMPANY_ID_AND_NAME),
        star.offers,
        review_counts,
    )


def resolved_company_scorecard(
    spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return offer counts, review counts and ratings per company, after deduplicating similar companies."""
    star = StarSchema(spark, folder)
    clusters = find_clusters(star.companies, threshold)
    members = star.companies.join(
        clusters.select("id_entreprise", "cluster_size", "removed"),
        "id_entreprise",
        "left",
    )
    deduplicated = members.where("removed IS NOT TRUE").withColumn(
        "n_members", coalesce("cluster_size", lit(1))
    )
    ratings = compute_rating_measures(
        remap_companies(count_reviews_by_score(star.reviews), clusters),
        star.notes,
        ["id_entreprise"],
    )
    return _with_attractiveness(
        deduplicated, remap_companies(star.offers, clusters), ratings
    ).select(
        *_COMPANY_ID_AND_NAME,
        "n_members",
        "nb_offres",
        "nb_avis",
        "note_distincte",
        "note_ponderee",
        "attractivite"
    )


def note_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Return every score with its rounded value, star label and position in label order."""
    return number_rows(
        with_score_stars(StarSchema(spark, folder).notes),
        ["arrondi_note", "id_note"],
        "position",
    )


def company_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's rating and stars from its own reviews, falling back to those of its sector."""
    rated_companies = StarSchema(spark, folder).rated_companies
    return rated_companies.select(
        "id_entreprise",
        "note_entreprise",
        "note_secteur",
        "note",
        "arrondi_note",
        "etoiles",
    )


def company_profiles(
    spark: SparkSession,
    folder: str,
    metadata: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each company with its sector, size, headquarters, rating and stars to the ``company_profiles`` table.

    Headquarters come from the company pages in the descriptive metadata, which may be in a separate folder.
    """
    star = StarSchema(spark, folder)
    headquarters = stage(
        company_headquarters(spark, metadata or folder).withColumnRenamed(
            "nom_entreprise", "name"
        )
    )
    return (
        resolve_output_zone(spark, output, "profiles")
        .table("company_profiles")
        .replace(
            star.rated_companies.join(star.sectors, "id_secteur", "left")
            .join(headquarters, trim("nom_entreprise") == col("name"), "left")
            .fillna(UNKNOWN, ["siege_social", "pays"])
            .select(
                *_COMPANY_ID_AND_NAME,
                "secteur",
                "taille",
                "categorie",
                "siege_social",
                "pays",
                "note",
                "etoiles"
            )
        )
    )


def sector_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sector's rating alongside the mean of all sector ratings."""
    star = StarSchema(spark, folder)
    ratings = compute_rating_measures(
        star.with_sector(count_reviews_by_score(star.reviews)), star.notes, ["secteur"]
    )
    sectors = star.sectors.select("secteur").distinct().join(ratings, "secteur", "left")
    return sectors.select(
        "secteur",
        zeroifnull("nb_avis").alias("nb_avis"),
        col("note_distincte").alias("avg_note"),
        col("note_ponderee").alias("avg_note_ponderee"),
        # An unpartitioned window is safe here: there is only one row per sector.
        avg("note_distincte").over(Window.partitionBy()).alias("avg_note_secteur"),
    )


def reviews_by_year_and_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Count reviews and reviewed companies by publication year and star label."""
    star = StarSchema(spark, folder)
    dated_reviews = star.dated_reviews().withColumn("annee", year("jour"))
    reviews = dated_reviews.join(with_score_stars(star.notes), "id_note", "left")
    # Grouping sets yield each group's per-company and per-score rows in one pass, avoiding distinct aggregations.
    by_company = ["annee", "etoile", "id_entreprise"]
    by_score = ["annee", "etoile", "id_note", "note"]
    subtotals = reviews.groupingSets(
        [by_company, by_score], *by_score, "id_entreprise"
    ).agg((count("*") * grouping("id_entreprise")).alias("reviews"))
    return subtotals.groupBy("annee", "etoile").agg(
        F.sum("reviews").alias("nb_avis"),
        count("id_entreprise").alias("nb_entreprises"),
        avg("note").alias("avg_note"),
    )
