"""Cleaning jobs, one per raw star schema table. Each replaces its table in ``output`` and retains the previous version."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    forall,
    isnotnull,
    size,
    when,
)

from jobmart.functions.companies import infer_size_category, extract_headcounts
from jobmart.operators import cleaning
from jobmart.operators.date_guessing import infer_review_dates
from jobmart.operators.facts import REVIEW_COLUMNS
from jobmart.operators.frames import run_concurrently, repartition_small_scan
from jobmart.operators.words import remove_opinion_stop_words
from jobmart.sources.zones import Zone, resolve_output_zone


class _FilterMetrics:
    """Counts the rows that a filter keeps and drops, observed during the write to avoid an extra pass."""

    def __init__(self, df: DataFrame, kept: Column):
        self._observation = Observation()
        self.rows = df.observe(
            self._observation, count("*").alias("read"), count_if(kept).alias("kept")
        )

    def __call__(self) -> dict[str, int]:
        read_count = self._observation.get["read"]
        kept_count = self._observation.get["kept"]
        return {
            "rows_read": read_count,
            "rows_dropped": read_count - kept_count,
            "rows_written": kept_count,
        }


def city_country_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each location label into city and country, identifying the country by keyword."""
    return cleaning.split_locations(
        Zone(spark, folder).read("d_ville").select("id_ville", "ville")
    ).drop("ville")


def city_dimension_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Normalise location labels into a city and a country. Labels that are not locations become 'Inconnu'."""
    cities = cleaning.clean_places(Zone(spark, folder).read("d_ville"))
    return resolve_output_zone(spark, output, "cities").table("d_ville").replace(cities)


def sector_default_member(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sector dimension with a default member for companies without a sector.

    If the dimension is missing, only the default member is returned.
    """
    return cleaning.with_default_sector(
        Zone(spark, folder).table("d_secteur").read_or_empty()
    )


def company_dimension_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Drop empty companies, repair sector ids, fill defaults and assign size categories.

    Also writes the sector dimension with the default member that the cleaned companies reference.
    """
    target = resolve_output_zone(spark, output, "companies")
    metrics = _FilterMetrics(
        Zone(spark, folder).read("d_entreprise"), cleaning.has_company_attributes()
    )
    companies, _ = run_concurrently(
        spark,
        lambda: target.table("d_entreprise").replace(
            cleaning.clean_companies(metrics.rows), counts=metrics
        ),
        lambda: target.table("d_secteur").replace(sector_default_member(spark, folder)),
    )
    return companies


def company_size_band_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each company a size band from the largest headcount in its size label, regardless of wording."""
    headcounts = col("numbers")
    companies = (
        Zone(spark, folder)
        .read("d_entreprise")
        .withColumn("numbers", extract_headcounts("taille"))
    )
    return companies.select(
        "id_entreprise",
        size(headcounts).alias("n_numbers"),
        when(forall(headcounts, isnotnull), array_max(headcounts)).alias("max_number"),
        infer_size_category("taille", headcounts).alias("categorie"),
    )


def offers_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the titles, descriptions and dates of the offer fact table."""
    offers = cleaning.clean_offers(
        repartition_small_scan(Zone(spark, folder).read("f_offres"))
    )
    return (
        resolve_output_zone(spark, output, "offers").table("f_offres").replace(offers)
    )


def reviews_drop_blank(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remove reviews without content, and report how many rows were read, dropped and written."""
    metrics = _FilterMetrics(
        Zone(spark, folder).read("f_avis").select(*REVIEW_COLUMNS),
        cleaning.has_content(),
    )
    reviews = metrics.rows.where(cleaning.has_content())
    return (
        resolve_output_zone(spark, output, "reviews")
        .table("f_avis")
        .replace(reviews, counts=metrics)
    )


def reviews_clean(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the texts and dates of the reviews that have content."""
    reviews = cleaning.clean_reviews(
        repartition_small_scan(Zone(spark, folder).read("f_avis"))
    )
    return (
        resolve_output_zone(spark, output, "reviews").table("f_avis").replace(reviews)
    )


def reviews_wordcloud_text(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned reviews with pros and cons reduced to word cloud tokens, and return those texts."""
    source = Zone(spark, folder)
    reviews = remove_opinion_stop_words(
        cleaning.clean_reviews(repartition_small_scan(source.read("f_avis"))),
        source.read("stop_words"),
    )
    stored = (
        resolve_output_zone(spark, output, "reviews").table("f_avis").replace(reviews)
    )
    return stored.select("id_avis", "avantage", "inconvenient")


def review_dates_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each review's date from ISO, numeric, English or French format, and report which format matched."""
    dates = (
        Zone(spark, folder)
        .read("f_avis")
        .select("id_avis", "date_publication")
        .distinct()
    )
    return cleaning.read_review_dates(dates).select("id_avis", "jour", "form")


def review_dates_free_text(
    spark: SparkSession, folder: str, table: str = "f_avis"
) -> DataFrame:
    """Infer a best-effort date for each review from free text, with the method used and its precision."""
    dates = (
        Zone(spark, folder)
        .read(table)
        .select("id_avis", "date_publication", "date_ingestion")
        .distinct()
    )
    return infer_review_dates(dates).select(
        "id_avis", "date_texte", "jour", "method", "precision"
    )


def free_review_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``review_dates_free_text`` on the free-form reviews in ``f_avis_libres``."""
    return review_dates_free_text(spark, folder, "f_avis_libres")
