"""Cleaning of the star schema tables. All steps are row-level transformations, so none requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    when,
)

from jobmart.functions import places
from jobmart.functions.companies import (
    DEFAULT_SECTOR,
    DEFAULT_SECTOR_ID,
    parse_sector_id,
    size_category,
)
from jobmart.functions.dates import (
    parse_offer_date,
    detect_review_date_format,
    split_review_date,
    parse_review_date,
)
from jobmart.functions.literals import map_lookup
from jobmart.functions.text import (
    UNKNOWN,
    clean_offer_text,
    clean_review_text,
    fold,
    is_blank,
    trim,
)
from jobmart.operators.facts import OFFER_COLUMNS

COMPANY_COLUMNS = (
    "id_entreprise",
    "id_secteur",
    "nom_entreprise",
    "taille",
    "categorie",
)
REVIEW_TEXT_COLUMNS = ("contenu_avis", "inconvenient", "avantage")


def split_locations(rows: DataFrame) -> DataFrame:
    """Split ``ville`` into ``city_part`` and ``country_part``, and add the country ``detected`` in the latter."""
    city_part, country_part = places.split_location(col("_tidy"))
    return (
        rows.withColumn("_tidy", places.clean_location("ville"))
        .withColumns({"city_part": city_part, "country_part": country_part})
        .withColumn("_folded", fold("country_part", "NFKD"))
        .withColumn("detected", places.detect_country(col("_folded")))
        .drop("_tidy", "_folded")
    )


def clean_places(rows: DataFrame) -> DataFrame:
    """Replace the location label in ``ville`` with its city and add its country as ``pays``. Neither is ever null."""
    city_name = col("_town")
    is_postal_code = city_name.rlike(r"^[0-9]{5}\z")
    is_valid = ~places.is_invalid_location("ville") & ~places.is_invalid_location(
        city_name
    )
    city = when(
        is_valid & is_postal_code, map_lookup(city_name, places.POSTAL_CODE_TO_CITY)
    ).when(is_valid, city_name)
    explicit_country = when(
        ~is_postal_code, coalesce("detected", nullif("country_part", lit("")))
    )
    country = coalesce(
        when(isnull("_city"), UNKNOWN), explicit_country, lit(places.HOME_COUNTRY)
    )
    return (
        split_locations(rows)
        .withColumn("_town", places.extract_city_name("city_part"))
        .withColumn("_city", city)
        .withColumns({"ville": coalesce("_city", lit(UNKNOWN)), "pays": country})
        .drop("city_part", "country_part", "detected", "_town", "_city")
    )


def has_company_attributes() -> Column:
    """Return whether a company row has any non-blank attribute other than its id."""
    return ~is_blank(concat_ws("", "id_secteur", "nom_entreprise", "taille"))


def clean_companies(
    companies: DataFrame, default_sector_id: int = DEFAULT_SECTOR_ID
) -> DataFrame:
    """Drop companies that have only an id, parse sector ids, fill in defaults and add a size category."""
    size = coalesce(nullif(trim("taille"), lit("")), lit(UNKNOWN))
    return (
        companies.where(has_company_attributes())
        .withColumns(
            {
                "id_secteur": parse_sector_id(col("id_secteur"), default_sector_id),
                "taille": size,
            }
        )
        .withColumn("categorie", size_category("taille"))
        .select(*COMPANY_COLUMNS)
    )


def with_default_sector(
    sectors: DataFrame, default_sector_id: int = DEFAULT_SECTOR_ID
) -> DataFrame:
    """Append the default dimension member for companies without a sector, unless its id already exists."""
    missing_df = sectors.agg(
        count_if(col("id_secteur") == default_sector_id).alias("found")
    ).where("found = 0")
    default_df = missing_df.select(
        lit(default_sector_id).cast("bigint"), lit(DEFAULT_SECTOR)
    )
    return sectors.select("id_secteur", "secteur").union(default_df)


def clean_offers(offers: DataFrame) -> DataFrame:
    """Clean the offer text columns and parse ``date_posted``. Duplicate deliveries and versions are preserved."""
    cleaned_texts = {
        column: clean_offer_text(column) for column in ("libelle_emploi", "contenu")
    }
    return offers.withColumns(
        cleaned_texts | {"date_posted": parse_offer_date("date_posted")}
    ).select(*OFFER_COLUMNS)


def has_content() -> Column:
    return ~is_blank("contenu_avis")


def read_review_dates(reviews: DataFrame) -> DataFrame:
    """Parse ``date_publication`` into ``date_texte`` (cleaned text), ``jour`` (date) and ``form`` (date format)."""
    lowercased = col("_lowered")
    date_format = col("_shape")
    format_label = (
        when(isnotnull("jour"), date_format)
        .when(isnull("date_texte"), "missing")
        .otherwise("unreadable")
    )
    return (
        reviews.withColumn("date_texte", clean_review_text("date_publication"))
        .withColumn("_lowered", lower("date_texte"))
        .withColumns(
            {
                "_shape": detect_review_date_format(lowercased),
                "_parts": split_review_date(lowercased),
            }
        )
        .withColumn("jour", parse_review_date(date_format, col("_parts")))
        .withColumn("form", format_label)
        .drop("_lowered", "_shape", "_parts")
    )


def clean_review_texts(
    reviews: DataFrame, columns: Sequence[str] = REVIEW_TEXT_COLUMNS
) -> DataFrame:
    return reviews.withColumns(
        {column: clean_review_text(column) for column in columns}
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Drop reviews without content, clean text columns and parse dates. ``date_texte`` retains unparseable dates."""
    return read_review_dates(clean_review_texts(reviews.where(has_content()))).select(
        "id_avis",
        "id_note",
        col("jour").alias("date_publication"),
        when(isnull("jour"), col("date_texte")).alias("date_texte"),
        *REVIEW_TEXT_COLUMNS,
        "id_entreprise",
    )
