"""Parse scraped locations ('Lyon 03, FR', 'Oslo (Norvège)') into a city and a country."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    when,
)

from jobmart.functions.text import Text, or_empty, normalize_whitespace, trim

HOME_COUNTRY = "France"

# (pattern, country) pairs matched against the case- and accent-folded country part. The first match wins.
COUNTRY_RULES = (
    ("etats-unis|etats unis|etatsunis", "États-Unis"),
    ("royaume-uni|angleterre|uk", "Royaume-Uni"),
    ("allemagne", "Allemagne"),
    ("suisse", "Suisse"),
    ("suede", "Suède"),
    ("italie", "Italie"),
    ("canada", "Canada"),
    ("maroc", "Maroc"),
    ("pologne", "Pologne"),
    ("russie", "Russie"),
    ("hong kong", "Hong Kong"),
    ("chine", "Chine"),
    ("luxembourg", "Luxembourg"),
    ("belgique", "Belgique"),
    ("espagne", "Espagne"),
    ("irlande", "Irlande"),
    (r"^(us|usa|u\.s\.?)\z", "États-Unis"),
    ("fr|auvergne|rhone|provence|aquitaine|hauts-de-seine", HOME_COUNTRY),
)

# Postal codes that some pages show instead of a city name.
POSTAL_CODE_TO_CITY = {"75009": "Paris", "69230": "Saint-Genis-Laval"}

_BRACKETED_COUNTRY = r"^(.*?)\(([^)]++)\)\z"


def clean_location(location: Text) -> Column:
    """Strip enclosing quotes, then trim and collapse whitespace. Null becomes an empty string."""
    return normalize_whitespace(
        regexp_replace(trim(or_empty(location)), r'(?s)^"(.*)"\z', "$1")
    )


def split_location(location: Column) -> tuple[Column, Column]:
    """Split a cleaned location into city and country parts on trailing parentheses, or else on the first comma."""
    has_parentheses = location.rlike(_BRACKETED_COUNTRY)
    comma_parts = split(location, ",", 2)
    city = when(
        has_parentheses, regexp_extract(location, _BRACKETED_COUNTRY, 1)
    ).otherwise(get(comma_parts, 0))
    country = when(
        has_parentheses, regexp_extract(location, _BRACKETED_COUNTRY, 2)
    ).otherwise(get(comma_parts, 1))
    return F.trim(city), F.trim(or_empty(country))


def detect_country(normalized_country: Column) -> Column:
    return coalesce(
        *(
            when(normalized_country.rlike(pattern), country)
            for pattern, country in COUNTRY_RULES
        )
    )


def extract_city_name(city_part: Text) -> Column:
    """Strip the region, district number and 'Area' suffix from a city part."""
    return regexp_replace(
        F.trim(substring_index(city_part, ",", 1)),
        r"(?i)(?: area)?(?: [0-9]{1,2})?\z",
        "",
    )


def is_invalid_location(text: Text) -> Column:
    """Check for blank text or a company size label, which shifts into the location field when a page lacks a block."""
    return lower(trim(or_empty(text))).rlike(r"^(?:\z|de |entre |plus de)|employ")
