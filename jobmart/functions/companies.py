"""Column expressions for company attributes: sector id, size category and normalized name for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from jobmart.functions.literals import map_lookup
from jobmart.functions.text import (
    UNKNOWN,
    UNKNOWN_PLACEHOLDERS,
    Text,
    extract_or_null,
    or_empty,
    normalize_whitespace,
    trim,
)

# Default member of the sector dimension, used for companies without a sector.
DEFAULT_SECTOR_ID = 42
DEFAULT_SECTOR = "sans secteur"

# Maps the headcount labels on company pages to size categories.
SIZE_CATEGORIES = {
    "De 1 à 50 employés": "TPE",
    "De 51 à 200 employés": "PME",
    "Entre 201 et 500 employés": "ETI",
    "De 501 à 1 000 employés": "Moyenne entreprise",
    "De 1 001 à 5 000 employés": "Grande entreprise",
    "De 5 001 à 10 000 employés": "Très grande entreprise",
    "Plus de 10 000 employés": "Multinationale",
    UNKNOWN: UNKNOWN,
}
OTHER_CATEGORY = "Autre"


def parse_sector_id(raw_id: Column, default: int = DEFAULT_SECTOR_ID) -> Column:
    """Parse a sector id that may be float-formatted ('7.0'). Return ``default`` if blank and null if invalid."""
    digits = extract_or_null(
        or_empty(raw_id.cast("string")), r"(?U)^\s*+([0-9]{0,18})(?:\.0)?\s*+\z"
    )
    return when(digits == "", default).otherwise(digits.cast("bigint"))


def size_category(size_label: Text) -> Column:
    return coalesce(
        map_lookup(normalize_whitespace(size_label), SIZE_CATEGORIES),
        lit(OTHER_CATEGORY),
    )


def extract_headcounts(size_label: Text) -> Column:
    """Extract the numbers in a size label, allowing French thousands separators. Bigint overflows become null."""
    matches = regexp_extract_all(
        or_empty(size_label), lit(r"[0-9]{1,3}(?:[ \xa0][0-9]{3})*+"), 0
    )
    return transform(
        matches, lambda number: translate(number, " \xa0", "").try_cast("bigint")
    )


def infer_size_category(size_label: Text, headcounts: Column) -> Column:
    """Infer a coarse category from a free-form size label's keywords and its ``extract_headcounts`` result."""
    normalized = lower(trim(or_empty(size_label)))
    has_thousands = exists(
        headcounts, lambda headcount: headcount.isNull() | (headcount >= 1000)
    )
    is_small_by_keyword = (size(headcounts) == 0) & normalized.rlike("petite|pm|tpe")
    return (
        when(normalized.isin("", UNKNOWN.lower()), UNKNOWN)
        .when(normalized.contains("plus de") | has_thousands, "Grande entreprise")
        .when(is_small_by_keyword | (array_max(headcounts) >= 1), "PME")
        .otherwise(OTHER_CATEGORY)
    )


def normalize_company_name(name: Text) -> Column:
    """Normalize a name to lowercase, space-separated alphanumeric words. Null becomes an empty string."""
    return F.trim(regexp_replace(lower(or_empty(name)), r"[^\p{L}\p{N}]+", " "))


def count_unknown(*attributes: Text) -> Column:
    """Count the attributes that are null, blank or an "unknown" placeholder."""
    return sum(
        lower(trim(or_empty(attribute))).isin("", *UNKNOWN_PLACEHOLDERS).cast("int")
        for attribute in attributes
    )
