"""Build the offer and review fact tables from page records by resolving their labels to dimension keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lower, min_by, size

from jobmart.functions.numbers import parse_score
from jobmart.functions.text import first_two_words, or_empty
from jobmart.operators.frames import union_all
from jobmart.operators.numbering import number_rows
from jobmart.operators.records import RECORD_KEY, explode_reviews, record_order
from jobmart.sources.workspace import stage

OFFER_COLUMNS = (
    "id_offre",
    "id_entreprise",
    "id_ville",
    "id_type_poste",
    "libelle_emploi",
    "contenu",
    "date_posted",
)
REVIEW_COLUMNS = (
    "id_avis",
    "id_note",
    "date_publication",
    "contenu_avis",
    "inconvenient",
    "avantage",
    "id_entreprise",
)

_EMPLOYER_KEY = ["_name", "_size"]


def _with_employer_key(records: DataFrame) -> DataFrame:
    """Add the company join key (name and size). Record fields are never empty, so "" can represent a null size."""
    return records.withColumns(
        {"_name": coalesce("nom_entreprise", "entreprise"), "_size": or_empty("taille")}
    )


def _resolve_employer_ids(
    records: DataFrame, companies: DataFrame, loosely: Callable[[str], Column]
) -> DataFrame:
    """Resolve ``id_entreprise`` for each distinct employer, so that the wide fact rows are joined only once.

    Use the latest company with the same name and size. If there is none, fall back to the name and size of the
    earliest company whose name matches after normalization with ``loosely``.
    """
    exact_ids = companies.groupBy(
        col("nom_entreprise").alias("_name"), or_empty("taille").alias("_size")
    ).agg(
        F.min("id_entreprise").alias("_earliest"),
        F.max("id_entreprise").alias("_exact"),
    )
    fallback_ids = exact_ids.groupBy(loosely("_name").alias("_loose")).agg(
        min_by("_exact", "_earliest").alias("_near")
    )
    employers = (
        _with_employer_key(records)
        .select(_EMPLOYER_KEY)
        .distinct()
        .withColumn("_loose", loosely("_name"))
    )
    matched = employers.join(exact_ids, _EMPLOYER_KEY, "left").join(
        fallback_ids, "_loose"
    )
    return stage(
        matched.select(
            *_EMPLOYER_KEY, coalesce("_exact", "_near").alias("id_entreprise")
        )
    )


def with_offer_company(
    offers: DataFrame, records: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add ``id_entreprise`` to the output of ``number_offers``."""
    return offers.join(
        _resolve_employer_ids(records, companies, loosely=col), _EMPLOYER_KEY, "left"
    )


def with_review_company(
    reviews: DataFrame, records: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add ``id_entreprise`` to the output of ``number_reviews``.

    The fallback match is case-insensitive because review pages often capitalize company names differently.
    """
    return reviews.join(
        _resolve_employer_ids(records, companies, loosely=lower), _EMPLOYER_KEY, "left"
    )


def number_offers(records: DataFrame) -> DataFrame:
    """Assign a sequential ``id_offre`` to records with a title or description, leaving their labels unresolved."""
    offers = _with_employer_key(records).where(
        coalesce("libelle_emploi", "texte").isNotNull()
    )
    level = coalesce("niveau_hierarchique", first_two_words("libelle_emploi")).alias(
        "type_poste"
    )
    text_cols = ["libelle_emploi", col("texte").alias("contenu"), "date_posted"]
    return number_rows(
        offers.select(*RECORD_KEY, *_EMPLOYER_KEY, "ville", level, *text_cols),
        record_order(),
        "id_offre",
    )


def build_offer_fact(
    offers: DataFrame,
    records: DataFrame,
    companies: DataFrame,
    cities: DataFrame,
    levels: DataFrame,
) -> DataFrame:
    """Replace the labels from ``number_offers`` with dimension keys. Unmatched labels get a null key."""
    joined = offers.join(levels, "type_poste", "left").join(cities, "ville", "left")
    return with_offer_company(joined, records, companies).select(*OFFER_COLUMNS)


def number_reviews(records: DataFrame) -> DataFrame:
    """Assign a sequential ``id_avis`` to all individual reviews, then to one row per page with page-level data.
    If a page's JSON yields no reviews, the raw JSON is kept as its content to avoid data loss.
    """
    records = _with_employer_key(records)
    review_rows = explode_reviews(records, keep=_EMPLOYER_KEY).select(
        *RECORD_KEY,
        *_EMPLOYER_KEY,
        "position",
        parse_score("note_avis").alias("note"),
        col("date_avis").alias("date_publication"),
        col("texte_avis").alias("contenu_avis"),
        "inconvenient",
        "avantage",
    )
    has_page_row = (size("reviews") > 0) | coalesce(
        "avis", "note_moy_entreprise", "date_posted"
    ).isNotNull()
    page_rows = records.where(has_page_row).select(
        *RECORD_KEY,
        *_EMPLOYER_KEY,
        parse_score(coalesce("note_moy_entreprise", "note")).alias("note"),
        col("date_posted").alias("date_publication"),
        col("avis").alias("contenu_avis"),
    )
    combined = union_all(
        [
            review_rows,
            page_rows.dropna(
                "all", subset=["note", "date_publication", "contenu_avis"]
            ),
        ]
    )
    return number_rows(
        combined, [isnull("position"), *record_order(), "position"], "id_avis"
    )


def build_review_fact(
    reviews: DataFrame, records: DataFrame, companies: DataFrame, scores: DataFrame
) -> DataFrame:
    """Replace the scores and company names from ``number_reviews`` with dimension keys."""
    return with_review_company(
        reviews.join(scores, "note", "left"), records, companies
    ).select(*REVIEW_COLUMNS)
