"""Extract the fields of each saved page type into flat tables. Malformed pages yield nulls instead of raising.

The input folder contains either the page files or the ``web_files`` table. When ``errors`` is set, a trailing
``extract_error`` column reports which fields failed and why, distinguishing failures from fields absent from the page.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    exists,
    isnotnull,
    isnull,
    json_object_keys,
    size,
)

from jobmart.functions.page_layouts import (
    COMPANY_PAGE,
    JOB_PAGE,
    PAGE_PATTERNS,
    PAGE_RULES,
    REVIEW_PAGE,
)
from jobmart.functions.paths import matches_glob
from jobmart.operators.frames import repartition_small_scan
from jobmart.operators.pages import extract_field_columns, extract_review_rows
from jobmart.sources.saved_pages import decode_html_content, load_saved_pages


def _read_pages(spark: SparkSession, folder: str, page_kind: str) -> DataFrame:
    pages = load_saved_pages(spark, folder).read(
        matches_glob("file_name", PAGE_PATTERNS[page_kind])
    )
    return decode_html_content(repartition_small_scan(pages.drop("modified_at")))


def _select_output_columns(df: DataFrame, errors: bool) -> DataFrame:
    fields = df.drop("extract_error")
    return df.select(*fields.columns, "extract_error") if errors else fields


def job_page_fields(
    spark: SparkSession, folder: str, errors: bool = False
) -> DataFrame:
    """Extract the title, employer, location, description, job level and posting date from each job page."""
    return _select_output_columns(
        extract_field_columns(
            _read_pages(spark, folder, JOB_PAGE), JOB_PAGE, PAGE_RULES[JOB_PAGE]
        ),
        errors,
    )


def company_page_fields(
    spark: SparkSession, folder: str, errors: bool = False
) -> DataFrame:
    """Extract the name, headquarters, size and sector from each company page, flagging pages that lack any of them."""
    fields = PAGE_RULES[COMPANY_PAGE]
    companies = extract_field_columns(
        _read_pages(spark, folder, COMPANY_PAGE), COMPANY_PAGE, fields
    )
    return _select_output_columns(
        companies.withColumn("incomplete", exists(array(*fields), isnull)), errors
    )


def review_page_fields(
    spark: SparkSession, folder: str, errors: bool = False
) -> DataFrame:
    """Extract the company name and mean score from each review page, regardless of its layout."""
    fields = ["nom_entreprise", "note_moy_entreprise"]
    return _select_output_columns(
        extract_field_columns(
            _read_pages(spark, folder, REVIEW_PAGE), REVIEW_PAGE, fields
        ),
        errors,
    )


def review_page_items(
    spark: SparkSession, folder: str, errors: bool = False
) -> DataFrame:
    """Extract one row per review, in page order. A page's errors are reported in a row with a null position."""
    reviews = extract_review_rows(_read_pages(spark, folder, REVIEW_PAGE))
    return (
        reviews
        if errors
        else reviews.where(isnotnull("position")).drop("extract_error")
    )


def review_page_json(
    spark: SparkSession, folder: str, errors: bool = False
) -> DataFrame:
    """Serialise each review page's reviews as one ordered JSON object, along with the review count."""
    reviews_json = extract_field_columns(
        _read_pages(spark, folder, REVIEW_PAGE), REVIEW_PAGE, ["avis"]
    )
    review_count = size(json_object_keys("avis")).alias("n_avis")
    return _select_output_columns(
        reviews_json.select("file_name", review_count, "avis", "extract_error"), errors
    )
