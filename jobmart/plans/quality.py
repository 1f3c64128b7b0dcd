"""Data quality checks for the lake: ingestion status, extraction coverage, orphan keys and missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
    year,
    zeroifnull,
)

from jobmart.functions.dates import parse_utc_timestamp, to_utc_date
from jobmart.functions.page_layouts import PAGE_PATTERNS
from jobmart.functions.paths import base_name, matches_glob
from jobmart.functions.text import NULL_SENTINEL, UNKNOWN_PLACEHOLDERS, is_blank
from jobmart.operators.frames import explode_variants, repartition_small_scan, union_all
from jobmart.operators.pages import extract_field_rows
from jobmart.schemas import DIMENSION_KEYS, FACT_KEYS, REFERENCED_TABLES, column_types
from jobmart.sources.landing_zone import ROUTES, LandingZone, select_ledger_values
from jobmart.sources.saved_pages import load_saved_pages
from jobmart.sources.zones import Zone


def landing_ledger_audit(
    spark: SparkSession, folder: str, lake: str | None = None
) -> DataFrame:
    """Reconcile source files with the ledger, marking each as gone, repeated, landed, interrupted, pending or ignored.

    Uses the landing zone ledger under ``lake`` if given, otherwise the ``metadata_technique`` table in ``folder``.
    """
    ledger = (
        LandingZone(spark, lake).ledger.read()
        if lake
        else Zone(spark, folder).read("metadata_technique")
    )
    sources = select_ledger_values(ledger, "fichier_source")
    landings = select_ledger_values(ledger, "fichier_cible").join(
        select_ledger_values(ledger, "date_ingestion"), "object_id", "left"
    )
    targets = landings.groupBy("fichier_cible").agg(
        count("*").alias("landings"),
        F.max(parse_utc_timestamp("date_ingestion")).alias("ingestion"),
    )
    file_records = union_all(
        [
            targets.select(
                base_name("fichier_cible").alias("file_name"), "landings", "ingestion"
            ),
            sources.select(
                base_name("fichier_source").alias("file_name"), lit(1).alias("begun")
            ),
            load_saved_pages(spark, folder).files.select(
                "file_name", lit(1).alias("present")
            ),
        ]
    )
    has_route = array_contains(
        array(*(matches_glob("file_name", pattern) for pattern in ROUTES)), True
    )
    status = (
        when(count("present") == 0, "gone")
        .when(F.max("landings") > 1, "repeated")
        .when(count("landings") > 0, "landed")
        .when(count("begun") > 0, "interrupted")
        .when(has_route, "pending")
        .otherwise("ignored")
    )
    return file_records.groupBy("file_name").agg(
        status.alias("status"),
        zeroifnull(F.sum("landings")).alias("n_landings"),
        F.max("ingestion").alias("last_ingestion"),
    )


def extraction_coverage(
    spark: SparkSession, folder: str, errors: bool = False
) -> DataFrame:
    """Compute each field's missing rate by page type and year. A spike indicates a page layout change.

    When ``errors`` is set, ``n_failed`` counts the missing values caused by a failed extraction rule, and
    ``first_failure`` holds the ``file_name`` and ``extract_error`` of the first such page by file name.
    """
    page_kinds = array(
        *(
            when(matches_glob("file_name", pattern), kind)
            for kind, pattern in PAGE_PATTERNS.items()
        )
    )
    pages = repartition_small_scan(Zone(spark, folder).read("web_files")).select(
        explode(array_compact(page_kinds)).alias("type_fichier"),
        year(to_utc_date("modified_at")).alias("annee"),
        "file_name",
        "html",
    )
    n_pages = count("*")
    n_missing = count_if(is_blank("valeur"))
    measures = [
        n_pages.alias("n_pages"),
        n_missing.alias("n_missing"),
        (n_missing / n_pages).alias("missing_share"),
    ]
    if errors:
        failure = when(isnotnull("extract_error"), struct("file_name", "extract_error"))
        measures += [
            count("extract_error").alias("n_failed"),
            F.min(failure).alias("first_failure"),
        ]
    return (
        extract_field_rows(pages, without=["avis"])
        .groupBy("type_fichier", "annee", "colonne")
        .agg(*measures)
    )


def star_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in both fact tables that match no dimension row, which reports would group as blank."""
    zone = Zone(spark, folder)

    def find_orphans(fact: str, dimension: str) -> DataFrame:
        key = DIMENSION_KEYS[dimension]
        orphans = (
            zone.read(fact)
            .where(isnotnull(key))
            .join(zone.read(dimension), key, "left_anti")
        )
        return orphans.select(lit(f"{fact}.{key}"), key, FACT_KEYS[fact]).toDF(
            "relationship", "missing_id", "id"
        )

    return (
        union_all(
            find_orphans(fact, dimension)
            for fact in FACT_KEYS
            for dimension in REFERENCED_TABLES[fact]
        )
        # Otherwise the aggregation would reuse the join key partitioning, and Spark could not split skewed partitions.
        .repartition("id")
        .groupBy("relationship", "missing_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("id").alias("n_facts"),
            F.min("id").alias("first_fact_id"),
        )
    )


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, blanks and missing-value placeholders in each text column of the raw star schema."""
    zone = Zone(spark, folder)
    # Matches blank values and single short tokens; possessive quantifiers make it fail fast on anything else.
    short_token_pattern = lit(
        rf"(?U)^\s*+(\S{{0,{max(map(len, UNKNOWN_PLACEHOLDERS))}}}+)\s*+\z"
    )

    def build_count_exprs(column: str) -> dict:
        token = get(column, 0)
        return {
            "n_rows": count("*"),
            "n_null": count_if(isnull(column)),
            "n_blank": count_if(token == ""),
            "n_null_word": count_if(token == NULL_SENTINEL),
            "n_unknown": count_if(lower(token).isin(*UNKNOWN_PLACEHOLDERS)),
        }

    def profile_table(table: str) -> DataFrame:
        columns = [
            column
            for column, data_type in column_types(table).items()
            if data_type == "string"
        ]
        tokens = zone.read(table).select(
            [
                regexp_extract_all(column, short_token_pattern).alias(column)
                for column in columns
            ]
        )
        variants = (
            {"table_name": lit(table), "column_name": lit(column)}
            | build_count_exprs(column)
            for column in columns
        )
        return tokens.select(explode_variants(*variants))

    profiles = union_all(
        map(profile_table, ("f_offres", "f_avis", "d_entreprise", "d_ville"))
    )
    return profiles.withColumn(
        "n_filled", expr("n_rows - n_null - n_blank - n_null_word - n_unknown")
    )
