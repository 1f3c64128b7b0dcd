"""Build the raw star schema from ``metadata_descriptives``, either in full or one table at a time for inspection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, substring_index

from jobmart.functions.page_layouts import COMPANY_PAGE
from jobmart.functions.text import clean_offer_text
from jobmart.operators import dimensions, facts
from jobmart.operators.cleaning import clean_places
from jobmart.operators.dimensions import (
    COMPANY_FIELDS,
    LABEL_COLUMNS,
    LABEL_FIELDS,
    NOTE_FIELDS,
    build_label_dimension,
)
from jobmart.operators.frames import run_concurrently, union_all
from jobmart.operators.numbering import number_rows
from jobmart.operators.records import (
    RECORD_FIELDS,
    explode_reviews,
    pivot_records,
    with_reviews,
)
from jobmart.schemas import STAR_KEYS, foreign_keys
from jobmart.sources.workspace import checkpoint, new_run_folder, stage
from jobmart.sources.zones import Zone, new_release


def _metadata(spark: SparkSession, folder: str) -> DataFrame:
    return Zone(spark, folder).read("metadata_descriptives")


def star_schema_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the five dimensions and two fact tables and write them as one release. Returns a summary row per table.

    Ids are deterministic: the same metadata produces the same ids regardless of row order.
    """
    tables = build_star(
        _metadata(spark, folder), output or new_run_folder(spark, "star")
    )
    return union_all(_describe_table(name, df) for name, df in tables.items())


def build_star(
    metadata: DataFrame, location: str, label: str = ""
) -> dict[str, DataFrame]:
    """Write the raw star schema as a release and return its tables."""
    spark = metadata.sparkSession
    records = stage(with_reviews(pivot_records(metadata)))
    builders = (
        dimensions.label_members,
        dimensions.note_dimension,
        dimensions.company_members,
    )
    labels, scores, companies, offers, reviews = run_concurrently(
        spark,
        *(
            partial(build, records)
            for build in (*builders, facts.number_offers, facts.number_reviews)
        ),
    )
    dim_tables = {name: build_label_dimension(labels, name) for name in LABEL_COLUMNS}
    dim_tables |= {
        "d_note": scores,
        "d_entreprise": dimensions.build_company_dimension(
            companies, dim_tables["d_secteur"]
        ),
    }

    with new_release(spark, location, label) as release:
        # Join the facts to the written dimensions, so Spark can use their actual sizes to choose broadcast joins.
        written = dict(
            zip(
                dim_tables,
                run_concurrently(
                    spark,
                    *(partial(release.add, *table) for table in dim_tables.items()),
                ),
            )
        )
        companies, cities, levels = (
            written["d_entreprise"],
            written["d_ville"],
            written["d_type_poste"],
        )
        written["f_offres"], written["f_avis"] = run_concurrently(
            spark,
            lambda: release.add(
                "f_offres",
                facts.build_offer_fact(offers, records, companies, cities, levels),
            ),
            lambda: release.add(
                "f_avis",
                facts.build_review_fact(reviews, records, companies, written["d_note"]),
            ),
        )
    return written


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    has_null_foreign_key = (
        " OR ".join(f"{key} IS NULL" for key in foreign_keys(name)) or "false"
    )
    return df.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS n_rows",
        f"max({STAR_KEYS[name]}) AS max_id",
        f"count_if({has_null_foreign_key}) AS n_unlinked",
    )


def eav_pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the entity-attribute-value rows into one wide record per page."""
    return pivot_records(_metadata(spark, folder))


def reviews_json_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the JSON reviews nested in the metadata into one row each. Malformed JSON produces no rows."""
    records = pivot_records(_metadata(spark, folder), ["avis"], keep_empty=False)
    return explode_reviews(with_reviews(records))


def label_dimensions_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the location, sector and job level dimensions, with consecutive keys in order of first appearance."""
    return dimensions.label_members(
        checkpoint(
            pivot_records(_metadata(spark, folder), LABEL_FIELDS, keep_empty=False)
        )
    )


def note_dimension_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the score dimension from page-level averages and individual reviews."""
    records = pivot_records(_metadata(spark, folder), NOTE_FIELDS, keep_empty=False)
    return dimensions.note_dimension(with_reviews(records))


def company_dimension_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company dimension: one row per distinct name, size and sector, with a sector foreign key."""
    records = checkpoint(pivot_records(_metadata(spark, folder), COMPANY_FIELDS))
    companies, sectors = run_concurrently(
        spark,
        partial(dimensions.company_members, records),
        partial(dimensions.label_members, records, ["d_secteur"]),
    )
    return dimensions.build_company_dimension(
        companies, build_label_dimension(sectors, "d_secteur")
    )


def offers_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the offer fact table, resolving company, location and level to their surrogate keys."""
    fields = [field for field in RECORD_FIELDS if field not in NOTE_FIELDS]
    records = stage(pivot_records(_metadata(spark, folder), fields))
    builders = (
        facts.number_offers,
        dimensions.company_members,
        dimensions.label_members,
    )
    offers, companies, labels = run_concurrently(
        spark, *(partial(build, records) for build in builders)
    )
    # Stage the dimensions so Spark knows their sizes and can broadcast them instead of shuffling the offer text.
    cities, levels = (
        stage(build_label_dimension(labels, name))
        for name in ("d_ville", "d_type_poste")
    )
    return facts.build_offer_fact(offers, records, companies, cities, levels)


def reviews_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the review fact table from individual reviews and page-level rows, resolving score and company keys."""
    fields = [*COMPANY_FIELDS, *NOTE_FIELDS, "entreprise", "date_posted"]
    records = stage(with_reviews(pivot_records(_metadata(spark, folder), fields)))
    builders = (
        facts.number_reviews,
        dimensions.company_members,
        dimensions.note_dimension,
    )
    reviews, companies, scores = run_concurrently(
        spark, *(partial(build, records) for build in builders)
    )
    return facts.build_review_fact(reviews, records, companies, stage(scores))


def company_headquarters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's headquarters city and country, from its latest company page with a non-null location."""
    pages = pivot_records(
        _metadata(spark, folder),
        ["nom_entreprise", "ville"],
        COMPANY_PAGE,
        keep_empty=False,
    )
    latest_city = expr(
        "max_by(ville, object_id) FILTER (WHERE ville IS NOT NULL) AS ville"
    )
    named_pages = pages.where(isnotnull("nom_entreprise"))
    locations = named_pages.groupBy("nom_entreprise").agg(
        latest_city, count("*").alias("n_pages")
    )
    return clean_places(locations).selectExpr(
        "nom_entreprise", "ville AS siege_social", "pays", "n_pages"
    )


def job_type_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Derive job types from the first two words of each offer title, as a fallback for sources without job levels."""
    job_type = substring_index(clean_offer_text("libelle_emploi"), " ", 2).alias(
        "type_poste"
    )
    job_types = (
        Zone(spark, folder).read("f_offres").select("id_offre", job_type).distinct()
    )
    counts = job_types.groupBy("type_poste").agg(
        count("type_poste").alias("nb_offres"), F.min("id_offre").alias("first")
    )
    numbered = number_rows(
        counts.where("nb_offres > 0"), ["first", "type_poste"], "id_type_poste"
    )
    return numbered.select("id_type_poste", "type_poste", "nb_offres")
