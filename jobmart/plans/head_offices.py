"""Company, offer, review and rating metrics by head office location, after deduplicating companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, zeroifnull

from jobmart.functions.text import UNKNOWN, trim
from jobmart.operators.cleaning import COMPANY_COLUMNS
from jobmart.operators.distinct_counts import (
    count_distinct_by_sets,
    expand_grouping_sets,
)
from jobmart.operators.frames import create_small_df, union_all
from jobmart.operators.ratings import compute_rating_measures, count_reviews_by_score
from jobmart.operators.resolution import find_clusters
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.plans.model import StarSchema
from jobmart.plans.star_build import company_headquarters
from jobmart.sources.workspace import stage
from jobmart.sources.zones import resolve_output_zone

_LOCATION_COLUMNS = ["pays", "siege_social"]
_GROUPING_SETS = {"ville": _LOCATION_COLUMNS, "pays": ["pays"], "total": []}
_COUNT_COLUMNS = ("nb_entreprises", "nb_offres", "nb_avis")


def head_office_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Aggregate company, offer and review counts and the average rating by head office city, country and overall.

    Similar companies are merged first. If no company page matches a survivor's name, it inherits the head office of
    the lowest-id cluster member that has one. Writes the survivors and their head offices to ``company_head_offices``.
    """
    star = StarSchema(spark, folder)
    clusters = find_clusters(star.companies, threshold).select(
        "id_entreprise", "kept_id"
    )
    members = star.companies.join(clusters, "id_entreprise", "left")
    members = members.withColumn("kept_id", coalesce("kept_id", "id_entreprise"))
    headquarters = stage(
        company_headquarters(spark, folder).withColumnRenamed("nom_entreprise", "name")
    )
    preferred_office = min_by(
        struct(*_LOCATION_COLUMNS),
        expr("struct(id_entreprise != kept_id, id_entreprise)"),
    ).alias("office")
    offices = (
        members.join(headquarters, trim("nom_entreprise") == col("name"))
        .groupBy("kept_id")
        .agg(preferred_office)
    )
    offices = stage(offices.select("kept_id", "office.*"))
    members = stage(
        members.join(offices, "kept_id", "left").fillna(UNKNOWN, _LOCATION_COLUMNS)
    )
    survivors = members.where("id_entreprise = kept_id").select(
        *COMPANY_COLUMNS, "siege_social", "pays"
    )
    companies = (
        resolve_output_zone(spark, output, "head_offices")
        .table("company_head_offices")
        .replace(survivors)
    )

    group_columns = ["niveau", *_LOCATION_COLUMNS]
    locations = members.select("id_entreprise", *_LOCATION_COLUMNS)
    review_counts = expand_grouping_sets(
        count_reviews_by_score(star.reviews).join(locations, "id_entreprise"),
        _GROUPING_SETS,
        "niveau",
        ["id_note", "nb_avis"],
    )
    metric_dfs = [
        create_small_df(spark, [("total",)], "niveau string"),
        expand_grouping_sets(companies, _GROUPING_SETS, "niveau", []).withColumn(
            "nb_entreprises", lit(1)
        ),
        count_distinct_by_sets(
            star.offers.join(locations, "id_entreprise"),
            "id_offre",
            _GROUPING_SETS,
            "niveau",
            "nb_offres",
        ),
        compute_rating_measures(review_counts, star.notes, group_columns),
    ]
    count_exprs = (zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    return (
        union_all(metric_dfs)
        .groupBy(group_columns)
        .agg(*count_exprs, F.max("note_distincte").alias("avg_note"))
    )
