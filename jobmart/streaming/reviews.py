"""Streaming review cleaning and company ratings. The deduplication state holds only review ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, isnotnull, struct, when

from jobmart.functions.numbers import rating_stars, round_rating
from jobmart.operators.cleaning import REVIEW_TEXT_COLUMNS, clean_reviews, has_content
from jobmart.sources.zones import Zone, resolve_output_zone
from jobmart.streaming.runner import Pace, append_stream, read_stream, upsert_stream


def stream_reviews_clean(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate and clean non-empty reviews, add their score and company name, and append them to ``reviews``."""
    zone = Zone(spark, folder)

    def clean_and_enrich(batch_df: DataFrame) -> DataFrame:
        companies_df = zone.read("d_entreprise").select(
            "id_entreprise", "nom_entreprise"
        )
        scored_df = clean_reviews(batch_df).join(zone.read("d_note"), "id_note", "left")
        # A join runs in its left side's session, and a stateful stream's session cannot split a skewed company key.
        enriched_df = companies_df.join(scored_df, "id_entreprise", "right")
        return enriched_df.select(
            "id_avis",
            "id_entreprise",
            "nom_entreprise",
            "note",
            "date_publication",
            *REVIEW_TEXT_COLUMNS
        )

    reviews_df = (
        read_stream(spark, folder, "f_avis", pace)
        .where(has_content())
        .dropDuplicates(["id_avis"])
    )
    return append_stream(
        reviews_df,
        resolve_output_zone(spark, output, "reviews").table("reviews"),
        pace,
        clean_and_enrich,
    )


def stream_company_ratings(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each company's review count, rating and stars in the ``company_ratings`` table."""
    reviews_df = read_stream(spark, folder, "f_avis", pace).where(
        isnotnull("id_entreprise")
    )
    deduplicated_df = reviews_df.select(
        "id_avis", "id_entreprise", "id_note"
    ).dropDuplicates(["id_avis"])
    totals_df = (
        deduplicated_df.join(Zone(spark, folder).read("d_note"), "id_note", "left")
        .groupBy("id_entreprise")
        .agg(
            count("*").alias("nb_avis"),
            # The set is bounded by the size of the score dimension, regardless of the company's review count.
            collect_set(when(isnotnull("note"), struct("id_note", "note"))).alias(
                "scores"
            ),
            # Sum as decimal: unlike a sum of doubles, the result does not depend on arrival order.
            expr("double(sum(note :: decimal(28, 16))) / count(note) AS note_ponderee"),
        )
    )
    rating = expr(
        "try_divide(aggregate(sort_array(scores).note, 0d, (total, note) -> total + note), size(scores))"
    )
    ratings_df = totals_df.select(
        "id_entreprise", "nb_avis", rating.alias("note_entreprise"), "note_ponderee"
    )
    ratings_df = ratings_df.withColumn(
        "etoiles", rating_stars(round_rating(col("note_entreprise")))
    )
    return upsert_stream(
        ratings_df,
        resolve_output_zone(spark, output, "ratings").table("company_ratings"),
        ["id_entreprise"],
        pace,
    )
