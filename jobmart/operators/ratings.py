"""Compute ratings from review scores.

The data lake defines a rating as the mean of the *distinct* scores: each score counts once, regardless of how many
reviews give it. The review-weighted mean is also provided for reports that show both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, coalesce, col, count, expr

from jobmart.functions.numbers import rating_stars, round_rating, score_stars
from jobmart.sources.workspace import checkpoint, stage


def with_score_stars(scores: DataFrame) -> DataFrame:
    """Add the score rounded half to even (``arrondi_note``) and its star label (``etoile``)."""
    return scores.withColumn("arrondi_note", bround("note")).withColumn(
        "etoile", score_stars(col("arrondi_note"))
    )


def count_reviews_by_score(reviews: DataFrame) -> DataFrame:
    """Count distinct reviews (``nb_avis``) per company and score. Pre-aggregating keeps downstream joins small."""
    deduplicated = reviews.select("id_avis", "id_entreprise", "id_note").distinct()
    return deduplicated.groupBy("id_entreprise", "id_note").agg(
        count("*").alias("nb_avis")
    )


def compute_rating_measures(
    review_counts: DataFrame, scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the output of ``count_reviews_by_score`` by ``group_cols``.

    Returns the review count (``nb_avis``), the rating (``note_distincte``) and the weighted mean (``note_ponderee``).
    """
    by_score = (
        review_counts.groupBy(*group_cols, "id_note")
        .agg(F.sum("nb_avis").alias("n"))
        .join(scores, "id_note", "left")
    )
    return by_score.groupBy(*group_cols).agg(
        F.sum("n").alias("nb_avis"),
        avg("note").alias("note_distincte"),
        expr("sum(n * note) / sum(n) FILTER (WHERE note IS NOT NULL) AS note_ponderee"),
    )


def with_company_ratings(
    companies: DataFrame, reviews: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add the company rating, sector rating, effective rating and its stars to cleaned companies.

    The effective rating is the company's own, falling back to its sector's.
    """
    company_scores = checkpoint(
        reviews.select("id_entreprise", "id_note").distinct()
    ).join(scores, "id_note")
    by_company = company_scores.groupBy("id_entreprise").agg(
        avg("note").alias("note_entreprise")
    )
    sector_scores = (
        company_scores.join(companies, "id_entreprise")
        .select("id_secteur", "id_note", "note")
        .distinct()
    )
    # Stage so that Spark knows the size and can broadcast it: shuffling companies by sector would be heavily skewed.
    by_sector = stage(
        sector_scores.groupBy("id_secteur").agg(avg("note").alias("note_secteur"))
    )
    return (
        companies.join(by_company, "id_entreprise", "left")
        .join(by_sector, "id_secteur", "left")
        .select(*companies.columns, "note_entreprise", "note_secteur")
        .withColumn("note", coalesce("note_entreprise", "note_secteur"))
        .withColumn("arrondi_note", round_rating(col("note")))
        .withColumn("etoiles", rating_stars(col("arrondi_note")))
    )
