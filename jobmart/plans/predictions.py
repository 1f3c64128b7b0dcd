"""Predict missing values in the star schema from its text columns.

A prediction is returned for every row, alongside the known label and the row's ``split``. The 'test' rows are labelled
but held out from training, so they can be used to evaluate the model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    get,
    lit,
    nullif,
    posexplode_outer,
    struct,
)

from jobmart.functions.companies import DEFAULT_SECTOR_ID
from jobmart.operators.cleaning import REVIEW_TEXT_COLUMNS, has_content
from jobmart.operators.increments import get_latest_versions
from jobmart.operators.text_models import (
    fit_predict_classifier,
    assign_split,
    fit_predict_regressor,
    words_of,
)
from jobmart.plans.model import StarSchema
from jobmart.sources.workspace import stage


def offer_level_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each offer's job level from the title and description of its latest version."""
    star = StarSchema(spark, folder)
    offers = get_latest_versions(
        star.offers, ["id_type_poste", "libelle_emploi", "contenu"]
    )
    examples = star.offers_with("type_poste", offers=offers).select(
        "id_offre",
        assign_split("id_offre", "type_poste").alias("split"),
        "type_poste",
        words_of("libelle_emploi", "contenu").alias("words"),
    )
    predictions, levels = fit_predict_classifier(examples, "type_poste")
    argmax_position = array_position("chances", array_max("chances")).cast("int")
    return predictions.withColumn("predicted", get(levels, argmax_position - 1)).drop(
        "chances"
    )


def review_note_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each review's score from its summary, pros and cons."""
    star = StarSchema(spark, folder)
    reviews = (
        star.reviews.where(has_content())
        .select("id_avis", "id_note", *REVIEW_TEXT_COLUMNS)
        .distinct()
    )
    examples = reviews.join(star.notes, "id_note", "left").select(
        "id_avis",
        assign_split("id_avis", "note").alias("split"),
        "note",
        words_of(*REVIEW_TEXT_COLUMNS).alias("words"),
    )
    return fit_predict_regressor(examples, "note")


def company_sector_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the sector of each company with offers from its offer descriptions.

    Offers are classified individually and their class probabilities summed per company (soft voting), which avoids
    collecting all of a company's text in one place.
    """
    star = StarSchema(spark, folder)
    known_sectors = star.sectors.select(
        "id_secteur", nullif("id_secteur", lit(DEFAULT_SECTOR_ID)).alias("known")
    )
    company_cols = ["id_entreprise", "split", "id_secteur"]
    labels = star.companies.join(known_sectors, "id_secteur", "left")
    labels = stage(
        labels.select(
            "id_entreprise", assign_split("id_entreprise", "known"), "known"
        ).toDF(*company_cols)
    )
    # Only ids go through the join on the company key, so the text is only ever shuffled by offer id.
    offer_labels = get_latest_versions(star.offers, ["id_entreprise"]).join(
        labels, "id_entreprise"
    )
    offers = get_latest_versions(star.offers, ["contenu"]).join(
        offer_labels, "id_offre"
    )
    predictions, sectors = fit_predict_classifier(
        offers.select(*company_cols, words_of("contenu").alias("words")), "id_secteur"
    )
    probabilities = predictions.select(
        *company_cols, posexplode_outer("chances").alias("index", "chance")
    )
    sector_scores = probabilities.groupBy(*company_cols, "index").agg(
        F.sum("chance").alias("votes")
    )
    return sector_scores.groupBy(company_cols).agg(
        get(sectors, F.max(struct("votes", "index"))["index"]).alias("predicted")
    )
