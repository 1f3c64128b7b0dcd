"""Ad hoc queries over the model's measures, with arbitrary grouping and filters, as used by report visuals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    month,
    nullifzero,
    quarter,
    year,
    zeroifnull,
)

from jobmart.operators.frames import union_all
from jobmart.operators.ratings import compute_rating_measures, with_score_stars
from jobmart.operators.selections import apply_selection
from jobmart.plans.model import StarSchema
from jobmart.plans.offer_reports import count_offers

PERIODS = {"annee": year, "trimestre": quarter, "mois": month}
COMPANY_ATTRIBUTES = {"nom_entreprise", "categorie", "etoiles", "secteur"}
SHARED_ATTRIBUTES = COMPANY_ATTRIBUTES | PERIODS.keys()
OFFER_ATTRIBUTES = SHARED_ATTRIBUTES | {"ville", "pays", "type_poste"}
REVIEW_ATTRIBUTES = SHARED_ATTRIBUTES | {"etoile"}


def market_measures(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("secteur", "annee"),
    where: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Compute offer and review counts, rating and attractiveness, grouped by ``by`` and filtered by ``where``.

    Calendar and company attributes apply to both fact tables; location and job level apply only to offers, and a
    score's stars (``etoile``) only to reviews. A filter is ignored for a fact table it does not apply to. Grouping by
    an attribute that does not apply to a fact table leaves that table's measures null. None in a filter's values
    matches unknown values, and a filter with no values is ignored.
    """
    star, where = StarSchema(spark, folder), where or {}
    used_attributes = {*by, *where}
    if unknown_attributes := used_attributes - OFFER_ATTRIBUTES - REVIEW_ATTRIBUTES:
        raise ValueError(f"unknown attributes: {', '.join(sorted(unknown_attributes))}")

    def enrich_and_filter(
        fact_df: DataFrame, applicable_attributes: set[str]
    ) -> DataFrame:
        if used_attributes & PERIODS.keys():
            fact_df = fact_df.withColumns(
                {name: date_part("jour") for name, date_part in PERIODS.items()}
            )
        if used_attributes & COMPANY_ATTRIBUTES:
            fact_df = fact_df.join(
                (
                    star.rated_companies
                    if "etoiles" in used_attributes
                    else star.companies
                ),
                "id_entreprise",
                "left",
            )
        if "secteur" in used_attributes:
            fact_df = fact_df.join(star.sectors, "id_secteur", "left")
        return apply_selection(
            fact_df,
            {
                attribute: where[attribute]
                for attribute in applicable_attributes & where.keys()
            },
        )

    measure_dfs, measures = [], dict.fromkeys(
        ["nb_offres", "nb_avis"], lit(None).cast("bigint")
    )
    measures["avg_note"] = lit(None).cast("double")
    if OFFER_ATTRIBUTES.issuperset(by):
        measure_dfs.append(
            count_offers(
                enrich_and_filter(
                    star.offers_with("jour", *used_attributes - {"secteur"}),
                    OFFER_ATTRIBUTES,
                ),
                *by,
            )
        )
        measures["nb_offres"] = zeroifnull(F.max("nb_offres"))
    if REVIEW_ATTRIBUTES.issuperset(by):
        score_labels = with_score_stars(star.notes).select("id_note", "etoile")
        reviews = enrich_and_filter(
            star.dated_reviews().join(score_labels, "id_note", "left"),
            REVIEW_ATTRIBUTES,
        )
        measure_dfs.append(
            compute_rating_measures(
                reviews.withColumn("nb_avis", lit(1)), star.notes, by
            )
        )
        measures |= {
            "nb_avis": zeroifnull(F.max("nb_avis")),
            "avg_note": F.max("note_distincte"),
        }
    if not measure_dfs:
        raise ValueError(f"no fact can be grouped by all of {', '.join(by)}")
    combined = (
        union_all(measure_dfs)
        .groupBy(*by)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # Cast to double, since the product can overflow a 64-bit integer for a whole sector.
    return combined.withColumn(
        "attractivite", nullifzero(expr("double(nb_offres) * nb_avis"))
    )
