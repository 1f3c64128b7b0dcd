"""Reports on job offers.

``nb_offres`` always counts distinct offers: duplicate rows do not affect it, and an offer with differing versions
is counted in every group that one of its versions belongs to.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    dayofmonth,
    lit,
    quarter,
    struct,
    when,
)

from jobmart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    month_name,
    parse_offer_date,
)
from jobmart.functions.numbers import format_percent
from jobmart.functions.text import fold, is_blank
from jobmart.operators.cleaning import clean_offers
from jobmart.operators.distinct_counts import (
    count_distinct_by_sets,
    expand_grouping_sets,
)
from jobmart.operators.frames import explode_variants, create_small_df, union_all
from jobmart.operators.numbering import number_rows, rank_few, rank_many
from jobmart.operators.periods import build_calendar, with_year_on_year_growth
from jobmart.operators.selections import not_in_keeping_nulls
from jobmart.plans.model import StarSchema
from jobmart.sources.workspace import stage

# Job level excluded from the funnel chart and its slicer.
IRRELEVANT_LEVEL = "Non pertinent"
# Placeholder company names used by employers that post anonymously.
PLACEHOLDER_NAMES = ("CONFIDENTIEL",)


def count_offers(offers: DataFrame, *group_cols: Column | str) -> DataFrame:
    return offers.groupBy(*group_cols).agg(
        count_distinct("id_offre").alias("nb_offres")
    )


def get_top_label(counts: DataFrame, label_col: str, among: Column) -> str | None:
    """Return the label with the most offers in the ``counts`` rows matching ``among``; ties go to the smallest."""
    return counts.agg(
        F.min(when(among, struct(-col("nb_offres"), label_col)))[label_col]
    ).first()[0]


def ensure_total_row(counts: DataFrame, level_col: str) -> DataFrame:
    """Ensure the offer counts include a row whose ``level_col`` is 'total', even when there are no offers."""
    zero_total = create_small_df(
        counts.sparkSession, [("total", 0)], f"{level_col} string, nb_offres bigint"
    )
    group_cols = counts.drop("nb_offres").columns
    return (
        union_all([counts, zero_total])
        .groupBy(group_cols)
        .agg(F.sum("nb_offres").alias("nb_offres"))
    )


def offers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Count offers per cleaned city for the map visual."""
    return count_offers(StarSchema(spark, folder).offers_with("ville"), "ville")


def offers_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Count offers per sector of the hiring company, with each sector's share and rank."""
    ranked = rank_few(
        count_offers(StarSchema(spark, folder).offers_with("secteur"), "secteur"),
        "nb_offres",
    )
    return ranked.selectExpr(
        "secteur", "nb_offres", "nb_offres / total AS share", "rank"
    )


def offers_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Count offers per job level for the funnel chart, excluding the irrelevant level but keeping null levels."""
    offers = (
        StarSchema(spark, folder)
        .offers_with("type_poste")
        .where(not_in_keeping_nulls("type_poste", [IRRELEVANT_LEVEL]))
    )
    ranked = rank_few(count_offers(offers, "type_poste"), "nb_offres")
    return ranked.selectExpr(
        "type_poste", "nb_offres", "nb_offres / largest AS share_of_first", "rank"
    )


def offers_by_company(
    spark: SparkSession, folder: str, excluded: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Rank company names by offer count, omitting those in ``excluded``."""
    star = StarSchema(spark, folder)
    offers = star.offers.join(star.zone.read("d_entreprise"), "id_entreprise", "left")
    counts = count_offers(
        offers.where(not_in_keeping_nulls("nom_entreprise", excluded)), "nom_entreprise"
    )
    return rank_many(counts, "nb_offres").select("nom_entreprise", "nb_offres", "rank")


def offer_details_drillthrough(
    spark: SparkSession, folder: str, company: str | None = None
) -> DataFrame:
    """List the offers for one company name, sorted by title ignoring case and accents.

    ``company`` defaults to the name with the most offers.
    """
    star = StarSchema(spark, folder)
    company_names = star.zone.read("d_entreprise").select(
        "id_entreprise", "nom_entreprise"
    )
    if company is None:
        counts_by_name = count_offers(
            star.offers.join(company_names, "id_entreprise", "left"), "nom_entreprise"
        )
        company = get_top_label(
            counts_by_name, "nom_entreprise", among=~is_blank("nom_entreprise")
        )
    company_offers = star.offers.join(
        company_names.where(col("nom_entreprise") == company),
        "id_entreprise",
        "left_semi",
    )
    details = star.offers_with(
        "type_poste", "ville", offers=star.cleaned(company_offers, clean_offers)
    )
    company_name = lit(company).cast("string").alias("nom_entreprise")
    distinct_details = details.select(
        "libelle_emploi", company_name, "type_poste", "ville", "date_posted"
    ).distinct()
    sort_cols = ["_title", "libelle_emploi", "date_posted", "ville", "type_poste"]
    numbered = number_rows(
        distinct_details.withColumn("_title", fold("libelle_emploi")),
        sort_cols,
        "position",
    )
    return numbered.select("position", *distinct_details.columns)


def calendar_dimension(
    spark: SparkSession,
    folder: str,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Build the French calendar dimension from ``start`` up to ``end``, with zero-filled daily offer counts."""
    daily_counts = count_offers(
        StarSchema(spark, folder).offers,
        parse_offer_date("date_posted").alias("date_jour"),
    )
    return (
        build_calendar(spark, start, end)
        .join(daily_counts, "date_jour", "left")
        .fillna(0, ["nb_offres"])
    )


def offers_by_period_mean_line(spark: SparkSession, folder: str) -> DataFrame:
    """Count offers by year and by month name, with the mean count of each grain as a reference line."""
    year, month = F.year("jour"), F.month("jour")
    grains = explode_variants(
        {"grain": lit("annee"), "period": year}, {"grain": lit("mois"), "period": month}
    )
    counts = count_offers(
        StarSchema(spark, folder).offers_with("jour").select("id_offre", grains),
        "grain",
        "period",
    )
    period = col("period")
    label = when(col("grain") == "mois", month_name(period)).otherwise(
        period.cast("string")
    )
    mean_line = avg("nb_offres").over(Window.partitionBy("grain"))
    return counts.select(
        "grain",
        "period",
        label.alias("label"),
        "nb_offres",
        mean_line.alias("mean_line"),
    )


def offers_calendar_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up offer counts over the year, quarter, month and day hierarchy, including a grand total."""
    date_parts = {
        "annee": F.year,
        "trimestre": quarter,
        "mois": F.month,
        "jour": dayofmonth,
    }
    grouping_sets = {
        name: list(date_parts)[:depth]
        for depth, name in enumerate(["total", *date_parts])
    }
    offers = (
        StarSchema(spark, folder)
        .offers_with("jour")
        .withColumns({name: extract("jour") for name, extract in date_parts.items()})
    )
    counts = count_distinct_by_sets(
        offers, "id_offre", grouping_sets, "niveau", "nb_offres"
    )
    return ensure_total_row(
        counts.where("niveau = 'total' OR annee IS NOT NULL"), "niveau"
    )


def offers_growth_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the year-on-year growth of annual offer counts."""
    yearly_growth = with_year_on_year_growth(
        count_offers(
            StarSchema(spark, folder).offers_with("jour"), F.year("jour").alias("annee")
        )
    )
    previous_count = col("nb_offres_prec")
    return yearly_growth.withColumn(
        "croissance_texte",
        format_percent(col("nb_offres") - previous_count, previous_count),
    )


def offers_growth_monthly_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sector's monthly offer count with the same month of the previous year."""
    offers = StarSchema(spark, folder).offers_with("jour", "secteur")
    monthly_counts = count_offers(
        offers, "secteur", F.year("jour").alias("annee"), F.month("jour").alias("mois")
    )
    monthly_growth = with_year_on_year_growth(
        monthly_counts, alongside=["secteur", "mois"]
    )
    return monthly_growth.select(
        "secteur", "annee", "mois", "nb_offres", "nb_offres_prec", "croissance"
    )


def offers_slicer_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count offers and employers for every combination of sector, job level, city and year filters.

    ``selection`` identifies the grouping set: the initial of each filtered attribute, and a hyphen for each other one.
    """
    attributes = ["secteur", "type_poste", "ville", "annee"]
    subsets = product(*((attribute, None) for attribute in attributes))
    grouping_sets = {
        "".join((name or "-")[0] for name in subset): list(filter(None, subset))
        for subset in subsets
    }
    offers = (
        StarSchema(spark, folder)
        .offers_with("jour", *attributes)
        .withColumn("annee", F.year("jour"))
    )
    offers = stage(offers.select("id_offre", "id_entreprise", *attributes))
    offer_counts = count_distinct_by_sets(
        offers, "id_offre", grouping_sets, "selection", "nb_offres"
    )

    # Each company has one sector, so distinct employer counts are computed per sector only and summed across sectors.
    sector_sets = {
        name: columns for name, columns in grouping_sets.items() if "secteur" in columns
    }
    grouped_employers = expand_grouping_sets(
        offers, sector_sets, "selection", ["id_entreprise"]
    ).groupBy("selection", *attributes)
    sector_rollup_expr = "stack(2, selection, secteur, overlay(selection, '-', 1), NULL) AS (selection, secteur)"
    employer_counts = grouped_employers.agg(
        count_distinct("id_entreprise").alias("nb_entreprises")
    )
    employer_counts = employer_counts.selectExpr(
        sector_rollup_expr, *attributes[1:], "nb_entreprises"
    )

    totals = (
        F.sum(measure).alias(measure) for measure in ("nb_offres", "nb_entreprises")
    )
    return (
        union_all([offer_counts, employer_counts])
        .groupBy("selection", *attributes)
        .agg(*totals)
    )
