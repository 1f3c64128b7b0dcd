"""Full report pages: the data for every visual on a page, given its slicer and cross-filter selections.

An empty selection applies no filter, and None in a selection matches null values.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    month,
    row_number,
    split,
    stack,
    try_element_at,
)

from jobmart.functions.companies import DEFAULT_SECTOR
from jobmart.functions.dates import month_name
from jobmart.functions.numbers import STAR, growth_rate
from jobmart.functions.text import UNKNOWN, fold
from jobmart.operators.distinct_counts import count_distinct_by_sets
from jobmart.operators.frames import explode_variants, create_small_df, union_all
from jobmart.operators.numbering import top_per_group
from jobmart.operators.selections import among, not_in_keeping_nulls, apply_selection
from jobmart.operators.words import (
    BATCH,
    WORD_CLOUD_SIZE,
    SPLIT,
    ReviewPartitioner,
    get_top_words,
    count_words,
    compute_review_task_count,
)
from jobmart.plans.model import StarSchema
from jobmart.plans.offer_reports import (
    IRRELEVANT_LEVEL,
    PLACEHOLDER_NAMES,
    get_top_label,
    count_offers,
    ensure_total_row,
)
from jobmart.sources.workspace import stage, stage_partitioned

# Job levels available in the archive page's slicer.
ARCHIVE_LEVELS = ("Confirmé", "Manager", "Premier emploi", "Stagiaire")


def _offer_label_columns() -> dict[str, Column]:
    """Return the label expression for each clickable visual on the offers page."""
    periods = {
        "annee": F.year("jour").cast("string"),
        "mois": month_name(month("jour")),
    }
    return {"ville": col("ville"), "type_poste": col("type_poste")} | periods


def slicer_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each slicer's values with their display position: alphabetical, ignoring case and accents."""
    star = StarSchema(spark, folder)
    slicer_dfs = {
        "secteur": star.sectors.select("secteur"),
        "type_poste": star.levels.where(
            not_in_keeping_nulls("type_poste", [IRRELEVANT_LEVEL])
        ).select("type_poste"),
        "type_poste_archive": star.levels.where(
            among("type_poste", ARCHIVE_LEVELS)
        ).select("type_poste"),
        "etoiles": star.rated_companies.select("etoiles"),
    }
    values = union_all(
        df.select(lit(slicer), "*").toDF("slicer", "value")
        for slicer, df in slicer_dfs.items()
    )
    position = row_number().over(
        Window.partitionBy("slicer").orderBy("_folded", "value")
    )
    return (
        values.distinct()
        .withColumn("_folded", fold("value"))
        .select("slicer", "value", position.alias("position"))
    )


def offers_page_report(
    spark: SparkSession,
    folder: str,
    sectors: Sequence[str] | None = None,
    levels: Sequence[str] = ("Premier emploi",),
    cities: Sequence[str] = (),
    years: Sequence[int] = (),
    months: Sequence[str] = (),
) -> DataFrame:
    """Build the offers page: the total offer count and counts by city, level, year and month.

    The page defaults to entry-level jobs in the sector with the most offers, which ``sectors=None`` selects.
    ``cities``, ``years`` and ``months`` (French month names) represent clicks on the map and bar charts.
    """
    star = StarSchema(spark, folder)
    if sectors is None:
        sector_counts = count_offers(star.offers_with("secteur"), "secteur")
        sectors = [
            get_top_label(
                sector_counts, "secteur", among=col("secteur") != DEFAULT_SECTOR
            )
        ]
    offers = star.offers_with("jour", "type_poste", "ville", "secteur").withColumns(
        _offer_label_columns()
    )
    selection = {
        "secteur": sectors,
        "type_poste": levels,
        "ville": cities,
        "annee": years,
        "mois": months,
    }
    labels = {"total": lit(None).cast("string")} | {
        name: col(name) for name in _offer_label_columns()
    }
    visuals = explode_variants(
        *({"visual": lit(name), "label": label} for name, label in labels.items())
    )
    counts = count_offers(
        apply_selection(offers, selection).select("id_offre", visuals),
        "visual",
        "label",
    )
    return ensure_total_row(counts, "visual")


def company_page_report(
    spark: SparkSession,
    folder: str,
    stars: Sequence[str] = (STAR * 4,),
    sectors: Sequence[str] = (),
    categories: Sequence[str] = (),
    names: Sequence[str] = (),
) -> DataFrame:
    """Build the company page: the company count, counts by size category, offers per company and both word clouds.

    ``categories`` and ``names`` represent clicks on the size donut chart and the company bar chart.
    """
    star = StarSchema(spark, folder)
    rated = star.rated_companies.join(star.sectors, "id_secteur", "left")
    filtered = apply_selection(
        rated,
        {
            "etoiles": stars,
            "secteur": sectors,
            "categorie": categories,
            "nom_entreprise": names,
        },
    )
    companies = stage(filtered.select("id_entreprise", "nom_entreprise", "categorie"))
    offers = star.offers.join(
        companies.where(not_in_keeping_nulls("nom_entreprise", PLACEHOLDER_NAMES)),
        "id_entreprise",
    )
    reviews = star.reviews.join(companies, "id_entreprise", "left_semi")
    visuals = [
        companies.agg(lit("entreprises"), lit(None).cast("string"), count("*")),
        companies.where(col("categorie") != UNKNOWN)
        .groupBy(lit("categorie"), "categorie")
        .count(),
        count_offers(offers, lit("offres"), "nom_entreprise"),
        get_top_words(star.opinion_words(reviews), ["colonne"]).drop("position"),
    ]
    return union_all(visual.toDF("visual", "label", "n") for visual in visuals)


def report_cross_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross-filtered visuals for every possible click on the offers and company pages, with no slicer set.

    Returns one row per ``page``, click (``click_visual``, ``click_label``), ``visual`` and ``label``, with count ``n``.
    """
    star = StarSchema(spark, folder)
    pages = {
        "offres": _cross_filter_offers(star),
        "entreprise": _cross_filter_companies(star),
    }
    columns = ("page", "click_visual", "click_label", "visual", "label", "n")
    return union_all(
        df.select(lit(page), "*").toDF(*columns) for page, df in pages.items()
    )


def _cross_filter_offers(star: StarSchema) -> DataFrame:
    """Cross-filter the offers page. Counts are symmetric, so each pair of visuals is aggregated only once."""
    labels = _offer_label_columns()
    offers = stage(
        star.offers_with("jour", "type_poste", "ville")
        .withColumns(labels)
        .select("id_offre", *labels)
    )
    grouping_sets = {
        " ".join(pair): [name for name in pair if name in labels]
        for pair in combinations([*labels, "total"], 2)
    }
    counts = count_distinct_by_sets(offers, "id_offre", grouping_sets, "pair", "n")
    label_map = map_from_arrays(lit(list(labels)), array(*labels))
    left_visual, right_visual = (split("pair", " ")[index] for index in (0, 1))
    left, right = (
        [visual, try_element_at(label_map, visual)]
        for visual in (left_visual, right_visual)
    )
    symmetric_pairs = stack(lit(2), *left, *right, *right, *left).alias(
        "clicked", "its_label", "visual", "label"
    )
    return (
        counts.where(not_in_keeping_nulls("type_poste", [IRRELEVANT_LEVEL]))
        .select(symmetric_pairs, "n")
        .where("clicked != 'total'")
    )


def _cross_filter_companies(star: StarSchema) -> DataFrame:
    """Cross-filter the company page. Each company matches at most two clicks: its category and its name."""
    click_cols = ["click_visual", "click_label"]
    has_size = col("categorie") != UNKNOWN
    not_placeholder = not_in_keeping_nulls("nom_entreprise", PLACEHOLDER_NAMES)
    hiring_companies = star.companies.join(
        star.offers.select("id_entreprise").distinct(), "id_entreprise"
    ).where(not_placeholder)
    bar_labels = hiring_companies.selectExpr("nom_entreprise AS bar").distinct()
    name_matches = star.companies.join(
        bar_labels, expr("nom_entreprise <=> bar"), "left_semi"
    )
    clicks = star.companies.where(has_size).selectExpr(
        "'categorie' AS click_visual", "categorie AS click_label", "*"
    )
    clicks = stage(
        clicks.union(name_matches.selectExpr("'offres'", "nom_entreprise", "*"))
    )

    offers = star.offers.join(
        clicks.where(not_placeholder).where("click_visual = 'categorie'"),
        "id_entreprise",
    )
    visuals = [
        clicks.groupBy(
            *click_cols, lit("entreprises"), lit(None).cast("string")
        ).count(),
        clicks.where(has_size)
        .where("click_visual = 'offres'")
        .groupBy(*click_cols, lit("categorie"), "categorie")
        .count(),
        count_offers(offers, *click_cols, lit("offres"), "nom_entreprise"),
        _top_words_by_click(star, clicks, [*click_cols, "colonne", "mot"]),
    ]
    return union_all(
        visual.toDF(*click_cols, "visual", "label", "n") for visual in visuals
    )


def _top_words_by_click(
    star: StarSchema, clicks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the most frequent words for each click, with their count ``n``.

    Reviews are partitioned by company name, so most names fit in one batch and their top words are selected locally.
    Only the partial counts for categories and for names split across batches are shuffled and summed.
    """
    words, num_tasks = _explode_words_by_click(star, clicks)
    batch_keys = ["complete", BATCH, "by_name", "click_label", "colonne"]
    order_by = [desc("n"), "mot"]
    position = row_number().over(Window.partitionBy(batch_keys).orderBy(*order_by))
    counts = count_words(words, batch_keys).withColumn("position", position)
    counts = counts.where(~col("complete") | (col("position") <= WORD_CLOUD_SIZE)).drop(
        BATCH, "position"
    )
    counts = stage_partitioned(counts, "complete").withColumn(
        "click_visual", expr("if(by_name, 'offres', 'categorie')")
    )

    category_counts = counts.where("NOT complete AND NOT by_name")
    name_counts = counts.where("NOT complete AND by_name").repartition(num_tasks, *keys)
    totals = union_all(
        df.groupBy(*keys).agg(F.sum("n").alias("n"))
        for df in (category_counts, name_counts)
    )
    word_clouds = [
        counts.where("complete"),
        top_per_group(totals, keys[:-1], order_by, WORD_CLOUD_SIZE),
    ]
    return union_all(df.select(*keys, "n") for df in word_clouds)


def _explode_words_by_click(
    star: StarSchema, clicks: DataFrame
) -> tuple[DataFrame, int]:
    """Return one row per word and matching click, and the number of tasks the rows are distributed across.

    ``by_name`` distinguishes name clicks from category clicks. ``complete`` marks clicks whose words share one BATCH.
    """
    by_name_flags = collect_list(col("click_visual") == "offres").alias("by_name")
    companies = stage(
        clicks.groupBy("id_entreprise", "nom_entreprise", "categorie").agg(
            by_name_flags
        )
    )
    review_counts = stage(star.reviews.groupBy("id_entreprise").count())
    name_counts = (
        review_counts.join(companies, "id_entreprise")
        .groupBy("nom_entreprise")
        .agg(F.sum("count").alias("count"))
    )
    partitioner = ReviewPartitioner(
        name_counts, "nom_entreprise", compute_review_task_count(review_counts, "count")
    )

    words = star.opinion_words(
        star.reviews.join(companies, "id_entreprise"),
        [*companies.columns, BATCH, SPLIT],
        partitioner,
    )
    click_cols = {
        "click_label": expr("if(by_name, nom_entreprise, categorie)"),
        "complete": col("by_name") & ~col(SPLIT),
    }
    return (
        words.withColumn("by_name", explode("by_name")).withColumns(click_cols),
        partitioner.tasks,
    )


def archive_page_report(
    spark: SparkSession,
    folder: str,
    year: int = 2021,
    levels: Sequence[str] = ARCHIVE_LEVELS,
) -> DataFrame:
    """Build the archive page for each level: year-over-year offer growth for ``year`` and the sector pie chart."""
    star = StarSchema(spark, folder)
    level_filter = col("type_poste").isin(*levels)

    recent_offers = star.offers_with("jour", "type_poste").select(
        "type_poste", "id_offre", F.year("jour").alias("annee")
    )
    recent_offers = recent_offers.where(
        level_filter & col("annee").isin(year - 1, year)
    ).distinct()
    all_levels = create_small_df(
        spark, [(level,) for level in levels], "type_poste string"
    )
    growth_kpi = (
        union_all([recent_offers, all_levels])
        .groupBy("type_poste")
        .agg(
            count_if(col("annee") == year).alias("nb_offres"),
            count_if(col("annee") < year).alias("base"),
        )
        .withColumns(
            {"visual": lit("kpi"), "ratio": growth_rate(col("nb_offres"), col("base"))}
        )
    )
    sector_shares = (
        count_offers(
            star.offers_with("type_poste", "secteur").where(level_filter),
            "type_poste",
            "secteur",
        )
        .withColumn("base", F.sum("nb_offres").over(Window.partitionBy("type_poste")))
        .withColumns({"visual": lit("secteur"), "ratio": expr("nb_offres / base")})
    )
    return union_all([growth_kpi, sector_shares]).select(
        "type_poste", "visual", "secteur", "nb_offres", "base", "ratio"
    )
