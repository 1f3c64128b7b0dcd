"""Text analysis reports on review pros and cons. Reviews are deduplicated, so each is counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lower, when

from jobmart.operators.frames import union_all
from jobmart.operators.themes import ThemeModel, split_sentences, compute_theme_weights
from jobmart.operators.words import (
    BATCH,
    WORD_CLOUD_SIZE,
    NULL_PLACEHOLDERS,
    SPLIT,
    ReviewPartitioner,
    get_top_words,
    make_stop_word_filter,
    compute_review_task_count,
)
from jobmart.plans.model import StarSchema, load_stop_words
from jobmart.sources.workspace import stage


def top_words(
    spark: SparkSession, folder: str, limit: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent words in the pros and in the cons, for the two word clouds."""
    return get_top_words(StarSchema(spark, folder).opinion_words(), ["colonne"], limit)


def top_words_by_company(
    spark: SparkSession, folder: str, limit: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return both word clouds for each company, as shown when that company is clicked.

    Reviews are partitioned by company, so words are shuffled only for companies that are too large for one batch.
    """
    star = StarSchema(spark, folder)
    review_counts = stage(star.reviews.groupBy("id_entreprise").count())
    partitioner = ReviewPartitioner(
        review_counts,
        "id_entreprise",
        compute_review_task_count(review_counts, "count"),
    )
    words = star.opinion_words(keep=["id_entreprise", BATCH, SPLIT], groups=partitioner)
    words = words.where(isnotnull("id_entreprise"))
    group_keys = ["id_entreprise", "colonne"]
    unsplit_top_words = get_top_words(
        words.where(~col(SPLIT)), [BATCH, *group_keys], limit
    ).drop(BATCH)
    return union_all(
        [
            unsplit_top_words,
            get_top_words(words.where(SPLIT), group_keys, limit, partitioner.tasks),
        ]
    )


def review_themes(
    spark: SparkSession,
    folder: str,
    themes: int | None = None,
    words_per_theme: int = 15,
    table: str = "f_avis",
) -> DataFrame:
    """Extract the recurring themes in the pros and in the cons, and compute their weight in each sector.

    Returns one row per ``colonne``, ``theme`` and ``secteur``. ``mots`` lists the theme's words and ``contexte`` the
    words that typically co-occur with it. ``nb_avis`` counts the sector's reviews that mention the theme, and
    ``poids`` is their share of the sector's reviews with text in that column. An ``indice`` above 1 means the theme is
    overrepresented in the sector relative to all sectors. Set ``themes`` to report only the N most frequent themes.

    Requires the raw star schema, because the published one drops articles and sentence boundaries.
    """
    star = StarSchema(spark, folder)
    if star.zone.cleaned:
        raise ValueError(
            f"themes are found in a raw star, but {folder} is a cleaned one"
        )
    opinions = star.opinions(
        star.zone.read(table).withColumn("review", col("id_avis")),
        ["review", "id_entreprise"],
    )
    texts = opinions.withColumn(
        "texte", when(~col("texte").isin(*NULL_PLACEHOLDERS), lower("texte"))
    )
    sentences = stage(
        split_sentences(texts, make_stop_word_filter(load_stop_words(star.zone)))
    )
    model = ThemeModel(sentences, themes)

    text_keys = ["review", "id_entreprise", "colonne"]
    stems = sentences.select(*text_keys, explode("stems").alias("stem"))
    theme_matches = stems.join(model.members, "stem").select(*text_keys, "theme")
    mentions = theme_matches.unionByName(
        sentences.select(text_keys), allowMissingColumns=True
    ).distinct()
    # Pre-aggregate by company so that companies with many reviews do not skew the join.
    company_counts = star.with_sector(
        mentions.groupBy("id_entreprise", "colonne", "theme").count()
    )
    sector_counts = company_counts.groupBy("colonne", "theme", "secteur").agg(
        F.sum("count").alias("nb_avis")
    )
    report = compute_theme_weights(sector_counts, "secteur").join(
        model.descriptions(words_per_theme), "theme"
    )
    return report.select(
        "colonne", "theme", "mots", "contexte", "secteur", "nb_avis", "poids", "indice"
    )


def free_review_themes(
    spark: SparkSession,
    folder: str,
    themes: int | None = None,
    words_per_theme: int = 15,
) -> DataFrame:
    """Run ``review_themes`` on the free-text reviews in ``f_avis_libres``."""
    return review_themes(spark, folder, themes, words_per_theme, "f_avis_libres")
