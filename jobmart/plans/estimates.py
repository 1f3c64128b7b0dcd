"""Approximate report metrics computed from small, mergeable sketches, for when exact counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    year,
)

from jobmart.operators.distinct_counts import expand_grouping_sets
from jobmart.operators.words import WORD_CLOUD_SIZE, get_top_words
from jobmart.plans.model import StarSchema
from jobmart.sources.workspace import stage
from jobmart.sources.zones import resolve_output_zone

# A theta sketch keeps the 2^13 smallest hashes: exact up to that many values, with 1.1 % standard error beyond.
SKETCH_SIZE_LOG2 = 13
# A frequent-items sketch tracking this many words has an error below 0.03 % of all word occurrences.
TRACKED_WORDS = 10_000

_ROLLUPS = {
    "secteur_annee": ["secteur", "annee"],
    "secteur": ["secteur"],
    "annee": ["annee"],
    "total": [],
}
_SKETCH_COLUMNS = {"offres": "id_offre", "entreprises": "id_entreprise"}


def approx_distinct_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct offers and employers by sector and year, by sector, by year and in total.

    Writes the ``offer_sketches`` table, which ``roll_up_sketches`` can aggregate without rescanning the fact table.
    """
    offers = StarSchema(spark, folder).offers_with("jour", "secteur")
    sketch_aggs = (
        theta_sketch_agg(column, SKETCH_SIZE_LOG2).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    sketches = offers.groupBy("secteur", year("jour").alias("annee")).agg(*sketch_aggs)
    return roll_up_sketches(
        resolve_output_zone(spark, output, "sketches")
        .table("offer_sketches")
        .replace(sketches)
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts at every rollup level. Sketches of several loads can be unioned without double counting."""
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, SKETCH_SIZE_LOG2)).alias(
            f"approx_{name}"
        )
        for name in _SKETCH_COLUMNS
    )
    expanded = expand_grouping_sets(sketches, _ROLLUPS, "niveau", list(_SKETCH_COLUMNS))
    return expanded.groupBy("niveau", "secteur", "annee").agg(*estimates)


def approx_top_words(
    spark: SparkSession, folder: str, limit: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Find the top words for the word clouds in bounded memory, without counting or shuffling the whole vocabulary.

    The first pass selects a bounded set of candidate words, and the second counts only those. The counts are exact;
    only the selection among words of nearly equal frequency is approximate.
    """
    star = StarSchema(spark, folder)
    words = star.words_of(stage(star.opinions(star.reviews)))
    # Merge the per-task sketches in two stages, so that no single task has to merge them all.
    sketches = words.withColumn("share", spark_partition_id() % 256).groupBy(
        "colonne", "share"
    )
    sketches = sketches.agg(
        expr(f"approx_top_k_accumulate(mot, {TRACKED_WORDS}) AS sketch")
    )
    merged = sketches.groupBy("colonne").agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_WORDS}) AS sketch")
    )
    frequent_words = merged.selectExpr(
        "colonne", f"explode(approx_top_k_estimate(sketch, {limit:d}).item) AS mot"
    )
    # The sketch only reports words whose count exceeds its error bound. Add one word per hash bucket as a fallback.
    fallback_words = words.groupBy("colonne", pmod(F.hash("mot"), lit(20 * limit))).agg(
        F.min("mot").alias("mot")
    )
    candidates = broadcast(
        frequent_words.union(fallback_words.select("colonne", "mot"))
    )
    top_words = get_top_words(
        words.join(candidates, ["colonne", "mot"], "left_semi"), ["colonne"], limit
    )
    return top_words.select("colonne", "mot", col("n").alias("approx_n"))
