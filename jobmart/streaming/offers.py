"""Streaming offer counts that handle new records, duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, datediff, explode, expr, isnotnull, lit, when

from jobmart.functions.dates import parse_offer_date, to_utc_date
from jobmart.operators.increments import get_latest_versions
from jobmart.plans.model import StarSchema
from jobmart.sources.key_ranges import RangePartitionedTable
from jobmart.sources.tables import Table
from jobmart.sources.zones import resolve_output_zone
from jobmart.streaming.runner import Pace, read_stream, run_micro_batches, upsert_stream


def stream_offers_daily(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = Pace(),
    late_after_days: int = 30,
) -> DataFrame:
    """Maintain total and late offer counts per posting day and job level in the ``daily_offers`` table.

    An offer no longer counts as late once an on-time record for it arrives. To avoid retractions from the state, the
    stream counts all offers and on-time offers separately and reports the difference.
    """
    offers_df = read_stream(spark, folder, "f_offres", pace).withColumn(
        "jour", parse_offer_date("date_posted")
    )
    is_on_time = datediff(to_utc_date("date_ingestion"), "jour") <= late_after_days
    on_time_flags = when(is_on_time, array(lit(False), lit(True))).otherwise(
        array(lit(False))
    )
    counts_df = (
        offers_df.where(isnotnull("jour"))
        .join(StarSchema(spark, folder).levels, "id_type_poste", "left")
        .select(
            "jour", "type_poste", "id_offre", explode(on_time_flags).alias("timely")
        )
        .dropDuplicates()
        .groupBy("jour", "type_poste")
        .agg(
            expr("count_if(NOT timely) AS nb_offres"),
            expr("count_if(NOT timely) - count_if(timely) AS nb_late"),
        )
    )
    return upsert_stream(
        counts_df,
        resolve_output_zone(spark, output, "offers").table("daily_offers"),
        ["jour", "type_poste"],
        pace,
    )


def stream_offers_current_by_city(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the map's per-city counts in the ``offers_by_city`` table as corrections move offers between cities.

    Streaming aggregations do not support retractions. Each batch therefore first upserts the old and new city of
    each changed offer into the ``offer_cities`` table, then applies the resulting deltas to the counts.
    """
    cities_df = StarSchema(spark, folder).cities.select("id_ville", "ville")
    output_folder = resolve_output_zone(spark, output, "offers").folder
    offer_cities_schema = "id_offre bigint, ville string, date_ingestion timestamp"
    offer_cities_table = RangePartitionedTable(
        spark, f"{output_folder}/offer_cities.parquet", "id_offre", offer_cities_schema
    )
    counts_table = Table(
        spark,
        f"{output_folder}/offers_by_city.parquet",
        "ville string, nb_offres bigint",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not offer_cities_table.history.find(label):
            existing_df = offer_cities_table.rows_for(batch_df)
            previous_df = existing_df.selectExpr(
                "id_offre", "ville AS old_ville", "date_ingestion AS old_ingestion"
            )
            incoming_df = get_latest_versions(batch_df, ["id_ville"]).join(
                previous_df, "id_offre", "left"
            )
            newer_df = incoming_df.where(
                "old_ingestion IS NULL OR date_ingestion > old_ingestion"
            )
            updates_df = newer_df.join(cities_df, "id_ville", "left").drop(
                "first_ingestion"
            )
            offer_cities_table.upsert(updates_df, ["id_offre"], label)
        changes_df = offer_cities_table.read_commits(
            offer_cities_table.history.find(label)
        )
        deltas_df = changes_df.selectExpr(
            "stack(2, ville, 1L, old_ville, if(old_ingestion IS NULL, 0L, -1L))"
        )
        totals_df = (
            counts_table.read_or_empty()
            .union(deltas_df)
            .groupBy("ville")
            .agg(F.sum("nb_offres").alias("nb_offres"))
        )
        counts_table.replace(totals_df.where("nb_offres > 0"), label)

    offers_df = read_stream(spark, folder, "f_offres", pace).select(
        "id_offre", "id_ville", "date_ingestion"
    )
    run_micro_batches(offers_df, counts_table, process_batch, pace)
    return counts_table.read_or_empty()
