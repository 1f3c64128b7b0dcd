"""Streaming page ingestion, field extraction and record assembly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from jobmart.operators.frames import repartition_small_scan
from jobmart.operators.pages import (
    extraction_errors,
    extract_field_rows,
    page_kind_from_path,
)
from jobmart.operators.records import RECORD_KEY, pivot_records
from jobmart.sources.key_ranges import RangePartitionedTable
from jobmart.sources.landing_zone import (
    LandingZone,
    select_ledger_values,
    build_source_path,
)
from jobmart.sources.saved_pages import SavedPages
from jobmart.sources.workspace import new_run_folder
from jobmart.sources.zones import resolve_output_zone
from jobmart.streaming.runner import Pace, read_stream, run_micro_batches


def stream_landing_ingest(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest source files into the landing zone as they arrive. The ledger makes batch replays idempotent."""
    landing_zone = LandingZone(spark, output or new_run_folder(spark, "landing"))
    files_df = read_stream(spark, folder, "web_files", pace)
    run_micro_batches(
        files_df,
        landing_zone.ledger,
        lambda batch_df, _: landing_zone.land(SavedPages.packed(batch_df)),
        pace,
    )
    ingested_df = select_ledger_values(
        landing_zone.ledger.read_or_empty(), "fichier_cible"
    ).join(landing_zone.pages(), "fichier_cible")
    return ingested_df.select(
        "fichier_cible",
        build_source_path().alias("fichier_source"),
        "object_id",
        "n_bytes",
    )


def stream_page_extract(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Extract fields from pages as they arrive and append them to the ``page_fields`` table.

    A field that fails to extract is set to null and logged in ``extraction_errors`` without stopping the stream.
    """
    files_df = read_stream(spark, folder, "web_files", pace)
    pages_df = files_df.select(
        "file_name", page_kind_from_path("file_name").alias("type_fichier"), "html"
    )
    fields_table, errors_table = map(
        resolve_output_zone(spark, output, "pages").table,
        ("page_fields", "extraction_errors"),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not fields_table.history.find(label):
            fields_table.append(
                extract_field_rows(repartition_small_scan(batch_df)).drop("field_no"),
                label,
            )
        errors_table.append(
            extraction_errors(
                fields_table.read_commits(fields_table.history.find(label)), "file_name"
            ),
            label,
        )

    run_micro_batches(
        pages_df.where(isnotnull("type_fichier")), errors_table, process_batch, pace
    )
    extracted_df = (
        fields_table.read()
        if fields_table.exists()
        else extract_field_rows(spark.createDataFrame([], pages_df.schema))
    )
    return extracted_df.drop("field_no", "extract_error")


def stream_eav_assemble(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the ``page_records`` table from EAV rows, which may arrive across several batches for one page.

    The stream is stateless. Each batch is appended to the ``page_pieces`` table, from which the affected records are
    then rebuilt. That table is range-partitioned by id, so a batch reads only the partitions covering its own ids.
    """
    zone = resolve_output_zone(spark, output, "records")
    eav_table = RangePartitionedTable(
        spark, zone.table("page_pieces").location, "object_id"
    )
    records_table = zone.table("page_records")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if not eav_table.history.find(label):
            eav_table.append(batch_df, label)
        appended_df = eav_table.read_commits(eav_table.history.find(label))
        records_table.upsert(
            pivot_records(eav_table.rows_for(appended_df)), RECORD_KEY, label
        )

    eav_df = read_stream(spark, folder, "metadata_descriptives", pace)
    run_micro_batches(eav_df, records_table, process_batch, pace)
    return (
        records_table.read()
        if records_table.exists()
        else pivot_records(spark.createDataFrame([], eav_df.schema))
    )
