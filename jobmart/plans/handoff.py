"""CSV imports and exports. Readers accept a folder containing either the raw files or a ``csv_files`` table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if

from jobmart.functions.dates import format_french_date
from jobmart.operators.facts import OFFER_COLUMNS, REVIEW_COLUMNS
from jobmart.operators.frames import run_concurrently, union_all
from jobmart.operators.numbering import number_rows
from jobmart.plans.model import StarSchema
from jobmart.schemas import column_types
from jobmart.sources import handoff
from jobmart.sources.exports import (
    METADATA_HEADER,
    export_lines,
    format_fact_line,
    format_metadata_record,
)
from jobmart.sources.files import find_handoff_files, read_lines
from jobmart.sources.tables import MissingTableError
from jobmart.sources.workspace import checkpoint, new_run_folder, stage
from jobmart.sources.zones import Zone, new_release, resolve_output_zone


def eav_lines_read(
    spark: SparkSession, folder: str, file_name: str = "metadata_descriptives.csv"
) -> DataFrame:
    """Read descriptive metadata files line by line, tolerating short, malformed and badly encoded lines."""
    return handoff.parse_metadata_lines(
        read_lines(spark, folder, file_name, lone_cr_ends_line=True)
    )


def eav_csv_import(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_name: str = "metadata_descriptives.csv",
) -> DataFrame:
    """Import descriptive metadata files as input for the star schema build. The inverse of ``eav_csv_export``.

    Values are unescaped, so embedded newlines and semicolons are preserved. The release in ``output`` contains
    ``metadata_descriptives``, which is returned, and ``rejected_records``, which holds the malformed records.
    If there are several exports, the latest is read. If no file is found, the job fails without writing anything.
    """
    files = find_handoff_files(spark, folder, file_name)
    if files.is_empty():
        raise MissingTableError(f"there is no file {file_name} at {folder}")
    records = checkpoint(
        handoff.parse_metadata_records(files.records(handoff.ESCAPED_DIALECT))
    )
    valid_records = number_rows(
        records.where("well_formed").drop("record"),
        ["file_path", "record_no"],
        "line_no",
    )
    with new_release(spark, output or new_run_folder(spark, "curated")) as curated:
        curated.add(
            "rejected_records",
            records.where("NOT well_formed").select("file_path", "record_no", "record"),
        )
        return curated.add(
            "metadata_descriptives",
            valid_records.select(*column_types("metadata_descriptives")),
        )


def offers_csv_typed_load(
    spark: SparkSession, folder: str, file_name: str = "F_offres.csv"
) -> DataFrame:
    """Load published offer files into typed columns. Values that fail to cast become null and are counted."""
    return handoff.parse_offer_lines(read_lines(spark, folder, file_name))


def note_csv_load(
    spark: SparkSession, folder: str, file_name: str = "d_note.csv"
) -> DataFrame:
    """Load Windows-1252 encoded score files into typed columns."""
    return handoff.parse_score_lines(read_lines(spark, folder, file_name))


def _read_quoted_records(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    return checkpoint(
        find_handoff_files(spark, folder, file_name)
        .records(handoff.QUOTED_DIALECT)
        .hint("rebalance")
    )


def reviews_csv_read(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_name: str = "F_avis.csv",
) -> DataFrame:
    """Read review files with varying headers, detecting the content column and skipping overlong records.

    The ``review_file_problems`` table in ``output`` lists the files with no content column or with skipped records.
    """
    raw_records = _read_quoted_records(spark, folder, file_name)
    headers = stage(handoff.resolve_review_headers(raw_records))
    records = checkpoint(handoff.parse_review_records(raw_records, headers))
    file_checks = union_all(
        [
            headers.select("file_path", "content_column"),
            records.select("file_path", "overlong"),
        ]
    )
    file_stats = file_checks.groupBy("file_path").agg(
        (count("content_column") == 0).alias("lacks_content"),
        count_if("overlong").alias("n_skipped"),
    )
    problem_files = file_stats.where("lacks_content OR n_skipped > 0")
    resolve_output_zone(spark, output, "handoff").table("review_file_problems").replace(
        problem_files
    )
    return records.where("NOT overlong").drop("overlong")


def city_csv_read(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_name: str = "d_ville.csv",
) -> DataFrame:
    """Read city files, tolerating padded, renamed or reordered headers.

    The ``rejected_city_files`` table in ``output`` lists the files whose column layout cannot be resolved.
    """
    raw_records = _read_quoted_records(spark, folder, file_name)
    headers = stage(handoff.resolve_city_headers(raw_records))
    rejected_files = headers.where("rejected").select("file_path", "header")
    resolve_output_zone(spark, output, "handoff").table("rejected_city_files").replace(
        rejected_files
    )
    return handoff.parse_city_records(raw_records, headers)


def eav_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the descriptive metadata, in line order, as semicolon-separated text with backslash escapes."""
    records = (
        Zone(spark, folder)
        .read("metadata_descriptives")
        .select("line_no", format_metadata_record().alias("line"))
    )
    location = f"{output or new_run_folder(spark, 'export')}/metadata_descriptives.csv"
    export_lines(records, location, METADATA_HEADER, order=["line_no"])
    return records.withColumnRenamed("line", "record")


def facts_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export both cleaned fact tables as CSV files for a reporting tool. Returns the exported lines."""
    star = StarSchema(spark, folder)
    root = output or new_run_folder(spark, "export")
    offers = star.clean_offers.withColumn(
        "date_posted", format_french_date("date_posted")
    )
    formatted_date = coalesce(format_french_date("date_publication"), "date_texte")
    reviews = star.clean_reviews.withColumn("date_publication", formatted_date)

    def export_fact(name: str, fact_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        lines = export_lines(
            fact_df.select(format_fact_line(columns).alias("line")),
            f"{root}/{name}.csv",
            ",".join(columns),
        )
        return lines.selectExpr(
            f"'{name}' AS fact",
            "substring_index(line, ',', 1) :: bigint AS fact_id",
            "line",
        )

    export_tasks = [
        partial(export_fact, "f_offres", offers, OFFER_COLUMNS),
        partial(export_fact, "f_avis", reviews, REVIEW_COLUMNS),
    ]
    return union_all(run_concurrently(spark, *export_tasks))
