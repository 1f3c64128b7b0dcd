"""CSV import and export of a star schema. Each load is one release, so a failed run leaves existing tables intact."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    map_contains_key,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from jobmart.functions.text import NULL_SENTINEL, decode_windows_1252
from jobmart.operators.frames import (
    run_concurrently,
    explode_variants,
    create_small_df,
    union_all,
)
from jobmart.schemas import PUBLISHED_SCHEMAS, STAR_KEYS, column_types
from jobmart.sources import csv_tables, handoff
from jobmart.sources.csv_tables import CSV, PUBLISHED_CONVERTERS, CsvTable
from jobmart.sources.files import Files
from jobmart.sources.tables import MissingTableError, Table
from jobmart.sources.workspace import new_run_folder
from jobmart.sources.zones import Zone, new_release


def star_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the seven star schema tables unchanged as quoted CSV. Returns the row count of each export."""
    zone = Zone(spark, folder)
    output_root = output or new_run_folder(spark, "export")

    def export_table(name: str) -> tuple[str, int]:
        table = Table(spark, f"{output_root}/{name}.csv", file_format=CSV)
        observation = Observation()
        df = zone.read(name).observe(observation, count("*").alias("rows_written"))
        table.store(
            df, table.history.begin(), lambda: observation.get, cleaned=zone.cleaned
        )
        return name, observation.get["rows_written"]

    row_counts = run_concurrently(
        spark, *(partial(export_table, name) for name in STAR_KEYS)
    )
    return create_small_df(spark, row_counts, "table_name string, rows_written bigint")


def _find_star_files(spark: SparkSession, folder: str, zone: str) -> dict[str, Files]:
    files = {
        name: csv_tables.find_table_files(spark, folder, zone, name)
        for name in STAR_KEYS
    }
    if all(table_files.is_empty() for table_files in files.values()):
        raise MissingTableError(f"there is no CSV file of a {zone} star at {folder}")
    return files


def star_csv_import(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    missing: Sequence[str] = (),
) -> DataFrame:
    """Load a raw star schema from CSV files, or any ``star_csv_export`` output. Returns load statistics per table.

    Each file is parsed using its own header. Values in ``missing`` become null, records with too many fields are
    skipped, and a missing table is loaded as empty. Exports keep their schema and cleaned flag; other files with
    columns from the cleaned schema are rejected. The release includes ``failed_values`` and ``ignored_columns``.
    """
    files = _find_star_files(spark, folder, "raw")
    now = datetime.now(UTC)
    export_metadata = {
        name: csv_tables.read_export_metadata(spark, folder, name) for name in STAR_KEYS
    }
    if any(
        "cleaned" not in metadata for metadata in export_metadata.values() if metadata
    ):
        raise ValueError(
            f"{folder} holds exported facts: load them with published_star_load"
        )
    if (
        len(
            cleaned_flags := {
                metadata.get("cleaned", False) for metadata in export_metadata.values()
            }
        )
        > 1
    ):
        raise ValueError(
            f"only some of the tables at {folder} were exported from a cleaned star"
        )

    def load_table(release: Zone, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        table, types = CsvTable(files[name], handoff.QUOTED_DIALECT), column_types(name)
        if export_metadata[name]:
            types = {
                field.name: field.dataType.simpleString()
                for field in StructType.fromJson(export_metadata[name]["schema"])
            }
        ignored_df = table.other_columns(list(types)).select(
            lit(name).alias("table_name"), "*"
        )
        if unexpected := ignored_df.where(
            col("column_name").isin(*column_types(name, PUBLISHED_SCHEMAS))
        ).first():
            raise ValueError(
                f"{unexpected.file_path} has the cleaned column {unexpected.column_name}: use published_star_load"
            )
        typed_df = table.typed(
            {
                column: csv_tables.get_lenient_converter(dtype)
                for column, dtype in types.items()
            },
            missing,
        )
        valid_df = typed_df.where("NOT overlong")
        ingestion_cols = {
            column: coalesce(column, lit(now))
            for column in types.keys() & {"date_ingestion"}
        }
        release.add(name, valid_df.withColumns(ingestion_cols).select(*types))
        metrics = [
            "count_if(NOT overlong) AS rows_written",
            "count_if(overlong) AS rows_skipped",
        ]
        metrics.append("nvl(sum(if(overlong, 0, size(failures))), 0) AS values_failed")
        return (
            typed_df.selectExpr(f"'{name}' AS table_name", *metrics),
            csv_tables.failed_values(name, valid_df),
            ignored_df,
        )

    with new_release(
        spark, output or new_run_folder(spark, "star"), cleaned=cleaned_flags.pop()
    ) as star:
        stats_dfs, failed_dfs, ignored_dfs = zip(
            *run_concurrently(
                spark, *(partial(load_table, star, name) for name in STAR_KEYS)
            )
        )
        star.add("failed_values", union_all(failed_dfs))
        star.add("ignored_columns", union_all(ignored_dfs))
    return union_all(stats_dfs)


def published_star_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a cleaned star schema from the CSV files published for reporting tools. Returns a profile of every column.

    Each line is one record, 'NULL' means null, dates are dd/MM/yyyy and scores are encoded in Windows-1252. No records
    are dropped. Values that fail conversion become null and are listed in the release's ``failed_values``. Reports
    read the release without cleaning it again.
    """
    files = _find_star_files(spark, folder, "published")

    def load_table(release: Zone, name: str) -> tuple[DataFrame, DataFrame]:
        types = column_types(name, PUBLISHED_SCHEMAS)
        dialect = (
            handoff.LINE_DIALECT._replace(decode=decode_windows_1252)
            if name == "d_note"
            else handoff.LINE_DIALECT
        )
        converters = {
            column: PUBLISHED_CONVERTERS[dtype] for column, dtype in types.items()
        }
        typed_df = CsvTable(files[name], dialect).typed(
            converters, missing=["", NULL_SENTINEL]
        )
        # Cleaned reviews keep the raw text of dates that fail to parse.
        extra_cols = [
            try_element_at("failures", lit("date_publication")).alias("date_texte")
        ] * (name == "f_avis")
        release.add(name, typed_df.select(*types, *extra_cols))
        return _unpivot_to_cells(name, typed_df, types), csv_tables.failed_values(
            name, typed_df
        )

    with new_release(
        spark, output or new_run_folder(spark, "published"), cleaned=True
    ) as star:
        cell_dfs, failed_dfs = zip(
            *run_concurrently(
                spark, *(partial(load_table, star, name) for name in STAR_KEYS)
            )
        )
        star.add("failed_values", union_all(failed_dfs))
    all_columns = [
        (name, column)
        for name in STAR_KEYS
        for column in column_types(name, PUBLISHED_SCHEMAS)
    ]
    return _profile_columns(
        union_all(
            [
                create_small_df(
                    spark, all_columns, "table_name string, column_name string"
                ),
                *cell_dfs,
            ]
        )
    )


def _profile_columns(cells: DataFrame) -> DataFrame:
    value_counts = cells.groupBy("table_name", "column_name", "value")
    value_counts = value_counts.agg(
        count("failed").alias("n"), F.sum("failed").alias("bad")
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(if(value IS NULL, n, 0)) AS n_null"),
        zeroifnull(F.sum("bad")).alias("n_failed"),
        count("value").alias("n_distinct"),
        F.min("value").text.alias("min_value"),
        F.max("value").text.alias("max_value"),
    )


def _unpivot_to_cells(
    table_name: str, typed_df: DataFrame, types: dict[str, str]
) -> DataFrame:
    """Unpivot to one row per record and column. ``value`` is a common struct that keeps each column's sort order."""

    def build_cell(column: str, dtype: str) -> dict[str, Column]:
        numeric_fields = (
            (col(column) if dtype == target else lit(None)).cast(target).alias(target)
            for target in ("bigint", "double")
        )
        text = (
            expr(f"format_number({column}, '0.0')")
            if dtype == "double"
            else col(column).cast("string")
        )
        value = when(isnotnull(column), struct(*numeric_fields, text.alias("text")))
        failed = map_contains_key("failures", column).cast("int")
        return {"column_name": lit(column), "value": value, "failed": failed}

    return typed_df.select(
        lit(table_name).alias("table_name"),
        explode_variants(*(build_cell(*column) for column in types.items())),
    )
