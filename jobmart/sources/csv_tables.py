"""Quoted CSV tables for exchanging a star schema with spreadsheets, DataFrame libraries and reporting tools."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    transform,
    when,
)

from jobmart.functions.dates import parse_french_day
from jobmart.functions.numbers import extract_and_cast, parse_id, parse_score
from jobmart.functions.text import trim
from jobmart.sources import handoff
from jobmart.sources.files import Dialect, Files, PackedFiles, find_files_at, find_entry
from jobmart.sources.history import History
from jobmart.sources.tables import FileFormat
from jobmart.sources.workspace import stage
from jobmart.sources.zones import Zone

Converter = Callable[[Column], Column]

# Null is written as an empty field and the empty string as "", so the two remain distinguishable.
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        # Multiline CSV is not splittable in most tools, so limit the size of each file.
        "maxRecordsPerFile": 1_000_000,
    },
)

# Converters that parse published CSV values, keyed by data type.
PUBLISHED_CONVERTERS = {
    "bigint": parse_id,
    "date": parse_french_day,
    "double": handoff.parse_note,
    "string": lit,
}


def get_lenient_converter(data_type: str) -> Converter:
    """Return a converter for ``data_type`` that accepts the formats written by other tools."""
    if data_type == "bigint":
        # DataFrame libraries write ids as floats (e.g. 7.0) when the column contains nulls.
        return lambda text: extract_and_cast(
            text, r"(?U)^\s*+(-?[0-9]++)(?:\.0)?\s*+\z", "bigint"
        )
    if data_type == "double":
        return lambda text: coalesce(parse_score(text), text.try_cast("double"))
    return lambda text: text.try_cast(data_type)


def find_table_files(
    spark: SparkSession, folder: str, zone: str, table_name: str
) -> Files:
    """Find a table's CSV files, ``<zone>/<table_name>/*.csv``, packed in ``star_csv_files`` or under ``folder``.

    Under a folder, the zone directory is optional, and a table may also be a file or export named ``<table_name>.csv``.
    """
    packed_table = Zone(spark, folder).table("star_csv_files")
    parent = find_entry(spark, folder, zone) or folder
    if not packed_table.exists() and (
        entry := find_entry(spark, parent, table_name)
        or find_entry(spark, parent, f"{table_name}.csv")
    ):
        return find_files_at(spark, folder, entry)
    path = col("file_path")
    return PackedFiles(
        packed_table.read_or_empty().where(
            path.startswith(f"{zone}/{table_name}/") & path.endswith(".csv")
        )
    )


def read_export_metadata(
    spark: SparkSession, folder: str, table_name: str
) -> dict[str, Any]:
    """Return the commit metadata (schema and cleaned flag) of the table's latest export to ``folder``, or ``{}``."""
    commit_log = History(spark, f"{folder}/{table_name}.csv")
    return (
        commit_log.notes(latest_commit)
        if (latest_commit := commit_log.latest())
        else {}
    )


class CsvTable:
    """Records from a set of CSV files, each parsed using its own trimmed header. ``headers`` has one row per file."""

    def __init__(self, files: Files, dialect: Dialect):
        self._records = stage(files.records(dialect).hint("rebalance"))
        self.headers = stage(
            handoff.extract_headers(self._records).withColumn(
                "header", transform("header", trim)
            )
        )

    def other_columns(self, columns: Sequence[str]) -> DataFrame:
        """Return the ``file_path`` and ``column_name`` of each header column that is not in ``columns``."""
        extra_columns = array_except("header", lit(columns))
        return self.headers.select(
            "file_path", explode(extra_columns).alias("column_name")
        )

    def typed(
        self, converters: Mapping[str, Converter], missing: Sequence[str]
    ) -> DataFrame:
        """Return each record's ``file_path``, ``record_no``, converted columns and ``overlong`` (too many fields) flag.

        Columns absent from the file or record, values in ``missing`` and values that fail conversion all become null.
        Conversion failures are recorded in ``failures``, a map from column name to raw value.
        """
        raw_df = handoff.extract_record_values(
            self._records, self.headers, handoff.places(converters), padded=False
        )
        raw_df = raw_df.withColumns(
            {
                f"_{name}": when(~col(name).isin(*missing), col(name))
                for name in converters
            }
        )
        typed_df = raw_df.withColumns(
            {name: convert(col(f"_{name}")) for name, convert in converters.items()}
        )
        unparsed = array(*(when(isnull(name), col(f"_{name}")) for name in converters))
        failures = map_filter(
            map_from_arrays(lit(list(converters)), unparsed),
            lambda _, text: text.isNotNull(),
        )
        return stage(
            typed_df.select(
                "file_path",
                "record_no",
                *converters,
                "overlong",
                failures.alias("failures"),
            )
        )


def failed_values(table_name: str, typed_df: DataFrame) -> DataFrame:
    """Return one row for each value in a table that failed type conversion."""
    failure = explode("failures").alias("column_name", "value")
    return typed_df.select(
        lit(table_name).alias("table_name"), "file_path", "record_no", failure
    )
