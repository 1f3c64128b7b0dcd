"""Text exports in the exact formats that downstream consumers expect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    when,
)

from jobmart.functions.text import NULL_SENTINEL, Text
from jobmart.operators.frames import union_all
from jobmart.operators.numbering import index_in_partition
from jobmart.sources.tables import FileFormat, Table

METADATA_HEADER = "OBJECT_ID;TYPE_FICHIER;colonne;valeur"

# Write one file per partition, so the first row of a partition is also the first row of its file.
TEXT = FileFormat("text", {"maxRecordsPerFile": 0, "lineSep": "\n"})


def format_metadata_record() -> Column:
    """Format a descriptive metadata row as unquoted text, escaping delimiters, line breaks and backslashes."""
    fields = ("type_fichier", "colonne", coalesce("valeur", lit(NULL_SENTINEL)))
    return concat_ws(
        ";",
        "object_id",
        *(regexp_replace(field, r"[;\\\n\r]", r"\\$0") for field in fields)
    )


def format_fact_line(fields: Sequence[str]) -> Column:
    """Format cleaned values as a CSV line. They have no commas or line breaks, so only those with quotes are quoted."""

    def format_field(field: str) -> Column:
        text = coalesce(col(field).cast("string"), lit(NULL_SENTINEL))
        return when(text.contains('"'), _quote_csv_field(text)).otherwise(text)

    return concat_ws(",", *map(format_field, fields))


def _quote_csv_field(text: Text) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def export_lines(
    df: DataFrame, location: str, header: str, order: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the export at ``location`` with the ``line`` column, starting each file with ``header``.

    If ``order`` is given, the files are range-partitioned and sorted by it. Returns the written lines, without headers.
    """
    spark = df.sparkSession
    # Add a placeholder row with a null line. It sorts first and ensures that even an empty export has a header.
    df = union_all([spark.range(1, numPartitions=1).drop("id"), df])
    df = df.orderBy(*order) if order else df
    is_first_row = index_in_partition() == 0
    lines_df = df.select(
        concat_ws("\n", when(is_first_row, header), "line").alias("line")
    )
    return (
        Table(spark, location, file_format=TEXT)
        .replace(lines_df)
        .where(col("line") != header)
    )
