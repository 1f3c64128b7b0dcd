"""Parsers for the CSV handoff files delivered by other teams.

Spark's CSV source applies one header to all files and cannot number records, but these files each have their own
header and need line-level lineage. They are therefore parsed with string expressions, in the JVM.
Records are rebalanced before their fields are parsed, so that one large file does not skew a single task.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    transform,
    when,
)

from jobmart.functions.dates import parse_french_day
from jobmart.functions.numbers import extract_and_cast, parse_id
from jobmart.functions.text import (
    NULL_SENTINEL,
    Text,
    decode_utf8,
    decode_windows_1252,
    null_if_missing,
    or_empty,
    trim,
)
from jobmart.sources.files import Dialect

METADATA_FIELDS = ("object_id", "type_fichier", "colonne", "valeur")

# Columns of a published offer file, in order, mapped to their type conversion functions.
OFFER_FIELDS = {
    "id_offre": parse_id,
    "id_entreprise": parse_id,
    "id_ville": parse_id,
    "id_type_poste": parse_id,
    "libelle_emploi": col,
    "contenu": col,
    "date_posted": parse_french_day,
}

REVIEW_FIELDS = (
    "id_avis",
    "id_note",
    "date_publication",
    "inconvenient",
    "avantage",
    "id_entreprise",
)
# Known names for a review file's content column, in priority order, and a fallback regex for other names.
CONTENT_COLUMN_NAMES = ("contenu_avis", "contenu", "texte", "contenu_avis_fr")
CONTENT_COLUMN_PATTERN = "conten|avis|texte"

_ESCAPED_FIELDS_PATTERN = (
    r"(?s)^([0-9]{1,18});((?:[^;\\]++|\\.)*+);((?:[^;\\]++|\\.)*+);(.*)"
)

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'

# Records end at the first unescaped newline, the first unquoted newline, or any newline, respectively.
ESCAPED_DIALECT = Dialect(r"(?s)(?:[^\r\n\\]++|\\.?+)++")
QUOTED_DIALECT = Dialect(
    rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+", opener='"'
)
LINE_DIALECT = Dialect(r"(?:[^\r\n]++|\r(?!\n))++")


def parse_metadata_lines(lines_df: DataFrame) -> DataFrame:
    """Split descriptive metadata lines on their first three semicolons. Short lines are padded, never rejected."""
    text_df = lines_df.withColumn("text", decode_utf8("line")).where(
        rlike("text", lit(r"(?U)\S"))
    )
    fields = {
        name: trim(or_empty(get("fields", index)))
        for index, name in enumerate(METADATA_FIELDS)
    }
    well_formed = (size("fields") == len(METADATA_FIELDS)) & col("object_id").rlike(
        r"^[0-9]++\z"
    )
    parsed_df = text_df.withColumn(
        "fields", split("text", ";", len(METADATA_FIELDS))
    ).withColumns(fields)
    return parsed_df.select(
        "file_path", "line_no", *METADATA_FIELDS, well_formed.alias("well_formed")
    )


def parse_metadata_records(records_df: DataFrame) -> DataFrame:
    """Split descriptive metadata records in ``ESCAPED_DIALECT`` on unescaped semicolons and unescape the fields.

    A ``record`` is ``well_formed`` if it has all four fields and a numeric id. Extra semicolons are part of the value.
    """
    fields = {
        name: regexp_replace(
            regexp_extract("record", _ESCAPED_FIELDS_PATTERN, group), r"(?s)\\(.)", "$1"
        )
        for group, name in enumerate(METADATA_FIELDS, 1)
    }
    fields |= {
        "object_id": parse_id(fields["object_id"]),
        "valeur": nullif(fields["valeur"], lit(NULL_SENTINEL)),
    }
    well_formed = rlike("record", lit(_ESCAPED_FIELDS_PATTERN))
    return (
        records_df.where("record_no > 0")
        .hint("rebalance")
        .withColumns(fields | {"well_formed": well_formed})
    )


def parse_offer_lines(lines_df: DataFrame) -> DataFrame:
    """Parse unquoted offer lines into typed columns. Failed conversions become null and are counted in ``n_errors``."""
    raw_columns = {
        f"_{name}": null_if_missing(get("fields", index))
        for index, name in enumerate(OFFER_FIELDS)
    }
    error_count_expr = " + ".join(
        f"int(_{name} IS NOT NULL AND {name} IS NULL)" for name in OFFER_FIELDS
    )
    return (
        lines_df.withColumn("fields", split(decode_utf8("line"), ","))
        .withColumns(raw_columns)
        .withColumns(
            {name: convert(f"_{name}") for name, convert in OFFER_FIELDS.items()}
        )
        .selectExpr(
            "file_path", "line_no", *OFFER_FIELDS, f"{error_count_expr} AS n_errors"
        )
    )


def parse_note(text: Text) -> Column:
    """Parse a score: an unsigned number with an optional decimal point and optional surrounding whitespace."""
    return extract_and_cast(trim(text), r"^([0-9]++(?:\.[0-9]++)?)\z", "double")


def parse_score_lines(lines_df: DataFrame) -> DataFrame:
    """Parse unquoted Windows-1252 score lines, keeping both the raw text and the numeric value of each score."""
    raw_score = get("fields", 1)
    return lines_df.withColumn(
        "fields", split(decode_windows_1252("line"), ",")
    ).select(
        "file_path",
        "line_no",
        parse_id(get("fields", 0)).alias("id_note"),
        raw_score.alias("note_texte"),
        parse_note(raw_score).alias("note"),
    )


def _fields(record: Text) -> Column:
    """Split a quoted CSV record into an array of values. Empty unquoted fields become null."""

    def unquote(field: Column) -> Column:
        inner, rest = (
            regexp_extract(field, rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?+(.*)', group)
            for group in (1, 2)
        )
        unquoted = concat(replace(inner, lit('""'), lit('"')), rest)
        return when(field.startswith('"'), unquoted).when(field != "", field)

    fields = regexp_extract_all(
        concat(lit(","), record), lit(f',((?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,]*+)'), 1
    )
    return transform(fields, unquote)


def extract_headers(records_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and the ``header`` array of column names for each non-empty file."""
    return records_df.where("record_no = 0").select(
        "file_path", transform(_fields("record"), or_empty).alias("header")
    )


def places(names: Iterable[str]) -> dict[str, Column]:
    return {name: array_position("header", name) for name in names}


def extract_record_values(
    records_df: DataFrame,
    headers_df: DataFrame,
    positions: dict[str, Column],
    padded: bool = True,
) -> DataFrame:
    """Extract values from data records, join file-level columns and flag records with extra fields as ``overlong``.

    ``positions`` maps each column to its 1-based position in the file. Position 0 means the file lacks the column and
    yields null. Empty or missing fields become the empty string if ``padded`` is true, and null otherwise.
    """
    padding = "''" if padded else "NULL"
    values = {
        name: expr(
            f"if({name} > 0, nvl(get(values, int({name}) - 1), {padding}), NULL)"
        )
        for name in positions
    }
    positions_df = headers_df.withColumns(positions | {"width": size("header")}).drop(
        "header"
    )
    rows_df = (
        records_df.where("record_no > 0")
        .join(positions_df, "file_path")
        .withColumn("values", _fields("record"))
    )
    return rows_df.withColumns(values | {"overlong": size("values") > col("width")})


def resolve_review_headers(records_df: DataFrame) -> DataFrame:
    """Return each review file's header and the name of its ``content_column``, or null if none matches."""
    exact_matches = [
        when(array_contains("header", name), name) for name in CONTENT_COLUMN_NAMES
    ]
    pattern_match = get(
        F.filter("header", lambda name: lower(name).rlike(CONTENT_COLUMN_PATTERN)), 0
    )
    return extract_headers(records_df).withColumn(
        "content_column", coalesce(*exact_matches, pattern_match)
    )


def parse_review_records(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse all review records using the headers from ``resolve_review_headers``."""
    positions = {"contenu": array_position("header", col("content_column"))} | places(
        REVIEW_FIELDS
    )
    values_df = extract_record_values(records_df, headers_df, positions)
    return values_df.select(
        "file_path", "record_no", "content_column", *positions, "overlong"
    )


def resolve_city_headers(records_df: DataFrame) -> DataFrame:
    """Return each city file's trimmed header.

    A file without ``id_ville`` is flagged as ``renamed``, and also as ``rejected`` if it has fewer than two columns.
    """
    return (
        extract_headers(records_df)
        .withColumn("header", transform("header", trim))
        .withColumn("renamed", ~array_contains("header", "id_ville"))
        .withColumn("rejected", col("renamed") & (size("header") < 2))
    )


def parse_city_records(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse the files accepted by ``resolve_city_headers``, by position if ``renamed`` and by column name otherwise."""
    by_name = places(["id_ville", "ville"])
    positions = {
        name: when(col("renamed"), pos).otherwise(by_name[name])
        for pos, name in enumerate(by_name, 1)
    }
    values_df = extract_record_values(
        records_df, headers_df.where("NOT rejected"), positions
    )
    return values_df.select("file_path", "record_no", *positions, "renamed").fillna(
        "", list(positions)
    )
