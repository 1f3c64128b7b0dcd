"""Field extraction from saved pages. Each page is parsed once, in the task that reads it, with no shuffle."""

from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    transform,
    when,
)

from jobmart.functions.page_faults import read_fields
from jobmart.functions.page_layouts import (
    PAGE_PATTERNS,
    PAGE_RULES,
    REVIEW_RULES,
    ExtractionRule,
    page_reviews,
)
from jobmart.functions.paths import matches_glob
from jobmart.functions.text import Text

_FIELD_COLUMNS = ("colonne", "valeur", "extract_error")


def page_kind_from_path(path: Text) -> Column:
    """Return the page kind whose glob pattern matches the path, or null if none does."""
    return coalesce(
        *(
            when(matches_glob(path, pattern), kind)
            for kind, pattern in PAGE_PATTERNS.items()
        )
    )


def page_fields(
    kind: Text,
    html: Text,
    rules: Mapping[str, Mapping[str, ExtractionRule]] = PAGE_RULES,
) -> Column:
    """Return an array of (``colonne``, ``valeur``, ``extract_error``) structs, one per field of the page kind.

    Missing fields are null. If a rule fails, its field is null and the error is recorded; other fields are unaffected.
    """

    @arrow_udf(_spark_records_type(_FIELD_COLUMNS))
    def extract_fields(kinds: pa.Array, documents: pa.Array) -> pa.Array:
        parsed_pages = map(
            read_fields, documents.to_pylist(), map(rules.get, kinds.to_pylist())
        )
        return pa.array(parsed_pages, _arrow_records_type(_FIELD_COLUMNS))

    return extract_fields(kind, make_valid_utf8(html))


def extract_field_columns(
    pages: DataFrame, kind: str, fields: Collection[str]
) -> DataFrame:
    """Replace ``html`` with one column per field and a combined ``extract_error``, for pages of a single kind."""
    extracted = page_fields(
        lit(kind), "html", {kind: {field: PAGE_RULES[kind][field] for field in fields}}
    )
    columns = {field: col("_read")[index].valeur for index, field in enumerate(fields)}
    errors = transform(
        "_read", lambda field: concat(field.colonne, lit(": "), field.extract_error)
    )
    columns["extract_error"] = nullif(array_join(errors, "; "), lit(""))
    return (
        pages.withColumn("_read", extracted).withColumns(columns).drop("html", "_read")
    )


def extract_field_rows(pages: DataFrame, without: Collection[str] = ()) -> DataFrame:
    """Replace ``html`` with one row per ``page_fields`` entry, numbered by ``field_no``. Pages must have a
    ``type_fichier``. Fields listed in ``without`` are skipped."""
    rules = {
        kind: {name: kind_rules[name] for name in kind_rules if name not in without}
        for kind, kind_rules in PAGE_RULES.items()
    }
    fields = pages.select(
        "*",
        posexplode(page_fields("type_fichier", "html", rules)).alias(
            "field_no", "_field"
        ),
    )
    return fields.select("*", "_field.*").drop("html", "_field")


def extraction_errors(fields: DataFrame, *key_cols: str) -> DataFrame:
    """Return the errors from ``extract_field_rows``: the page's ``key_cols``, ``colonne`` and ``message``."""
    return fields.where(isnotnull("extract_error")).select(
        *key_cols, "colonne", col("extract_error").alias("message")
    )


def extract_review_rows(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` of review pages with one row per review, with a 1-based ``position``.

    A page with any extraction failure gets an extra row with a null position and its ``extract_error``.
    """
    columns = ("position", *REVIEW_RULES, "extract_error")

    def parse_reviews(html: str | None) -> list[dict[str, str | None]]:
        ((_, reviews, error),) = read_fields(html, {"reviews": page_reviews})
        rows = [
            {"position": str(position), **review}
            for position, review in enumerate(reviews or (), 1)
        ]
        return [*rows, {"extract_error": error}] if error else rows

    @arrow_udf(_spark_records_type(columns))
    def extract_reviews(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_reviews, documents.to_pylist()), _arrow_records_type(columns)
        )

    review_rows = pages.select("*", inline(extract_reviews(make_valid_utf8("html"))))
    return review_rows.withColumn("position", col("position").cast("int")).drop("html")


def _spark_records_type(names: Collection[str]) -> str:
    return f"array<struct<{', '.join(f'{name}: string' for name in names)}>>"


def _arrow_records_type(names: Collection[str]) -> pa.DataType:
    return pa.list_(pa.struct([(name, pa.string()) for name in names]))
