"""Validate saved pages and find a usable replacement for each quarantined page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    exists,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from jobmart.functions.page_layouts import JOB_PAGE, PAGE_RULES, broken_linked_data
from jobmart.functions.text import Text, decode_utf8, is_blank
from jobmart.operators.pages import page_fields
from jobmart.sources.workspace import stage

QUARANTINE_STATUSES = ("empty", "cut_off", "no_content")

_JSON_CHECK = "linked_data"


def inspect_pages(pages: DataFrame) -> DataFrame:
    """Add ``fields``, ``missing_fields``, ``status`` and ``quarantined`` to saved pages with a ``type_fichier``.

    A field is missing if it is blank or is an empty review list. ``status`` is the first that applies: 'empty',
    'cut_off' (no closing HTML tag), 'no_content' (all fields missing), 'broken_json' (invalid JSON-LD on a job page),
    'partial' (a field other than the reviews is missing) or 'ok'. Only quarantined pages keep their ``content``.
    """
    rules = PAGE_RULES | {
        JOB_PAGE: PAGE_RULES[JOB_PAGE] | {_JSON_CHECK: broken_linked_data}
    }
    html = decode_utf8("content")
    missing = col("_missing")

    def is_missing(field: Column) -> Column:
        return is_blank(field.valeur) | (field.colonne == "avis") & (
            field.valeur == "{}"
        )

    status = (
        when(is_blank(html), "empty")
        .when(~html.rlike("(?i)</html>"), "cut_off")
        .when(size(missing) == size("fields"), "no_content")
        .when(
            exists(
                "_read",
                lambda field: (field.colonne == _JSON_CHECK) & field.valeur.isNotNull(),
            ),
            "broken_json",
        )
        .when(exists(missing, lambda name: name != "avis"), "partial")
        .otherwise("ok")
    )
    return (
        pages.withColumn("_read", page_fields("type_fichier", html, rules))
        .withColumn(
            "fields", F.filter("_read", lambda field: field.colonne != _JSON_CHECK)
        )
        .withColumn("_missing", F.filter("fields", is_missing).colonne)
        .withColumns(
            {"status": status, "missing_fields": array_join(sort_array(missing), ",")}
        )
        .withColumn("quarantined", col("status").isin(*QUARANTINE_STATUSES))
        .withColumn("content", when(col("quarantined"), col("content")))
        .drop("_read", "_missing")
    )


def canonical_page_name(file_name: Text = "file_name") -> Column:
    """Strip the numeric prefix from a file name to get the name shared by all saved copies of the page."""
    return regexp_replace(file_name, "^[0-9]++-", "")


def summarise_quarantined_pages(statuses: DataFrame) -> DataFrame:
    """Return ``n_files``, ``last_status`` and ``replacement`` for each ``page`` that has a quarantined file.
    The replacement is the latest non-quarantined copy. Ties on modification time go to the greatest file name.
    """
    file_version = struct("modified_at", "file_name", "status")
    pages = statuses.groupBy(canonical_page_name().alias("page")).agg(
        bool_or("quarantined").alias("damaged"),
        count("*").alias("n_files"),
        F.max(file_version).status.alias("last_status"),
        F.max(when(~col("quarantined"), file_version)).file_name.alias("replacement"),
    )
    return stage(pages.where("damaged").drop("damaged"))
