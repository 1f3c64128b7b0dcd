"""Pivot entity-attribute-value rows into one wide record per page, and extract the nested reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from jobmart.functions.review_json import parse_reviews
from jobmart.functions.text import NULL_SENTINEL, trim

RECORD_KEY = ("object_id", "type_fichier")
RECORD_FIELDS = (
    "nom_entreprise",
    "entreprise",
    "ville",
    "taille",
    "secteur",
    "libelle_emploi",
    "texte",
    "niveau_hierarchique",
    "date_posted",
    "note_moy_entreprise",
    "note",
    "avis",
)

# Placeholders that extractors and exports write for missing values.
MISSING_VALUES = ("", "None", "nan", NULL_SENTINEL)


def record_order() -> list[Column]:
    """Return the sort order for assigning surrogate keys. Object ids sort as strings, so 10 comes before 2."""
    return [col("object_id").cast("string"), col("type_fichier")]


def pivot_records(
    metadata_df: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    file_type: str | None = None,
    keep_empty: bool = True,
) -> DataFrame:
    """Pivot metadata to one row per page, optionally filtered by ``file_type``.

    Each field's values are concatenated with spaces, in line order. Other fields and missing values are dropped before
    the shuffle, so a group is never larger than its output record. Pages with none of the fields are included only if
    ``keep_empty`` is set. Also supports streaming DataFrames.
    """
    lines_df = metadata_df.withColumns(
        {column: trim(column) for column in ("type_fichier", "colonne", "valeur")}
    )
    is_valid = col("colonne").isin(*fields) & ~col("valeur").isin(*MISSING_VALUES)
    if file_type:
        lines_df = lines_df.where(col("type_fichier") == file_type)
    if not keep_empty:
        lines_df = lines_df.where(is_valid)
    sorted_values = sort_array(
        collect_list(when(is_valid, struct("line_no", "colonne", "valeur")))
    )
    field_sql = "nullif(array_join(filter(_pieces, piece -> piece.colonne = '{0}').valeur, ' '), '') AS `{0}`"
    return (
        lines_df.groupBy(*RECORD_KEY)
        .agg(sorted_values.alias("_pieces"))
        .selectExpr(*RECORD_KEY, *map(field_sql.format, fields))
    )


def with_reviews(records_df: DataFrame) -> DataFrame:
    """Parse the JSON in ``avis`` into a ``reviews`` array. The raw JSON is retained only if it yields no reviews."""
    parsed_df = records_df.withColumn("reviews", parse_reviews("avis"))
    return parsed_df.withColumn("avis", when(size("reviews") == 0, col("avis")))


def explode_reviews(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per review, with the record key, the ``keep`` columns and a 1-based ``position``."""
    exploded_df = records_df.select(
        *RECORD_KEY, *keep, posexplode_outer("reviews").alias("position", "_review")
    )
    # An inner explode would make Spark check for an empty array first, parsing every value twice.
    exploded_df = exploded_df.where(col("position").isNotNull())
    return exploded_df.select(
        *RECORD_KEY, *keep, (col("position") + 1).alias("position"), "_review.*"
    )
