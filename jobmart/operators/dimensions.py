"""Dimension tables built from page records, with consecutive surrogate keys in order of first appearance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, least, lit, posexplode, struct

from jobmart.functions.numbers import parse_score
from jobmart.functions.text import first_two_words
from jobmart.operators.frames import explode_variants
from jobmart.operators.numbering import number_rows
from jobmart.operators.records import RECORD_KEY, record_order
from jobmart.schemas import DIMENSION_KEYS

# Label column of each dimension that consists of only a key and a label.
LABEL_COLUMNS = {
    "d_ville": "ville",
    "d_secteur": "secteur",
    "d_type_poste": "type_poste",
}

# The record fields that each builder reads.
LABEL_FIELDS = ("ville", "secteur", "niveau_hierarchique", "libelle_emploi")
NOTE_FIELDS = ("note_moy_entreprise", "note", "avis")
COMPANY_FIELDS = ("nom_entreprise", "taille", "secteur")


def build_distinct_members(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    key_column: str,
    within: str | None = None,
) -> DataFrame:
    """Deduplicate on ``columns`` and assign surrogate keys in ``key_column`` by first appearance in ``order_by``."""
    members = df.groupBy(*columns).agg(F.min(struct(*order_by)).alias("_first"))
    return number_rows(members, ["_first"], key_column, within=within).drop("_first")


def label_members(
    records: DataFrame, dimensions: Sequence[str] = tuple(LABEL_COLUMNS)
) -> DataFrame:
    """Return the members of the label dimensions as ``dimension``, ``id`` and ``label``, assigning ids in one pass.

    If the source has no job levels at all, job types fall back to the first two words of the job titles.
    """
    labels = {
        "d_ville": col("ville"),
        "d_secteur": col("secteur"),
        "d_type_poste": col("niveau_hierarchique"),
    }
    if (
        "d_type_poste" in dimensions
        and records.where(labels["d_type_poste"].isNotNull()).isEmpty()
    ):
        labels["d_type_poste"] = first_two_words("libelle_emploi")
    variants = ({"dimension": lit(name), "label": labels[name]} for name in dimensions)
    unpivoted_df = records.select(*RECORD_KEY, explode_variants(*variants)).where(
        col("label").isNotNull()
    )
    members = build_distinct_members(
        unpivoted_df, ["dimension", "label"], record_order(), "id", within="dimension"
    )
    return members.select("dimension", "id", "label")


def build_label_dimension(members: DataFrame, name: str) -> DataFrame:
    """Select one dimension from the output of ``label_members`` and rename its key and label columns."""
    dimension_df = members.where(col("dimension") == name).select("id", "label")
    return dimension_df.toDF(DIMENSION_KEYS[name], LABEL_COLUMNS[name])


def to_label_members(dimension: DataFrame, name: str) -> DataFrame:
    """Convert a dimension back to the ``label_members`` schema; the inverse of ``build_label_dimension``."""
    return dimension.select(lit(name), DIMENSION_KEYS[name], LABEL_COLUMNS[name]).toDF(
        "dimension", "id", "label"
    )


def note_dimension(records: DataFrame) -> DataFrame:
    """Build the score dimension from records with ``reviews``: page averages first, then page and review scores."""
    raw_scores = concat(array("note_moy_entreprise", "note"), col("reviews.note_avis"))
    scores_df = (
        records.select(*RECORD_KEY, posexplode(raw_scores).alias("index", "text"))
        .withColumns({"source": least("index", lit(2)), "note": parse_score("text")})
        .where(col("note").isNotNull())
    )
    return build_distinct_members(
        scores_df, ["note"], ["source", *record_order(), "index"], "id_note"
    ).select("id_note", "note")


def company_members(records: DataFrame) -> DataFrame:
    """Return each distinct combination of name, size and sector label with its surrogate key ``id_entreprise``."""
    return build_distinct_members(
        records, COMPANY_FIELDS, record_order(), "id_entreprise"
    )


def build_company_dimension(members: DataFrame, sectors: DataFrame) -> DataFrame:
    """Replace the sector label in the output of ``company_members`` with the sector's key."""
    return members.join(sectors, "secteur", "left").select(
        "id_entreprise", "id_secteur", "nom_entreprise", "taille"
    )
