"""Detect duplicate facts that a later crawl ingested again under a new id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2, struct, to_json, unhex

from jobmart.sources.workspace import stage


def find_duplicate_facts(
    facts_df: DataFrame,
    id_column: str,
    key_columns: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    """Return each duplicated fact's id, with its group's minimum id (``kept_id``) and row count (``n_copies``).

    Facts are duplicates if all ``key_columns`` match under null-safe equality. Facts with a null in a ``required``
    column are skipped, as they cannot be identified reliably. Only ids and SHA-256 digests are shuffled, never text
    columns, and groups are partially aggregated before the shuffle, so they can be of any size.
    """
    digest = unhex(sha2(to_json(struct(*key_columns)), 256)).alias("digest")
    digests_df = stage(facts_df.dropna(subset=list(required)).select(id_column, digest))
    groups_df = digests_df.groupBy("digest").agg(
        F.min(id_column).alias("kept_id"), count("*").alias("n_copies")
    )
    return stage(
        digests_df.join(stage(groups_df.where("n_copies > 1")), "digest").drop("digest")
    )
