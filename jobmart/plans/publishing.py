"""Publish the production zone and the reporting model, each as a release that updates all its tables atomically."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, unix_date

from jobmart.functions.companies import DEFAULT_SECTOR_ID
from jobmart.operators import cleaning
from jobmart.operators.frames import (
    run_concurrently,
    explode_variants,
    create_small_df,
    repartition_small_scan,
    union_all,
)
from jobmart.operators.joins import broadcast_if_small
from jobmart.operators.periods import build_calendar
from jobmart.operators.ratings import with_company_ratings, with_score_stars
from jobmart.operators.resolution import (
    find_clusters,
    remap_companies,
    survivors,
    with_match_keys,
)
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.operators.words import remove_opinion_stop_words
from jobmart.plans.model import StarSchema
from jobmart.schemas import DIMENSION_KEYS, STAR_KEYS, column_types
from jobmart.sources.workspace import new_run_folder
from jobmart.sources.zones import Zone, new_release

# The model's many-to-one relationships: (table, foreign key) -> referenced dimension.
RELATIONSHIPS = {
    ("f_avis", "id_entreprise"): "d_entreprise",
    ("f_avis", "id_note"): "d_note",
    ("f_avis", "date_publication"): "d_calendrier",
    ("f_offres", "id_entreprise"): "d_entreprise",
    ("f_offres", "id_ville"): "d_ville",
    ("f_offres", "id_type_poste"): "d_type_poste",
    ("f_offres", "date_posted"): "d_calendrier",
    ("d_entreprise", "id_secteur"): "d_secteur",
}
MODEL_KEYS = DIMENSION_KEYS | {"d_calendrier": "date_jour"}


class IntegrityError(ValueError):
    """Raised when written tables fail an integrity check, which prevents their release from being published."""


class MergedCompanies(NamedTuple):
    """Result of company deduplication: the ``clusters``, the ``removed`` duplicates and the ``kept`` dimension rows."""

    clusters: DataFrame
    removed: DataFrame
    kept: DataFrame


def production_zone_publish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    approximate: bool = False,
    stop_words_folder: str | None = None,
) -> DataFrame:
    """Clean the raw star schema, merge similar companies and publish the seven tables. Return a summary row per table.

    Nothing is written unless every input exists with its required columns; ``stop_words`` may be in another folder.
    The previous release is retained, and stays current if this run is interrupted or fails validation.
    """
    stop_words = Zone(spark, stop_words_folder or folder).table("stop_words")
    stop_words.require_columns(["mot"])
    output_path = output or new_run_folder(spark, "production")
    return publish(
        Zone(spark, folder), stop_words.read(), output_path, threshold, approximate
    )


def publish(
    raw_zone: Zone,
    stop_words: DataFrame,
    output_path: str,
    threshold: float,
    approximate: bool,
    default_sector_id: int = DEFAULT_SECTOR_ID,
    label: str = "",
) -> DataFrame:
    """Write the production release of a raw star schema and return per-table statistics."""
    raw_tables = read_raw_star(raw_zone)
    input_counts = union_all(
        df.selectExpr(f"'{name}' AS name", "count(*)")
        for name, df in raw_tables.items()
    )
    with new_release(raw_zone.spark, output_path, label, cleaned=True) as release:
        write_tables = partial(
            add_production_tables,
            release,
            raw_tables,
            stop_words,
            threshold,
            approximate,
            default_sector_id,
        )
        merge_stats, rows_read = run_concurrently(
            raw_zone.spark, write_tables, input_counts.collect
        )
    summary_rows = [
        (name, n_read, release.counts[name], *merge_stats.get(name, (0, None)))
        for name, n_read in rows_read
    ]
    schema = "table_name string, rows_read bigint, rows_written bigint, n_remapped bigint, n_companies bigint"
    return create_small_df(raw_zone.spark, summary_rows, schema)


def read_raw_star(raw_zone: Zone) -> dict[str, DataFrame]:
    """Read the seven star schema tables after validating that each exists with its required columns."""
    required_columns = {
        name: [column for column in column_types(name) if column != "date_ingestion"]
        for name in STAR_KEYS
    }
    run_concurrently(
        raw_zone.spark,
        *(
            partial(raw_zone.table(name).require_columns, columns)
            for name, columns in required_columns.items()
        ),
    )
    return {name: raw_zone.read(name) for name in STAR_KEYS}


def merge_companies(
    given: DataFrame, threshold: float, approximate: bool, default_sector_id: int
) -> MergedCompanies:
    """Clean a raw company dimension and deduplicate it by clustering similar names."""
    companies = cleaning.clean_companies(given, default_sector_id)
    clusters = find_clusters(companies, threshold, approximate)
    removed = broadcast_if_small(clusters.where("removed"))
    return MergedCompanies(
        clusters, removed, survivors(with_match_keys(companies), clusters)
    )


def add_production_tables(
    release: Zone,
    given: Mapping[str, DataFrame],
    stop_words: DataFrame,
    threshold: float,
    approximate: bool,
    default_sector_id: int = DEFAULT_SECTOR_ID,
    merge: Callable[..., MergedCompanies] = merge_companies,
) -> dict[str, tuple[int, int]]:
    """Clean the raw tables in ``given``, merge similar companies and write the results to a release.

    Returns the remapped row count and the distinct company count for each table with company ids.
    """
    spark = release.spark
    lookups = {
        "d_ville": cleaning.clean_places(given["d_ville"]),
        "d_secteur": cleaning.with_default_sector(
            given["d_secteur"], default_sector_id
        ),
        "d_type_poste": given["d_type_poste"],
        "d_note": given["d_note"],
    }

    def clean_facts() -> dict[str, DataFrame]:
        reviews = remove_opinion_stop_words(
            cleaning.clean_reviews(repartition_small_scan(given["f_avis"])), stop_words
        )
        return {
            "f_avis": reviews,
            "f_offres": cleaning.clean_offers(
                repartition_small_scan(given["f_offres"])
            ),
        }

    # Company matching is a long chain of small stages, so run all independent work concurrently with it.
    lookup_writes = (partial(release.add, *table) for table in lookups.items())
    match_companies = partial(
        merge, given["d_entreprise"], threshold, approximate, default_sector_id
    )
    merged, facts, *_ = run_concurrently(
        spark, match_companies, clean_facts, *lookup_writes
    )
    *fact_stats, _ = run_concurrently(
        spark,
        *(
            partial(_write_remapped_fact, release, name, fact, merged)
            for name, fact in facts.items()
        ),
        partial(release.add, "d_entreprise", merged.kept),
    )
    return dict(zip(facts, fact_stats)) | {
        "d_entreprise": (0, release.counts["d_entreprise"])
    }


def _write_remapped_fact(
    release: Zone, name: str, fact: DataFrame, merged: MergedCompanies
) -> tuple[int, int]:
    """Write a fact table with remapped company ids and check that the stored data references no removed company.

    Returns the remapped row count and the distinct company count.
    """
    observation = Observation()
    remapped = remap_companies(fact, merged.removed).observe(
        observation, count_if("replaced").alias("replaced")
    )
    referenced_ids = (
        release.add(name, remapped.select(fact.columns))
        .select("id_entreprise")
        .distinct()
    )
    flagged_ids = referenced_ids.join(
        merged.clusters.select("id_entreprise", "removed"), "id_entreprise", "left"
    )
    n_companies, n_stale = flagged_ids.selectExpr(
        "count(id_entreprise)", "count_if(removed)"
    ).first()
    if n_stale:
        raise IntegrityError(f"{name} still points to {n_stale} removed companies")
    return observation.get["replaced"], n_companies


def semantic_model_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the typed reporting model with its calendar, ratings and stars. Return a summary row per relationship.

    Rows with orphan foreign keys stay in the model; a duplicate key in a dimension fails the refresh.
    Company ratings use only the reviews kept in the model, so their stars can be recomputed from its tables.
    """
    star = StarSchema(spark, folder)
    non_empty_reviews = star.cleaned(
        star.reviews, lambda reviews: reviews.where(cleaning.has_content())
    )
    table_builders = {
        "f_avis": lambda: star.clean_reviews,
        "f_offres": lambda: star.clean_offers,
        "d_entreprise": lambda: with_company_ratings(
            star.companies, non_empty_reviews, star.notes
        ),
        "d_ville": lambda: star.cities,
        "d_secteur": lambda: star.sectors,
        "d_type_poste": lambda: star.levels,
        "d_note": lambda: with_score_stars(star.notes),
        "d_calendrier": lambda: build_calendar(spark),
    }

    def write_table(model: Zone, name: str) -> None:
        model.add(name, table_builders[name]())

    with new_release(
        spark, output or new_run_folder(spark, "model"), cleaned=True
    ) as model:
        run_concurrently(
            spark, *(partial(write_table, model, name) for name in table_builders)
        )
        stats = {
            row.relationship: row
            for row in _compute_relationship_stats(model).collect()
        }
        if with_duplicate_keys := [
            name for name, row in stats.items() if row.repeated_keys
        ]:
            raise IntegrityError(
                f"the dimensions behind {', '.join(sorted(with_duplicate_keys))} have repeated keys"
            )
    relationship_names = [".".join(relationship) for relationship in RELATIONSHIPS]
    summary_rows = [
        stats[name][:-1] if name in stats else (name, 0, 0, 0, 0)
        for name in relationship_names
    ]
    schema = "relationship string, n_rows bigint, n_null bigint, n_unmatched bigint, n_unused bigint"
    return create_small_df(spark, summary_rows, schema)


def _compute_relationship_stats(model: Zone) -> DataFrame:
    """Compute referential integrity statistics, counting both sides of all relationships by key to avoid joins."""
    sides_by_table = defaultdict(list)
    for (table, column), dimension in RELATIONSHIPS.items():
        to_numeric = unix_date if dimension == "d_calendrier" else col
        for source, key, is_member in (
            (table, column, False),
            (dimension, MODEL_KEYS[dimension], True),
        ):
            side = {
                "relationship": lit(f"{table}.{column}"),
                "key": to_numeric(key).cast("bigint"),
            }
            sides_by_table[source].append(side | {"is_member": lit(is_member)})
    keys = union_all(
        model.read(table).select(explode_variants(*variants))
        for table, variants in sides_by_table.items()
    )
    key_counts = keys.groupBy("relationship", "key").agg(
        expr("count_if(NOT is_member) AS uses"), expr("count_if(is_member) AS members")
    )
    return key_counts.groupBy("relationship").agg(
        expr("sum(uses) AS n_rows"),
        expr("sum(if(key IS NULL, uses, 0)) AS n_null"),
        expr("sum(if(key IS NOT NULL AND members = 0, uses, 0)) AS n_unmatched"),
        expr("sum(if(uses = 0, members, 0)) AS n_unused"),
        expr("count_if(members > 1) AS repeated_keys"),
    )
