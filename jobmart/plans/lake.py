"""End-to-end data lake pipeline: saved pages, landing zone, descriptive metadata, raw star schema, production zone."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from jobmart.functions.companies import DEFAULT_SECTOR_ID
from jobmart.operators.frames import compute_fingerprint
from jobmart.operators.similar_names import DEFAULT_THRESHOLD
from jobmart.plans.ingestion import extract_pages
from jobmart.plans.model import StarSchema, load_stop_words
from jobmart.plans.publishing import publish
from jobmart.plans.star_build import build_star
from jobmart.sources.history import Commit, History
from jobmart.sources.landing_zone import LandingZone
from jobmart.sources.saved_pages import load_saved_pages
from jobmart.sources.workspace import new_run_folder
from jobmart.sources.zones import Zone

log = logging.getLogger(__name__)

# Folders of the zones downstream of the landing zone, relative to the lake root.
ZONE_FOLDERS = ("curated", "raw_star", "production")


def pages_to_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    approximate: bool = False,
) -> DataFrame:
    """Update the lake rooted at ``output`` from the saved pages in ``folder``. Returns an overview of its companies.

    Each stage is labelled with the version of its inputs and is skipped if they are unchanged. An interrupted run
    therefore resumes at the unfinished stage, and a run with no new pages or stop words is a no-op.
    """
    root = output or new_run_folder(spark, "lake")
    curated_path, raw_star_path, production_path = (
        f"{root}/{zone}" for zone in ZONE_FOLDERS
    )
    stop_words = load_stop_words(Zone(spark, folder))

    def extract_curated(label: str) -> None:
        extract_pages(spark, root, curated_path, label)

    def build_raw_star(label: str) -> None:
        build_star(
            Zone(spark, curated_path).read("metadata_descriptives"),
            raw_star_path,
            label,
        )

    def publish_release(label: str) -> None:
        raw_zone = Zone(spark, raw_star_path)
        publish(
            raw_zone,
            stop_words,
            production_path,
            threshold,
            approximate,
            _choose_default_sector_id(raw_zone),
            label,
        )

    landing_zone = LandingZone(spark, root)
    landing_zone.land(load_saved_pages(spark, folder))
    curated_commit = _run_stage(
        History(spark, curated_path),
        landing_zone.ledger.history.latest().token,
        extract_curated,
    )
    star_commit = _run_stage(
        History(spark, raw_star_path), curated_commit.token, build_raw_star
    )
    match_config = f"{'about' if approximate else 'at'}_{threshold:f}".replace(".", "_")
    _run_stage(
        History(spark, production_path),
        f"{star_commit.token}_{match_config}_{compute_fingerprint(stop_words)}",
        publish_release,
    )
    return _build_company_overview(StarSchema(spark, production_path))


def _run_stage(
    commit_log: History, input_version: str, build: Callable[[str], object]
) -> Commit:
    label = f"from_{input_version}"
    latest_commit = commit_log.latest()
    if latest_commit and latest_commit.label == label:
        log.info("%s is up to date", commit_log.location)
    else:
        build(label)
    return commit_log.latest()


def _choose_default_sector_id(raw_zone: Zone) -> int:
    """Return ``DEFAULT_SECTOR_ID``, or the maximum sector id plus one if an existing sector already uses it."""
    collision_count = count_if(col("id_secteur") == DEFAULT_SECTOR_ID)
    is_taken, max_id = (
        raw_zone.read("d_secteur").agg(collision_count, F.max("id_secteur")).first()
    )
    return max_id + 1 if is_taken else DEFAULT_SECTOR_ID


def _build_company_overview(star: StarSchema) -> DataFrame:
    offer_stats = star.offers.groupBy("id_entreprise").agg(
        count("*").alias("nb_offres"), F.max("date_posted").alias("last_offer")
    )
    review_counts = star.reviews.groupBy("id_entreprise").agg(
        count("*").alias("nb_avis")
    )
    return (
        star.companies.join(star.sectors, "id_secteur", "left")
        .join(offer_stats, "id_entreprise", "left")
        .join(review_counts, "id_entreprise", "left")
        .fillna(0, ["nb_offres", "nb_avis"])
        .select(
            "id_entreprise",
            "nom_entreprise",
            "categorie",
            "secteur",
            "nb_offres",
            "nb_avis",
            "last_offer",
        )
    )
