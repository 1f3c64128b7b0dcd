"""Reporting model over the star schema: cleaned tables and the joins between them."""

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from jobmart.functions.dates import null_if_outside_calendar, parse_offer_date
from jobmart.operators import cleaning
from jobmart.operators.frames import (
    explode_variants,
    create_small_df,
    repartition_small_scan,
)
from jobmart.operators.ratings import with_company_ratings
from jobmart.operators.words import (
    BATCH,
    OPINION_COLUMNS,
    SPLIT,
    ReviewPartitioner,
    tokenise_for_word_cloud,
    repartition_into_batches,
    compute_review_task_count,
    split_words,
    build_excluded_words,
)
from jobmart.sources.zones import Zone

log = logging.getLogger(__name__)


def load_stop_words(zone: Zone) -> DataFrame:
    """Load the zone's stop words, falling back to Spark's built-in French list if the table is missing."""
    table = zone.table("stop_words")
    if table.exists():
        return table.read()
    log.warning("%s is missing: using Spark's French stop words", table.location)
    return create_small_df(
        zone.spark,
        [(word,) for word in StopWordsRemover.loadDefaultStopWords("french")],
        "mot string",
    )


class StarSchema:
    """A star schema stored in a folder. Raw tables are cleaned on read; a published release is read as is.

    Facts are left-joined to their dimensions, so a row with a null or orphaned foreign key appears in every report
    with a null label. No join hints are used: Spark broadcasts a dimension only if its measured size is small, and
    otherwise splits skewed partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.zone = Zone(spark, folder)

    def cleaned(
        self, df: DataFrame, clean_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``clean_fn`` to ``df``, unless the zone is a published release and therefore already cleaned."""
        return df if self.zone.cleaned else clean_fn(df)

    @cached_property
    def companies(self) -> DataFrame:
        return self.cleaned(
            self.zone.read("d_entreprise"), cleaning.clean_companies
        ).select(*cleaning.COMPANY_COLUMNS)

    @cached_property
    def rated_companies(self) -> DataFrame:
        return with_company_ratings(self.companies, self.reviews, self.notes)

    @cached_property
    def sectors(self) -> DataFrame:
        return self.cleaned(self.zone.read("d_secteur"), cleaning.with_default_sector)

    @cached_property
    def cities(self) -> DataFrame:
        return self.cleaned(self.zone.read("d_ville"), cleaning.clean_places)

    @cached_property
    def levels(self) -> DataFrame:
        return self.zone.read("d_type_poste")

    @cached_property
    def notes(self) -> DataFrame:
        return self.zone.read("d_note").select("id_note", "note")

    @cached_property
    def reviews(self) -> DataFrame:
        """The review fact table as stored, including repeated deliveries of the same review."""
        return self.zone.read("f_avis")

    @cached_property
    def offers(self) -> DataFrame:
        """The offer fact table as stored, including repeated deliveries of the same offer."""
        return self.zone.read("f_offres")

    @cached_property
    def clean_offers(self) -> DataFrame:
        return self.cleaned(repartition_small_scan(self.offers), cleaning.clean_offers)

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return self.cleaned(
            repartition_small_scan(self.reviews), cleaning.clean_reviews
        )

    def offers_with(
        self, *attributes: str, offers: DataFrame | None = None
    ) -> DataFrame:
        """Enrich offers with any of ``type_poste``, ``ville``, ``pays``, ``secteur`` and ``jour`` (calendar date)."""
        df = self.offers if offers is None else offers
        if "jour" in attributes:
            df = df.withColumn("jour", parse_offer_date("date_posted")).withColumn(
                "jour", null_if_outside_calendar(col("jour"))
            )
        if "type_poste" in attributes:
            df = df.join(self.levels, "id_type_poste", "left")
        if "ville" in attributes or "pays" in attributes:
            df = df.join(self.cities, "id_ville", "left")
        if "secteur" in attributes:
            df = self.with_sector(df)
        return df

    def with_sector(self, df: DataFrame) -> DataFrame:
        """Add the ``secteur`` label of each row's company."""
        with_sector_id = df.join(
            self.companies.select("id_entreprise", "id_secteur"),
            "id_entreprise",
            "left",
        )
        return with_sector_id.join(self.sectors, "id_secteur", "left").drop(
            "id_secteur"
        )

    def dated_reviews(self) -> DataFrame:
        """Return deduplicated reviews with their keys and calendar date, ``jour``."""
        distinct_reviews = self.reviews.select(
            "id_avis", "id_entreprise", "id_note", "date_publication"
        ).distinct()
        review_date = col("date_publication" if self.zone.cleaned else "jour")
        return self.cleaned(distinct_reviews, cleaning.read_review_dates).withColumn(
            "jour", null_if_outside_calendar(review_date)
        )

    def opinions(
        self,
        reviews: DataFrame,
        keep: Sequence[str] = (),
        groups: ReviewPartitioner | None = None,
    ) -> DataFrame:
        """Unpivot the pros and cons of each distinct, non-blank review into ``colonne`` and cleaned ``texte``.

        ``keep`` lists the columns to retain: review columns, or BATCH, the batch each review was assigned to. With
        ``groups``, it must include the partitioner's key and may include SPLIT.
        """
        non_blank_reviews = self.cleaned(
            reviews, lambda df: df.where(cleaning.has_content())
        )
        projected = non_blank_reviews.select(
            "id_avis",
            *(name for name in keep if name not in (BATCH, SPLIT)),
            *OPINION_COLUMNS
        )
        distinct_reviews = (
            groups.deal(projected)
            if groups
            else repartition_into_batches(projected, compute_review_task_count(reviews))
        ).distinct()
        texts = distinct_reviews.select(
            *keep,
            explode_variants(
                *(
                    {"colonne": lit(name), "texte": col(name)}
                    for name in OPINION_COLUMNS
                )
            )
        )
        return self.cleaned(
            texts, lambda df: cleaning.clean_review_texts(df, ["texte"])
        )

    def opinion_words(
        self,
        reviews: DataFrame | None = None,
        keep: Sequence[str] = (),
        groups: ReviewPartitioner | None = None,
    ) -> DataFrame:
        """Return one row per word cloud token (``mot``) in the ``opinions`` of ``reviews`` (default: all reviews)."""
        return self.words_of(
            self.opinions(self.reviews if reviews is None else reviews, keep, groups),
            keep,
        )

    def words_of(self, texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Tokenise precomputed ``opinions`` into the same rows as ``opinion_words``."""
        if self.zone.cleaned:
            return texts.select(
                *keep, "colonne", explode(split_words("texte")).alias("mot")
            ).where("mot != ''")
        words = texts.select(
            *keep, "colonne", explode(tokenise_for_word_cloud("texte")).alias("mot")
        )
        return words.join(
            build_excluded_words(load_stop_words(self.zone)), "mot", "left_anti"
        )
