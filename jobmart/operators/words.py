"""Tokenisation, stop word removal and word counts for the word clouds of review pros and cons."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    desc,
    isnotnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    split,
    when,
)

from jobmart.functions.text import Text, or_empty, replace_literals
from jobmart.operators.frames import create_small_df, compute_task_count
from jobmart.operators.numbering import top_per_group
from jobmart.sources.workspace import stage

OPINION_COLUMNS = ("avantage", "inconvenient")
WORD_CLOUD_SIZE = 50

# Null markers written by spreadsheets and data frame libraries. Matched against the whole value.
NULL_PLACEHOLDERS = (
    "null",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "<NA>",
    "NaN",
    "nan",
    "None",
)
# Phrases removed wherever they occur in the text.
FILLER_PHRASES = ("il y a", "l'")
# Review-specific stop words, applied in addition to the stop word table.
EXTRA_STOP_WORDS = ("telques", "telque", "assez", "être", "chez")

# Stop words are inlined in the query plan. A language has a few hundred, so a table this large is the wrong input.
MAX_STOP_WORDS = 50_000

# Spark sizes tasks by compressed input, but word counts take about 20 times that space. Reviews are therefore
# partitioned by row count instead, in batches that each stay in one partition and are identified by the BATCH column.
REVIEWS_PER_TASK = 50_000
BATCHES_PER_TASK = 16
BATCH = "_batch"
# Flag column: true for reviews whose group is too large for one batch.
SPLIT = "_split"


def tokenise_for_word_cloud(text_column: str) -> Column:
    """Split a cleaned review text into lower-case tokens, removing punctuation and digits.

    The array still contains stop words, and an empty string wherever a token was removed entirely.
    """
    text = or_empty(
        when(~col(text_column).isin(*NULL_PLACEHOLDERS), lower(text_column))
    )
    return split_words(
        regexp_replace(
            replace_literals(text, FILLER_PHRASES, " "), r"[\p{Punct}\p{Nd}]", ""
        )
    )


def split_words(text: Text) -> Column:
    return split(text, " ")


def build_excluded_words(stop_words: DataFrame) -> DataFrame:
    """Return every ``mot`` to exclude: the stop words, ``EXTRA_STOP_WORDS`` and the empty string."""
    extra_words = create_small_df(
        stop_words.sparkSession,
        [(word,) for word in ("", *EXTRA_STOP_WORDS)],
        "mot string",
    )
    return stop_words.select("mot").dropna().union(extra_words)


def make_stop_word_filter(stop_words: DataFrame) -> Callable[[Column], Column]:
    """Return a predicate that rejects the words from ``build_excluded_words``, to filter arrays without exploding them."""
    excluded_rows = (
        build_excluded_words(stop_words).coalesce(1).take(MAX_STOP_WORDS + 1)
    )
    if len(excluded_rows) > MAX_STOP_WORDS:
        raise ValueError(f"a list of stop words may have at most {MAX_STOP_WORDS} rows")
    literals = [lit(word) for word in sorted({row.mot for row in excluded_rows})]
    return lambda word: ~word.isin(literals)


def remove_opinion_stop_words(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from the pros and cons of cleaned reviews, preserving word order and all other columns."""
    is_content_word = make_stop_word_filter(stop_words)
    return reviews.withColumns(
        {
            name: array_join(
                F.filter(tokenise_for_word_cloud(name), is_content_word), " "
            )
            for name in OPINION_COLUMNS
        }
    )


def compute_review_task_count(reviews: DataFrame, weight: str | None = None) -> int:
    """Return the number of tasks to use for counting words. If given, ``weight`` is the number of reviews per row."""
    return compute_task_count(reviews, REVIEWS_PER_TASK, weight)


def repartition_into_batches(
    reviews: DataFrame, num_tasks: int, keys: Sequence[str] = ("id_avis",)
) -> DataFrame:
    """Add the BATCH column and repartition by it into ``num_tasks`` partitions. Rows with equal ``keys`` share a batch."""
    return reviews.withColumn(
        BATCH, pmod(F.hash(*keys), BATCHES_PER_TASK * num_tasks)
    ).repartition(num_tasks, BATCH)


class ReviewPartitioner:
    """Co-locates reviews with the same ``key`` in one batch, so their words are counted and ranked without a shuffle.

    ``sizes`` holds the review ``count`` per key. Groups larger than a batch are salted into batch-sized parts and
    flagged SPLIT; their partial counts must still be summed. Spark decides whether to broadcast the list of those groups.
    """

    def __init__(self, sizes: DataFrame, key: str, num_tasks: int):
        num_parts = ceil(col("count") * BATCHES_PER_TASK / REVIEWS_PER_TASK)
        self.large = stage(
            sizes.select(col(key).alias("_large"), num_parts.alias("_parts")).where(
                "_parts > 1"
            )
        )
        self.key, self.tasks = key, num_tasks

    def deal(self, reviews: DataFrame) -> DataFrame:
        """Repartition into batches by group and add the SPLIT column. Duplicates of a review stay in the same part."""
        joined = reviews.join(
            self.large, col(self.key).eqNullSafe(col("_large")), "left"
        )
        salted = joined.withColumns(
            {SPLIT: isnotnull("_parts"), "_part": pmod(F.hash("id_avis"), "_parts")}
        )
        return repartition_into_batches(salted, self.tasks, [self.key, "_part"]).select(
            *reviews.columns, SPLIT, BATCH
        )


def count_words(
    words: DataFrame, group_columns: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Return the count ``n`` of each ``mot`` per group, given one row per occurrence.

    If the number of groups grows with the number of reviews, pass ``num_tasks`` from ``compute_review_task_count``
    and keep the BATCH column. Each batch is then pre-aggregated locally, to avoid skew from frequent words, and the
    partial counts are summed in ``num_tasks`` tasks.
    """
    keys = [*group_columns, "mot"]
    if num_tasks is None:
        return words.groupBy(keys).agg(count("*").alias("n"))
    return (
        words.groupBy(BATCH, *keys)
        .count()
        .repartition(num_tasks, *keys)
        .groupBy(keys)
        .agg(F.sum("count").alias("n"))
    )


def get_top_words(
    words: DataFrame,
    group_columns: Sequence[str],
    limit: int = WORD_CLOUD_SIZE,
    num_tasks: int | None = None,
) -> DataFrame:
    """Return each group's ``limit`` most frequent words with their count ``n``. See ``count_words`` for other arguments."""
    counts = count_words(words, group_columns, num_tasks)
    return top_per_group(counts, group_columns, [desc("n"), "mot"], limit).select(
        *group_columns, "position", "mot", "n"
    )
