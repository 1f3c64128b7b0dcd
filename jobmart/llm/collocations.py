"""Collocation mining: find phrases of strongly associated words, such as names, idioms and boilerplate.

A phrase's score is its minimum Dice coefficient over all splits into two parts.

Every word of every text is counted, and duplicate rows are not removed. Null and empty texts have no words. A very long
text uses about 200 bytes per word in its Python worker. An empty table yields no rows, and so does a language with no
frequent phrases. Columns other than the text and the language are ignored, regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    struct,
)

from jobmart.llm.bounded import broadcast_if_small
from jobmart.llm.phrase_counts import SUFFIXES_PER_BUCKET, count_phrases
from jobmart.operators.numbering import number_rows, top_per_group
from jobmart.sources.workspace import stage

UNKNOWN_LANGUAGE = "und"

# Each language's phrases are first ranked in this many hash buckets, so the final ranking sees only their top rows.
_RANKING_BUCKETS = 256


def mine_collocations(
    docs_df: DataFrame,
    lang: Column | str = "lang",
    most_words: int = 4,
    least_count: int = 30,
    subsumption_percent: int = 80,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Score all phrases of up to ``most_words`` words that occur at least ``least_count`` times in a language.

    A null language becomes 'und'. See ``count_phrases`` for how words and phrases are defined, and ``score_phrases``
    for the output.
    """
    language = coalesce(lang, lit(UNKNOWN_LANGUAGE))
    counts_df = stage(
        count_phrases(docs_df, language, most_words, least_count, bucket_suffixes)
    )
    return score_phrases(
        counts_df.withColumnRenamed("group", "lang"), subsumption_percent
    )


def score_phrases(counts_df: DataFrame, subsumption_percent: int = 80) -> DataFrame:
    """Score each multi-word ``phrase`` per ``lang``, returning its count ``a`` and the language's word count ``n``.

    ``score`` is the minimum of 2a / (l + r), in millionths and rounded down, over all splits into a prefix that occurs
    ``l`` times and a suffix that occurs ``r`` times. Ties go to the earliest split. The arithmetic is exact.
    A phrase is dropped if a single longer phrase accounts for at least ``subsumption_percent`` of its occurrences.
    """
    phrases_df = counts_df.where("size > 1").withColumnRenamed("count", "a")
    subphrases_df = (
        phrases_df.where("size > 2")
        .selectExpr(
            "lang",
            "a",
            "size",
            "split(phrase, ' ') AS words",
            "explode(sequence(2, size - 1)) AS length",
        )
        .selectExpr(
            "lang",
            "a",
            "words",
            "length",
            "explode(sequence(1, size - length + 1)) AS start",
        )
        .groupBy(
            "lang", array_join(F.slice("words", "start", "length"), " ").alias("phrase")
        )
        .agg(F.max("a").alias("longer"))
    )
    not_subsumed = f"100 * nvl(longer, 0) :: decimal(20) < {subsumption_percent} * a :: decimal(20)"
    splits_df = (
        phrases_df.join(subphrases_df, ["lang", "phrase"], "left")
        .where(not_subsumed)
        .withColumn("cut", expr("explode(sequence(1, size - 1))"))
        .withColumn("head", expr("substring_index(phrase, ' ', cut)"))
        .withColumn("tail", expr("substring_index(phrase, ' ', cut - size)"))
        .join(
            counts_df.selectExpr("lang", "phrase AS head", "count AS l"),
            ["lang", "head"],
        )
        .join(
            counts_df.selectExpr("lang", "phrase AS tail", "count AS r"),
            ["lang", "tail"],
        )
        .withColumn(
            "score", expr("2000000 * a :: decimal(20) div (l :: decimal(20) + r)")
        )
    )
    min_scores_df = splits_df.groupBy("lang", "phrase", "a").agg(
        F.min(struct("score", "cut", "l", "r")).alias("weakest")
    )
    totals_df = broadcast_if_small(
        counts_df.where("size = 0").selectExpr("lang", "count AS n")
    )
    return min_scores_df.join(totals_df, "lang").select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_collocations(collocations_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` collocations per language with their ``rank``: by score, then count, then UTF-8 bytes.

    The top rows of all buckets are ranked with a range-partitioned sort, which avoids a single task per language.
    """
    order = [desc("score"), desc("a"), "phrase"]
    bucketed_df = collocations_df.withColumn(
        "lot", pmod(F.hash("phrase"), lit(_RANKING_BUCKETS))
    )
    ranked_df = number_rows(
        top_per_group(bucketed_df, ["lang", "lot"], order, limit),
        order,
        "rank",
        within="lang",
    )
    return ranked_df.where(col("rank") <= limit).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
