"""Theme extraction for review pros and cons, where a theme is a cluster of words about one topic.

Two words are linked if they co-occur significantly more often than chance, and do so *in either order*. This
separates topic vocabulary ("salaire, primes et mutuelle") from set phrases and filler, whose word order is fixed.
Only links confirmed by a common neighbour are clustered, by label propagation, so an ambiguous word does not merge
two themes. Single-word topics are detected with a French grammar heuristic: they start sentences, after an article.

No sampling is used and the result is deterministic. A ``stem`` is a word with its accents and plural suffix
removed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from jobmart.operators.frames import compute_fingerprint, union_all
from jobmart.operators.numbering import top_per_group
from jobmart.sources.workspace import stage

ARTICLES = ("le", "la", "les", "un", "une", "du", "des")

# Maximum distance between two co-occurring words in a sentence, measured after stop word removal.
COOCCURRENCE_WINDOW = 4
# A count is significant if it reaches this multiple of the expected count and exceeds it by this many standard deviations.
LEAST_LIFT, LEAST_DEVIATIONS = 1.5, 4
# A single-word theme must start at least this many sentences, and this share of the sentences that contain it.
LEAST_OPENINGS, LEAST_OPENING_SHARE = 3, 0.2

_OPENING_SUBJECT_PATTERN = (
    rf"(?U)^\W*+(?:il y a )?(?:(?:{'|'.join(ARTICLES)}) |l['’])([\p{{L}}\p{{M}}]++)"
)
# French accented letters and their unaccented forms. The trailing combining accents have no mapping and are removed.
_ACCENTED = "àâçéèêëîïôùûü\u0300\u0301\u0302\u0308\u0327"
_PLAIN = "aaceeeeiiouuu"
_SENTENCE_END_PATTERN = "[.!?;]"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]++"


def _stem(word: Column) -> Column:
    unaccented = translate(word, _ACCENTED, _PLAIN)
    return when(length(word) > 3, rtrim(unaccented, lit("sx"))).otherwise(unaccented)


def _significant_lift_condition(count: str, expected: str) -> str:
    return f"{count} >= greatest({LEAST_LIFT} * {expected}, {expected} + {LEAST_DEVIATIONS} * sqrt({expected} + 1))"


def split_sentences(
    texts: DataFrame, is_content_word: Callable[[Column], Column]
) -> DataFrame:
    """Explode lower-cased ``texte`` into one row per sentence, with its content ``words``, ``stems`` and ``subject``."""
    # Drop single letters, which are left over from elisions such as l' or d'.
    words = F.filter(
        split("sentence", _WORD_SEPARATOR_PATTERN),
        lambda word: (length(word) > 1) & is_content_word(word),
    )
    subject = regexp_extract("sentence", _OPENING_SUBJECT_PATTERN, 1)
    return (
        texts.withColumn("sentence", explode(split("texte", _SENTENCE_END_PATTERN)))
        .withColumns(
            {"words": array_except(words, lit(list(ARTICLES))), "subject": subject}
        )
        .withColumn("stems", transform("words", _stem))
        .drop("texte", "sentence")
    )


class ThemeModel:
    """Themes extracted from sentences, optionally restricted to the ``limit`` most frequent.

    ``members`` maps each ``stem`` that belongs to a theme to its ``theme``. A theme is named after its most frequent
    word, and a stem is displayed as its most frequent spelling, ``mot``.
    """

    def __init__(self, sentences: DataFrame, limit: int | None = None):
        spellings = sentences.select("subject", explode("words").alias("mot")).groupBy(
            "mot"
        )
        spellings = spellings.agg(
            F.count("*").alias("uses"), expr("count_if(mot = subject) AS openings")
        )
        stem_aggs = [
            "min_by(mot, struct(-uses, mot)) AS mot",
            "sum(uses) AS uses",
            "sum(openings) AS openings",
        ]
        self._stems = stage(
            spellings.groupBy(_stem(col("mot")).alias("stem")).agg(
                *map(expr, stem_aggs)
            )
        )
        self._pairs = _count_cooccurrences(sentences)

        is_frequent_subject = (
            f"openings >= greatest({LEAST_OPENINGS}, {LEAST_OPENING_SHARE} * uses)"
        )
        links = self._pairs.where(
            f"least(before, n - before) >= greatest(n / 10, 2) AND {_significant_lift_condition('n', 'expected')}"
        )
        labelled = self._stems.join(_propagate_labels(links), "stem", "left").where(
            f"label IS NOT NULL OR {is_frequent_subject}"
        )
        labelled = stage(labelled.withColumn("label", coalesce("label", "stem")))
        theme_name = expr("min_by(mot, struct(-uses, mot)) AS theme")
        themes = labelled.groupBy("label").agg(theme_name, F.sum("uses").alias("n"))
        if limit is not None:
            themes = themes.orderBy(desc("n"), "theme").limit(limit)
        self.members = stage(labelled.join(themes, "label"))

    def descriptions(self, limit: int) -> DataFrame:
        """Return each ``theme``'s most frequent words (``mots``) and most associated unthemed words (``contexte``)."""
        stem_themes = self.members.select("stem", "theme")
        neighbours = self._pairs.join(stem_themes, "stem").join(
            stem_themes.toDF("other", "its_theme"), "other", "left_anti"
        )
        totals = (F.sum(name).alias(name) for name in ("n", "expected"))
        neighbours = neighbours.groupBy("theme", col("other").alias("stem")).agg(
            *totals
        )
        context = neighbours.where(_significant_lift_condition("n", "expected")).join(
            self._stems, "stem"
        )

        def concat_top_words(words: DataFrame, weight: str, alias: str) -> DataFrame:
            top = top_per_group(
                words, ["theme"], [expr(weight).desc(), "mot"], limit
            ).groupBy("theme")
            return top.agg(
                array_join(
                    sort_array(collect_list(struct("position", "mot"))).mot, " "
                ).alias(alias)
            )

        return concat_top_words(self.members, "uses", "mots").join(
            concat_top_words(context, "n - expected", "contexte"), "theme", "left"
        )


def _count_cooccurrences(sentences: DataFrame) -> DataFrame:
    """Count how often ``stem`` co-occurs with ``other`` (``n``) and precedes it (``before``), with the ``expected`` n."""
    ordered_pairs = sentences.selectExpr("stems", "posexplode(stems) AS (place, stem)")
    ordered_pairs = ordered_pairs.selectExpr(
        "stem", f"explode(slice(stems, place + 2, {COOCCURRENCE_WINDOW})) AS other"
    )
    symmetrise_expr = "stack(2, stem, other, 1, other, stem, 0) AS (stem, other, first)"
    symmetric_pairs = ordered_pairs.where("stem != other").selectExpr(symmetrise_expr)
    pairs = stage(
        symmetric_pairs.groupBy("stem", "other").agg(
            F.count("*").alias("n"), F.sum("first").alias("before")
        )
    )
    marginals = stage(
        pairs.groupBy("stem").agg(F.sum("n").cast("double").alias("reach"))
    )
    total = marginals.agg(F.sum("reach")).first()[0] or 1
    pairs = pairs.join(marginals, "stem").join(
        marginals.toDF("other", "other_reach"), "other"
    )
    return pairs.withColumn("expected", expr("reach * other_reach") / total)


def _confirmed(links: DataFrame) -> DataFrame:
    """Keep the links whose target is also linked to one of the stem's highest-weighted neighbours.

    A function word has many mutually unrelated neighbours, so all of its links are dropped.
    """
    top_neighbours = top_per_group(
        links, ["stem"], [desc("weight"), "other"], COOCCURRENCE_WINDOW
    )
    top_neighbours = top_neighbours.selectExpr("stem", "other AS via")
    second_hop = links.selectExpr("stem AS via", "other")
    return (
        links.join(top_neighbours, "stem")
        .join(second_hop, ["via", "other"], "left_semi")
        .select(links.columns)
        .distinct()
    )


def _propagate_labels(links: DataFrame) -> DataFrame:
    """Iteratively assign each linked ``stem`` the ``label`` with the highest weight among itself and its neighbours.

    Iteration stops when a labelling repeats, which usually means it has converged. Stems whose labels oscillate
    are assigned the smallest label they take in the cycle.
    """
    # Integer weights keep the sums independent of aggregation order.
    links = _confirmed(
        stage(
            links.selectExpr(
                "stem", "other", "ceil(1e6 * n / sqrt(reach * other_reach)) AS weight"
            )
        )
    )
    links = stage(links.union(links.groupBy("stem").agg(col("stem"), F.max("weight"))))
    labels = links.where("stem = other").selectExpr("stem", "stem AS label")
    history = {}
    while (fingerprint := compute_fingerprint(labels)) not in history:
        history[fingerprint] = labels
        votes = links.join(labels.toDF("other", "label"), "other")
        votes = votes.groupBy("stem", "label").agg(F.sum("weight").alias("n"))
        labels = stage(
            votes.groupBy("stem").agg(expr("min_by(label, struct(-n, label)) AS label"))
        )
    cycle = list(history.values())[list(history).index(fingerprint) :]
    return union_all(cycle).groupBy("stem").agg(F.min("label").alias("label"))


def compute_theme_weights(counts: DataFrame, by: str) -> DataFrame:
    """Compute each theme's share of its group's texts (``poids``) and the ratio to its overall share (``indice``).

    ``counts`` holds ``nb_avis`` per ``colonne``, ``theme`` and group. Rows with a null theme hold the group totals.
    """

    def total_texts(*partition_columns: str) -> Column:
        return F.sum(when(isnull("theme"), col("nb_avis"))).over(
            Window.partitionBy("colonne", *partition_columns)
        )

    weight = col("nb_avis") / total_texts(by)
    overall_weight = (
        F.sum("nb_avis").over(Window.partitionBy("colonne", "theme")) / total_texts()
    )
    return counts.withColumns(
        {"poids": weight, "indice": weight / overall_weight}
    ).where(isnotnull("theme"))
