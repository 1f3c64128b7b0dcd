"""Score document quality from text features and site-level priors.

A logistic regression on text statistics gives each document's evidence, a log likelihood ratio. The prior comes from a
hierarchical model: a path's fraction of good documents varies around its host's, and a host's around the corpus mean.
The variances are estimated from all documents by the method of moments (empirical Bayes). A site with few documents is
therefore shrunk towards its parent, and if sites do not differ, they have no effect on the score.

Texts are never truncated, and each needs tens of times its size in Python worker memory. An empty input table yields
no rows. Extra columns are ignored or passed through, regardless of their names.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    lower,
    nvl,
    regexp_extract,
    tanh,
    xxhash64,
)

from jobmart.llm.batches import matrix_to_list_array, from_lists, apply_text_udf
from jobmart.llm.bounded import broadcast_if_small, sample_labelled_docs, anti_join_keys
from jobmart.llm.learners import base_rate, log_odds, fit_logistic_regression
from jobmart.llm.words import CharacterArray, Words
from jobmart.sources.workspace import stage

FEATURES = (
    "letters",
    "capitals",
    "digits",
    "symbols",
    "words_with_symbols",
    "words_without_letters",
    "short_words",
    "word_length",
    "stutters",
    "repeated_trigrams",
    "length",
)

# Bounds on a parent's prior strength, as a pseudo-count of documents. At the upper bound, sites are treated as equal.
_LEAST_STRENGTH, _MOST_STRENGTH = 1.0, 1e6
# Caps the confidence of the site prior, in either direction, before the text evidence is applied.
_MAX_PRIOR = 0.99
_PROSE_PUNCTUATION = ".,;:'’\"()-"


def _word_statistics(words: pa.Array) -> list[np.ndarray]:
    """Return each word's length, followed by its contribution to each of the first seven FEATURES."""
    characters = CharacterArray(words)
    predicates = (np.strings.isalpha, np.strings.isupper, np.strings.isdigit)
    letters, capitals, digits = (
        characters.count(predicate(characters.all)) for predicate in predicates
    )
    symbols = (
        characters.lengths
        - letters
        - digits
        - characters.count(characters.among(_PROSE_PUNCTUATION))
    )
    is_short = (letters > 0) & (letters < 4)
    return [
        characters.lengths,
        letters,
        capitals,
        digits,
        symbols,
        symbols > 0,
        letters == 0,
        is_short,
    ]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of FEATURES per text, each roughly in [0, 1]. ``length`` is 0 only for a text with no words."""
    words = Words.of(texts)
    char_counts, *totals = (
        words.sums(values[words.codes]) for values in _word_statistics(words.distinct)
    )
    word_counts = np.maximum(words.counts, 1)
    text_indices = words.owners()
    adjacent_repeats = (words.codes == np.roll(words.codes, -1)) & (
        words.remaining() > 1
    )
    trigrams = np.sort(
        text_indices.view(np.uint64) << 40
        | words.ngram_hashes(words.codes.view(np.uint64) + 1, 3) >> 24
    )
    return np.column_stack(
        [
            *(total / np.maximum(char_counts, 1) for total in totals[:4]),
            *(total / word_counts for total in totals[4:]),
            np.log1p(char_counts / word_counts) / 3,
            words.sums(adjacent_repeats) / word_counts,
            words.sums(np.diff(trigrams, prepend=~trigrams[:1]) == 0) / word_counts,
            np.log1p(words.counts) / 10,
        ]
    )


class TextClassifier(NamedTuple):
    """Document-level model: ``weights`` for FEATURES plus an intercept, and the fraction of positive labels."""

    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_training_rows: int = 50_000,
    ) -> "TextClassifier":
        """Train on at most ``max_training_rows`` labelled documents. With none, the evidence is neutral for all texts."""
        features = apply_text_udf(
            lambda texts: matrix_to_list_array(extract_text_features(texts)),
            "array<double>",
            "text",
        )
        sample = (
            sample_labelled_docs(docs, labels, label_col, max_training_rows)
            .select(features, "label")
            .toArrow()
        )
        feature_matrix = from_lists(sample[0])[0].reshape(-1, len(FEATURES))
        targets = sample[1].to_numpy()
        return cls(fit_logistic_regression(feature_matrix, targets), base_rate(targets))

    def evidence(self, text: Column | str = "text") -> Column:
        """Return the good-to-bad log likelihood ratio of a whole text, or null if it is null or has no words."""
        weights = self.weights

        def compute_evidence(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            return pa.array(
                (features * weights[:-1]).sum(axis=1) + weights[-1],
                mask=features[:, -1] == 0,
            )

        return apply_text_udf(compute_evidence, "double", text)


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host (lowercased, without ``www.``) and the first directory of its path.

    The scheme is optional. Missing parts are returned as empty strings, as are both parts of a null URL.
    """
    url = coalesce(url, lit(""))
    url_pattern = r"(?i)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"
    return lower(regexp_extract(url, url_pattern, 1)), regexp_extract(
        url, url_pattern, 2
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    url: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (probability of being good), ``keep`` and ``with_site_priors`` columns.

    A text that is null or has no words scores 0 and does not affect its site's prior. Rows without a URL are treated
    as one site. Duplicate rows get the same score, and the threshold is inclusive.
    """
    host, path = parse_site(url)
    evidence = classifier.evidence().alias("evidence")
    evidence_df = stage(
        docs.select(
            "doc_id",
            xxhash64(host).alias("host"),
            xxhash64(path).alias("path"),
            evidence,
        )
    )
    scored = with_site_priors(evidence_df, classifier.base_rate)
    detail_cols = ["evidence", "text_score", "host_quality", "path_quality", "prior"]
    return scored.select(
        "doc_id", "score", (col("score") >= threshold).alias("keep"), *detail_cols
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    url: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all their columns. Ids may be null or duplicated."""
    join_key = xxhash64("doc_id", "text", url)
    scores = score_quality(
        docs.select(join_key, "text", url).toDF("doc_id", "text", "url"),
        classifier,
        "url",
        threshold,
    )
    return anti_join_keys(docs, join_key, scores.where(~col("keep")).select("doc_id"))


def with_site_priors(df: DataFrame, positive_rate: float) -> DataFrame:
    """Combine each row's ``evidence`` with a prior estimated from the other rows of its ``host`` and ``path``.

    Adds ``text_score`` (the text-only probability given ``positive_rate``), the posterior means ``host_quality`` and
    ``path_quality``, the row's leave-one-out ``prior``, and the posterior ``score``.
    """
    df = df.withColumn(
        "text_score", _sigmoid(col("evidence") + log_odds(positive_rate))
    )
    agg_exprs = [
        "count(text_score) AS n",
        "sum(text_score) AS good",
        "sum(text_score * text_score) AS squares",
    ]
    paths = stage(df.groupBy("host", "path").agg(*map(expr, agg_exprs)).where("n > 0"))
    within_variance, path_strength = _estimate_path_variance(paths)

    # A path's weight saturates at path_strength, so that one large path cannot dominate its host's estimate.
    paths = paths.withColumn(
        "weight", col("n") * path_strength / (col("n") + path_strength)
    )
    paths = paths.withColumn("credit", expr("weight * good / n"))
    hosts = stage(
        paths.groupBy("host").agg(
            F.sum("weight").alias("host_weight"), F.sum("credit").alias("host_credit")
        )
    )
    global_mean, host_strength = _estimate_host_prior(
        hosts, within_variance, positive_rate
    )

    def posterior_mean(
        sum_expr: str,
        count_expr: str,
        prior_mean: Column | float,
        strength: Column | float,
    ) -> Column:
        return (expr(sum_expr) + strength * prior_mean) / (expr(count_expr) + strength)

    sites = paths.join(broadcast_if_small(hosts), "host").select(
        *("host", "path", "n", "good"),
        posterior_mean("host_credit", "host_weight", global_mean, host_strength).alias(
            "host_quality"
        ),
        posterior_mean(
            "host_credit - credit", "host_weight - weight", global_mean, host_strength
        ).alias("other_paths"),
        # Add the variance of a path around its host to the variance of the host estimate itself.
        (
            1 / (1 / path_strength + 1 / (expr("host_weight - weight") + host_strength))
        ).alias("strength"),
    )
    parent_prior = col("other_paths"), col("strength")
    prior = posterior_mean(
        "good - nvl(text_score, 0)", "n - int(text_score IS NOT NULL)", *parent_prior
    )
    df = df.join(
        broadcast_if_small(stage(sites)), ["host", "path"], "left"
    ).withColumns(
        {
            "path_quality": posterior_mean("good", "n", *parent_prior),
            "prior": least(
                greatest(nvl(prior, lit(global_mean)), lit(1 - _MAX_PRIOR)),
                lit(_MAX_PRIOR),
            ),
        }
    )
    # Round off floating-point error in the sums, which depends on how the rows were partitioned.
    score = F.round(_sigmoid(expr("evidence + ln(prior / (1 - prior))")), 9)
    return df.withColumn("score", nvl(score, lit(0.0))).drop(
        "n", "good", "other_paths", "strength"
    )


def _sigmoid(logit: Column) -> Column:
    return (1 + tanh(logit / 2)) / 2


def _sum_terms(df: DataFrame, *terms: str) -> list[float]:
    return [
        total or 0.0
        for total in df.agg(*(expr(f"sum(double({term}))") for term in terms)).first()
    ]


def _prior_strength(within_variance: float, excess_ss: float, weight: float) -> float:
    """Return a parent's pseudo-count: the ratio of within-group to between-group variance."""
    return (
        float(
            np.clip(
                within_variance * weight / excess_ss, _LEAST_STRENGTH, _MOST_STRENGTH
            )
        )
        if excess_ss > 1e-9
        else _MOST_STRENGTH
    )


def _estimate_path_variance(paths: DataFrame) -> tuple[float, float]:
    """Estimate the within-path variance of document scores, and the strength of a host as the prior for its paths."""
    agg_exprs = [
        "count(*) AS k",
        "sum(n) AS n",
        "sum(good) AS good",
        "sum(squares) AS squares",
    ]
    agg_exprs += [
        "sum(good * good / n) AS explained",
        "sum(double(n) * n) AS n_squared",
    ]
    hosts = paths.groupBy("host").agg(*map(expr, agg_exprs))
    within_ss, within_dof, between_ss, between_dof, weight = _sum_terms(
        hosts,
        "squares - explained",
        "n - k",
        "explained - good * good / n",
        "k - 1",
        "n - n_squared / n",
    )
    # If no path has two documents, attribute all variance to documents: 0.25 is the maximum variance of a probability.
    within_variance = max(within_ss, 0) / within_dof if within_dof else 0.25
    return within_variance, _prior_strength(
        within_variance, between_ss - within_variance * between_dof, weight
    )


def _estimate_host_prior(
    hosts: DataFrame, within_variance: float, default_mean: float
) -> tuple[float, float]:
    """Estimate the mean host quality, and its strength as the prior for each host."""
    num_hosts, weight, weighted_sum, explained_ss, weight_squared = _sum_terms(
        hosts,
        "1",
        "host_weight",
        "host_credit",
        "host_credit * host_credit / host_weight",
        "host_weight * host_weight",
    )
    if num_hosts < 2:
        return (weighted_sum + default_mean) / (weight + 1), _MOST_STRENGTH
    strength = _prior_strength(
        within_variance,
        explained_ss - weighted_sum**2 / weight - within_variance * (num_hosts - 1),
        weight - weight_squared / weight,
    )
    # Cap each host's weight so that one very large host cannot dominate the mean.
    capped_terms = (
        f"host_{name} * {strength!r}D / (host_weight + {strength!r}D)"
        for name in ("credit", "weight")
    )
    weighted_sum, weight = _sum_terms(hosts, *capped_terms)
    return (weighted_sum + default_mean) / (weight + 1), strength
