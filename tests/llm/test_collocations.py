import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, lit

from jobmart.llm import phrase_counts
from jobmart.llm.collocations import mine_collocations, score_phrases, top_collocations
from jobmart.llm.multikey_sort import END_KEY, find_frequent_prefixes
from jobmart.llm.queries import phrase_collocations, reference_sql
from jobmart.operators.frames import create_small_df
from tests.llm.corpus import (
    TextGenerator,
    generate_nested_repeat_texts,
    run_reference_sql,
    get_sample_folder,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    None,
    "",
    " .,\n",
    "one",
    "New\tYORK  city; new York\vcity É é",
    "a\xa0b 𠀋 ｚ a\0b! a\xa0b ｚ",
    "la " * 40,
]


def table(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, rows, "lang string, text string").repartition(3)
    ).selectExpr("*", "1 AS group", "2 AS phrase", "3 AS count")


def generate_mixed_rows():
    generator = TextGenerator()
    rows = [
        (lang, text) for lang in (None, "und", "", "fr") for text in EDGE_CASE_TEXTS
    ] * 3
    rows += [("en", generator.prose(300)) for _ in range(30)] + [
        ("de", text) for text in generate_nested_repeat_texts(0, 20)
    ]
    return rows + [
        ("en", f"{generator.prose(5)} all rights are reserved {word}")
        for word in generator.words(50)
    ]


def count_ngrams_brute_force(rows, most_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + most_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def rank_collocations_brute_force(rows, min_count, limit):
    counts = count_ngrams_brute_force(rows, 4)
    scored = []
    frequent = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subphrase_pairs = [
        (key, (key[0], key[1][start:end]))
        for key in frequent
        for start in range(3)
        for end in range(2, 5)
    ]
    subsumed = {
        subphrase
        for phrase, subphrase in subphrase_pairs
        if subphrase != phrase and 100 * counts[phrase] >= 80 * counts[subphrase]
    }
    for lang, words in frequent.keys() - subsumed:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda part_counts: 2_000_000 * count // sum(part_counts)
        )
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                *weakest_split,
                counts[lang, ()],
                2_000_000 * count // sum(weakest_split),
            )
        )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return [row for row in ranked if row[1] <= limit]


@pytest.mark.parametrize("least_count", [1, 7, 60, 10**6])
def test_multikey_sort_counts_frequent_and_cross_bucket_prefixes(least_count):
    rng = np.random.default_rng(least_count)
    keys = rng.zipf(1.6, (3000, 4))
    weights = rng.integers(1, 4, 3000)
    keys[np.arange(4) >= rng.integers(1, 6, (3000, 1))] = END_KEY
    counts = Counter()
    for row, weight in zip(keys.tolist(), weights.tolist()):
        counts.update(
            {
                tuple(row[:length]): weight
                for length in range(1, 5)
                if END_KEY not in row[:length]
            }
        )
    actual = find_frequent_prefixes(
        keys, weights, (keys[:, 0] % 5 == 0) * 2, least_count
    )
    expected = [
        item
        for item in counts.items()
        if item[1] >= least_count or item[0][0] % 5 == 0 and len(item[0]) <= 2
    ]
    assert sorted(
        (tuple(keys[row, :length].tolist()), count)
        for row, length, count in zip(*actual)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("most_words", "least_count", "bucket_suffixes"),
    [(4, 3, 10**6), (4, 30, 40), (6, 1, 500)],
)
def test_phrase_counts_match_brute_force_for_any_bucket_size(
    spark, most_words, least_count, bucket_suffixes
):
    rows = generate_mixed_rows()
    group_col = coalesce("lang", lit("und"))
    actual_df = phrase_counts.count_phrases(
        table(spark, rows), group_col, most_words, least_count, bucket_suffixes
    )
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_ngrams_brute_force(rows, most_words).items()
        if count >= least_count or not words
    ]
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("limit", [5, 2000])
def test_ranking_matches_brute_force(spark, limit):
    actual_df = top_collocations(
        mine_collocations(
            table(spark, generate_mixed_rows()), least_count=3, bucket_suffixes=300
        ),
        limit,
    )
    assert_rows_equal(
        actual_df, rank_collocations_brute_force(generate_mixed_rows(), 3, limit)
    )


def test_sample_corpus_matches_reference_sql(spark):
    expected = run_reference_sql(
        reference_sql("phrase_collocations"), get_sample_folder()
    )
    assert_rows_equal(phrase_collocations(spark, get_sample_folder()), expected)
    assert len(expected) > 100


def test_hot_bigram_does_not_skew_buckets(spark):
    rows = [
        (
            "en",
            " ".join(f"of the w{doc_index}_{word_index}" for word_index in range(500)),
        )
        for doc_index in range(40)
    ]
    estimated_suffixes, hot_phrases = phrase_counts._sample_hot_phrases(
        create_small_df(spark, rows, "group string, text string"), 4, 1000
    )
    batch = pa.record_batch(list(map(list, zip(*rows))), ["group", "text"])
    bucket_sizes = [
        len(sizes)
        for sizes in phrase_counts._Suffixes(batch, 4).blocks(hot_phrases, 60, 0)[
            "sizes"
        ]
    ]
    assert (
        50_000 < estimated_suffixes < 70_000
        and sum(bucket_sizes) == 60_000
        and max(bucket_sizes) < 1300
    )


def test_scoring_handles_threshold_boundaries_ties_and_int64_overflow(spark):
    large_count = 4 * 10**18
    counts = {
        "": 2 * large_count,
        "a": 2 * large_count,
        "b": 2 * large_count - 1,
        "a b": large_count,
    }
    counts |= {"x": 100, "y": 100, "z": 90, "x y": 50, "y z": 40, "x y z": 32}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    scored_df = score_phrases(
        create_small_df(
            spark, rows, "lang string, phrase string, size int, count bigint"
        )
    )
    expected = [
        ("a b", large_count, 2 * large_count, 2 * large_count - 1, 500_000),
        ("x y", 50, 100, 100, 500_000),
    ]
    assert_rows_equal(
        scored_df.drop("lang", "n"), [*expected, ("x y z", 32, 100, 40, 457_142)]
    )


def test_counts_20_mb_text_without_truncation(spark):
    text = " ".join(f"u{index:012d} alpha omega" for index in range(800_000))
    actual_df = mine_collocations(table(spark, [("en", text)]))
    assert_rows_equal(
        actual_df,
        [("en", "alpha omega", 800_000, 800_000, 800_000, 2_400_000, 1_000_000)],
    )


@pytest.mark.parametrize("texts", [[], [None, "", "..."], ["too rare"]])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, tmp_path, texts):
    folder = write_corpus(tmp_path, documents=list(enumerate(texts)))
    assert phrase_collocations(spark, folder).collect() == []
