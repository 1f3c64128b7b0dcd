import re
import unicodedata
from collections import Counter
from random import Random

from jobmart.operators import themes
from jobmart.operators.frames import create_small_df
from jobmart.operators.words import NULL_PLACEHOLDERS
from jobmart.plans.word_reports import free_review_themes, review_themes
from tests.support import Lake, assert_rows_equal, result_of, utc

# Synthetic topics. The word "tickets" belongs to two of them.
TOPICS = [
    "salaire prime paie bonus mutuelle tickets".split(),
    "cantine repas café menu dessert tickets".split(),
    "train parking trajet métro vélo navette".split(),
]
FILLER_PHRASES = [
    "pour être honnête",
    "en fin d'année",
    "le lundi matin",
    "malgré tout",
]


def stem(word):
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", word)
        if not unicodedata.combining(char)
    )
    return unaccented.rstrip("sx") if len(word) > 3 else unaccented


@result_of(review_themes)
def test_weights_reflect_share_of_reviews_mentioning_each_theme(result, lake):
    theme_by_stem = {
        stem(word): row.theme for row in result for word in row.mots.split()
    }
    sectors = dict(lake.expected("sector_default_member"))
    sector_by_company = {
        row[0]: sectors.get(row[1]) for row in lake.expected("company_dimension_clean")
    }
    text_counts, mention_counts = Counter(), Counter()
    for *_, cons, pros, company in set(lake.expected("reviews_clean")):
        for column, text in (("avantage", pros), ("inconvenient", cons)):
            if text and text not in NULL_PLACEHOLDERS:
                text_counts[column, sector_by_company.get(company)] += 1
                words = re.findall(
                    r"(?:[^\W\d_]|[\N{COMBINING GRAVE ACCENT}-\N{COMBINING TILDE}])+",
                    text.lower(),
                )
                mentioned_themes = {
                    theme_by_stem[word]
                    for word in map(stem, words)
                    if word in theme_by_stem
                }
                mention_counts.update(
                    (column, theme, sector_by_company.get(company))
                    for theme in mentioned_themes
                )

    def build_expected_row(column, theme, sector):
        weight = mention_counts[column, theme, sector] / text_counts[column, sector]
        total_mentions = sum(
            count for key, count in mention_counts.items() if key[:2] == (column, theme)
        )
        total_texts = sum(
            count for key, count in text_counts.items() if key[0] == column
        )
        return (
            column,
            theme,
            sector,
            mention_counts[column, theme, sector],
            weight,
            weight * total_texts / total_mentions,
        )

    assert_rows_equal(
        [row[:2] + row[4:] for row in result],
        [build_expected_row(*key) for key in mention_counts],
    )
    assert bool(result) == bool(text_counts)


def test_detects_known_themes_despite_frequent_filler_phrases(spark, tmp_path):
    rng = Random(0)

    def generate_complaint(sector):
        word_samples = [
            rng.sample(words, 3) for words in (TOPICS[sector], rng.choice(TOPICS))
        ]
        sentences = [
            f"{a}, {b} et {c} : vraiment {rng.choice(['cher', 'flou', 'lent'])}"
            for a, b, c in word_samples
        ]
        sentences += [
            rng.choice(["L'horaire reste flou", "Les horaires varient"]),
            "Voir le projet",
        ]
        return " ".join(
            f"{sentence} {rng.choice(FILLER_PHRASES)}." for sentence in sentences
        )

    lake = Lake.of(
        tmp_path,
        f_avis_libres=[
            (
                n,
                1,
                None,
                "avis",
                generate_complaint(n % 3),
                None,
                n % 3,
                utc(2022, 1, 1),
            )
            for n in range(900)
        ],
        d_entreprise=[(n, str(n), "x", None) for n in range(3)],
        d_secteur=enumerate("012"),
        stop_words=[("et",), ("en",), ("pour",)],
    )
    actual = free_review_themes(spark, lake.folder).collect()
    expected_topics = [frozenset(words) - {"tickets"} for words in TOPICS]
    stems_by_theme = {
        row.theme: frozenset(map(stem, row.mots.split())) - {"ticket"} for row in actual
    }
    assert set(stems_by_theme.values()) == {
        frozenset(map(stem, words)) for words in [*expected_topics, ["horaire"]]
    }
    assert all(
        row.theme in TOPICS[int(row.secteur)] and row.poids > 0.9
        for row in actual
        if row.indice > 1.3
    )
    assert sum(row.indice > 1.3 for row in actual) == 3


def test_reports_small_sector_theme_alongside_more_frequent_themes(spark, tmp_path):
    # Synthetic single-word topics.
    common_topics = [
        f"sujet{first}{second}" for first in "abcdef" for second in "abcdefghij"
    ]
    cons = [(f"Le {topic}.", 0) for topic in common_topics] * 5 + [
        ("La cantine.", 1)
    ] * 3
    reviews = [
        (n, 1, None, "avis", text, None, sector, utc(2022, 1, 1))
        for n, (text, sector) in enumerate(cons)
    ]
    lake = Lake.of(
        tmp_path,
        f_avis=reviews,
        f_avis_libres=reviews,
        d_entreprise=[(n, str(n), "x", None) for n in range(2)],
        d_secteur=enumerate("01"),
        stop_words=[("et",)],
    )
    expected = [(topic, "0", 5, 1 / 60) for topic in common_topics] + [
        ("cantine", "1", 3, 1.0)
    ]
    for report in (review_themes, free_review_themes):
        assert_rows_equal(
            report(spark, lake.folder).select("theme", "secteur", "nb_avis", "poids"),
            expected,
        )


def test_label_propagation_runs_until_convergence(spark, monkeypatch):
    """Edge weights decrease along the chain, so a label propagates only one hop per iteration."""
    monkeypatch.setattr(themes, "_confirmed", lambda edges_df: edges_df)
    chain = [
        (src, dst, 100 - 10 * i, 1.0, 1.0)
        for i, (src, dst) in enumerate(zip("abcdef", "bcdefg"))
    ]
    edges = chain + [(dst, src, *rest) for src, dst, *rest in chain]
    edges = create_small_df(
        spark,
        edges,
        "stem string, other string, n bigint, reach double, other_reach double",
    )
    assert_rows_equal(
        themes._propagate_labels(edges), [(word, "a") for word in "abcdefg"]
    )
