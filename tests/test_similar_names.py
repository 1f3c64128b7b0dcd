from collections import Counter
from itertools import combinations, product
from random import Random
from string import ascii_lowercase

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobmart.functions.similarity import similarity, similarity_upper_bounds
from jobmart.operators import segment_borders
from jobmart.operators.frames import create_small_df
from jobmart.operators.segment_borders import Cut, measured_cuts
from jobmart.operators.similar_names import (
    build_index_signatures,
    likely_similar_names,
    similar_names,
    find_similar_names_between,
    build_probe_signatures,
)
from tests.brute_force import matching
from tests.support import assert_rows_equal

name_strategy = st.text("abc é𠀋", min_size=1, max_size=40)


def generate_misspellings(seed, alphabet, lengths, variants=6):
    """Generate groups of synthetic names, where each variant is a few random edits from the previous one."""
    rng, names = Random(seed), set()
    for length in lengths:
        letters = rng.choices(alphabet, k=length)
        for _ in range(variants):
            for _ in range(rng.randint(1, 1 + length // 10)):
                pos = rng.randint(0, len(letters))
                letters[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            names.add("".join(letters))
    return sorted(names - {""})


NAMES = generate_misspellings(
    1, "abcdé 𠀋", [*range(1, 24), 12, 12, 20, 20, 20, 70]
) + ["a" * size for size in (1, 9, 10, 300, 301)]


def make_names_df(spark, names):
    return create_small_df(spark, [(name,) for name in set(names)], "name string")


def score_qualifying_pairs(pairs, threshold):
    qualifying_pairs = [
        (a, b)
        for a, b in pairs
        if a != b
        and any(matching.score_if_similar(*p, threshold) for p in ((a, b), (b, a)))
    ]
    return [
        (a, b, matching.similarity(a, b), matching.similarity(b, a))
        for a, b in qualifying_pairs
    ]


def make_length_ordered_pairs(names):
    return combinations(sorted(set(names), key=lambda name: (len(name), name)), 2)


@given(name_strategy, name_strategy)
def test_similarity_equals_difflib(first, second):
    assert similarity(first, second) == matching.similarity(first, second)


@given(st.lists(st.tuples(name_strategy, name_strategy)))
def test_similarity_never_exceeds_upper_bound(pairs):
    upper_bounds = similarity_upper_bounds([a for a, _ in pairs], [b for _, b in pairs])
    assert all(
        max(similarity(a, b), similarity(b, a)) <= bound <= 1
        for (a, b), bound in zip(pairs, upper_bounds)
    )


@pytest.mark.parametrize(
    ("threshold", "tile_rows"),
    [(0.3, 2000), (0.6, 3), (0.8, 2), (0.85, 2000), (0.95, 2000), (1, 2000)],
)
def test_self_join_matches_brute_force(spark, threshold, tile_rows):
    assert_rows_equal(
        similar_names(make_names_df(spark, NAMES), threshold, tile_rows),
        score_qualifying_pairs(make_length_ordered_pairs(NAMES), threshold),
    )


@pytest.mark.parametrize("threshold", [0.6, 0.85, 1])
def test_adaptive_segmentation_matches_brute_force_without_broadcast(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(segment_borders, "MEASURED_NAMES", 12)
    monkeypatch.setattr("jobmart.operators.similar_names.MOST_BROADCAST_SIGNATURES", 0)
    names = generate_misspellings(3, "abcd", [*range(1, 21)] * 3)
    assert_rows_equal(
        similar_names(make_names_df(spark, names), threshold),
        score_qualifying_pairs(make_length_ordered_pairs(names), threshold),
    )


def test_self_join_matches_brute_force_with_random_segment_boundaries(
    spark, monkeypatch
):
    def make_random_cuts(_, names_by_size, threshold):
        equal_cuts = (Cut.equal(size, 1000, threshold) for size in names_by_size)
        inner_boundaries = (
            (size, Random(size).choices(range(size + 1), k=len(boundaries) - 2))
            for size, boundaries in equal_cuts
        )
        return [
            Cut(size, [0, *sorted(boundaries), size])
            for size, boundaries in inner_boundaries
        ]

    monkeypatch.setattr(
        "jobmart.operators.similar_names.measured_cuts", make_random_cuts
    )
    names = generate_misspellings(5, ascii_lowercase, [*range(3, 30)] * 4)
    assert_rows_equal(
        similar_names(make_names_df(spark, names), 0.8),
        score_qualifying_pairs(make_length_ordered_pairs(names), 0.8),
    )


def test_adaptive_segmentation_reduces_candidates_for_names_with_common_word(spark):
    rng = Random(6)
    names_df = make_names_df(
        spark,
        (
            "".join(rng.choices(ascii_lowercase, k=15)) + " services"
            for _ in range(1000)
        ),
    )
    names_df = names_df.selectExpr(
        "name", "24 AS size", "0 AS mask0", "0 AS mask1", "0 AS side", "0 AS sought"
    )

    def count_candidates(cuts):
        candidates_df = build_index_signatures(names_df, cuts).join(
            build_probe_signatures(names_df, cuts, 0.85), "signature"
        )
        return candidates_df.where("short_name != long_name").count()

    assert 20 * count_candidates(
        measured_cuts(names_df, {24: 1000}, 0.85)
    ) < count_candidates([Cut.equal(24, 1000, 0.85)])


def test_minhash_has_high_recall_for_each_typo_type_and_length(spark):
    rng, case_by_pair = Random(4), {}
    for length, _ in product(range(3, 13), range(150)):
        name = "".join(rng.sample(ascii_lowercase, length))
        pos = rng.randrange(length - 1)
        left, right = name[pos : pos + 2]
        replacements = {
            "swap": right + left,
            "insertion": f"{left}é{right}",
            "substitution": f"é{right}",
        }
        for typo_type, replacement in replacements.items():
            if score_qualifying_pairs(
                [(name, typo := name[:pos] + replacement + name[pos + 2 :])], 0.85
            ):
                case_by_pair[frozenset([name, typo])] = typo_type, length
    actual = likely_similar_names(
        make_names_df(spark, set().union(*case_by_pair))
    ).collect()
    hit_counts = Counter(case_by_pair.get(frozenset(row[:2])) for row in actual)
    expected_counts = Counter(case_by_pair.values())
    assert len(expected_counts) == 22 and all(
        hit_counts[case] >= 0.95 * count for case, count in expected_counts.items()
    )


def test_two_table_join_matches_brute_force(spark):
    left_names = set(NAMES[::2])
    right_names = set(NAMES[::3])
    actual_df = find_similar_names_between(
        make_names_df(spark, left_names), make_names_df(spark, right_names), 0.8
    )
    assert_rows_equal(
        actual_df, score_qualifying_pairs(product(left_names, right_names), 0.8)
    )


def test_minhash_has_high_recall_for_heavily_misspelled_names(spark):
    names = generate_misspellings(2, "abcdefghijklmnopqrstuvwxyz ", [*range(4, 34)] * 2)
    actual = {
        tuple(row)
        for row in likely_similar_names(make_names_df(spark, names)).collect()
    }
    expected = set(score_qualifying_pairs(make_length_ordered_pairs(names), 0.85))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 200


@pytest.mark.parametrize("threshold", [0, 85])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        similar_names(make_names_df(spark, NAMES), threshold)
