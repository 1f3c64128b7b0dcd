"""At low thresholds, short segments and unselective character masks produce many dissimilar candidate pairs."""

from random import Random
from string import ascii_lowercase

from jobmart.operators.similar_names import similar_names
from tests.support import assert_rows_equal, sum_shuffle_metric
from tests.test_similar_names import (
    make_names_df,
    generate_misspellings,
    score_qualifying_pairs,
    make_length_ordered_pairs,
)


def test_shuffle_scales_with_name_count_not_candidate_pairs(spark):
    def count_shuffle_records(num_names):
        rng = Random(num_names)
        anagrams = [
            "union des " + "".join(rng.sample(ascii_lowercase * 3, 78))
            for _ in range(num_names)
        ]
        pair = anagrams[0][:-1], anagrams[0]
        pairs_df = similar_names(make_names_df(spark, [*anagrams, *pair]), 0.8)
        assert_rows_equal(pairs_df.collect(), score_qualifying_pairs([pair], 0.8))
        return sum_shuffle_metric(pairs_df, "shuffleRecordsWritten")

    assert 0 < count_shuffle_records(300) <= 3 * count_shuffle_records(100)


def test_finds_all_pairs_for_long_names_near_threshold(spark):
    names = generate_misspellings(
        7, "abcdefghiéè 𠀋", [61, 63, 64, 125, 127, 190, 252], variants=9
    )
    assert_rows_equal(
        similar_names(make_names_df(spark, names), 0.8),
        score_qualifying_pairs(make_length_ordered_pairs(names), 0.8),
    )
