"""Tests for the shuffle volume of the similarity threshold sweep. All company names are synthetic."""

from random import Random
from string import ascii_lowercase

from jobmart.operators import resolution
from jobmart.operators.cleaning import clean_companies
from jobmart.operators.frames import create_small_df
from jobmart.operators.similar_names import similar_names
from jobmart.plans.matching import company_threshold_sweep
from jobmart.schemas import SCHEMAS
from jobmart.sources.workspace import stage
from tests.support import Lake, assert_rows_equal, sum_shuffle_metric
from tests.test_similar_names import make_names_df, score_qualifying_pairs


def generate_dissimilar_names(count):
    rng = Random(count)
    return [
        "".join(rng.choices(ascii_lowercase + "é𠀋", k=20 + i % 10))
        for i in range(count)
    ]


def test_shuffles_about_one_record_per_name_regardless_of_tile_count(spark):
    names = generate_dissimilar_names(2000)
    pairs = [(names[0], names[0] + "\0"), (names[1][1:], names[1])]
    actual_df = similar_names(make_names_df(spark, [*names, *pairs[0], *pairs[1]]), 0.8)
    assert_rows_equal(actual_df.collect(), score_qualifying_pairs(pairs, 0.8))
    assert 0 < sum_shuffle_metric(actual_df, "shuffleRecordsWritten") < 1.1 * len(names)


def test_clustering_does_not_shuffle_unmatched_names(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    names = generate_dissimilar_names(1000)
    rows = [
        (company_id, None, name, None)
        for company_id, name in enumerate([*names, names[0], names[0][1:], names[1]])
    ]
    matcher = resolution.CompanyMatcher(
        clean_companies(create_small_df(spark, rows, SCHEMAS["d_entreprise"]))
    )
    edges_df = stage(matcher.edges(matcher.links(0.8)))
    cluster_sizes_df = resolution.compute_cluster_sizes(
        stage(matcher.nodes(edges_df)), edges_df, 0.9
    )
    assert sorted(size for (size,) in cluster_sizes_df.collect()) == [1] * 998 + [2, 3]
    assert 0 < sum_shuffle_metric(cluster_sizes_df, "shuffleRecordsWritten") < 10


def test_sweep_applies_asymmetric_similarity_in_row_order(spark, tmp_path):
    first, second = "aaaaabaa", "aabaaaba"
    forward = [first, second]
    backward = [name.replace("a", "c").replace("b", "d") for name in (second, first)]
    bidirectional = [
        name.replace("a", "e").replace("b", "f") for name in (second, first, second)
    ]
    rows = [
        (company_id, None, name, None)
        for company_id, name in enumerate(forward + backward + bidirectional)
    ]
    sweep_df = company_threshold_sweep(
        spark, Lake.of(tmp_path, d_entreprise=rows).folder, (60, 85, 100)
    )
    assert_rows_equal(sweep_df, [(60, 5, 3, 4, 3), (85, 3, 2, 3, 3), (100, 1, 1, 1, 2)])
