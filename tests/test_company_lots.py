from random import Random
from string import ascii_lowercase

import pytest

from jobmart.operators import segment_borders, similar_names
from jobmart.operators.frames import create_small_df
from jobmart.plans import company_lots
from jobmart.plans.company_lots import company_dedupe_incremental, merge_company_batch
from jobmart.schemas import SCHEMAS
from jobmart.sources.history import History
from jobmart.sources.zones import Zone
from tests.brute_force.matching import similarity
from tests.support import (
    Lake,
    assert_rows_equal,
    result_of,
    sum_shuffle_metric,
    stopping_at,
)
from tests.test_similar_names import (
    make_names_df,
    generate_misspellings,
    score_qualifying_pairs,
    make_length_ordered_pairs,
)


@result_of(company_dedupe_incremental)
def test_incremental_clusters_match_full_recompute_after_each_batch(
    result, lake, tmp_path
):
    existing_rows = {row[0]: (*row, 0) for row in lake.rows("d_entreprise")}
    rows_by_id = {row[0]: row for row in lake.rows("new_companies")} | existing_rows
    resolution_by_batch = {
        batch_id: Lake.of(
            tmp_path / str(batch_id),
            d_entreprise=[row[:4] for row in rows_by_id.values() if row[4] <= batch_id],
        ).resolution
        for batch_id in {0} | {row[4] for row in rows_by_id.values()}
    }
    final_resolution = resolution_by_batch[max(resolution_by_batch)]

    def build_expected_row(company_id):
        cluster, (_, _, name, _, batch_id) = (
            final_resolution.cluster_of.get(company_id, [company_id]),
            rows_by_id[company_id],
        )
        return (
            company_id,
            batch_id,
            name,
            min(cluster),
            len(cluster),
            final_resolution.kept(company_id),
            resolution_by_batch[batch_id].kept(company_id),
        )

    assert_rows_equal(result, map(build_expected_row, final_resolution.companies))
    assert_rows_equal(result.zone.read("d_entreprise"), final_resolution.survivors())


def test_new_company_merges_two_clusters_exactly_once_across_retries(spark, output):
    def merge_batch(batch_id, *companies, **options):
        merge_company_batch(
            create_small_df(spark, companies, SCHEMAS["d_entreprise"]),
            output,
            batch_id,
            **options,
        )

    linking_company = (3, None, "abcdefghijklmnXY", "De 1 à 50 employés")
    merge_batch(
        0, (1, None, "abcdefghijklmnop", None), (2, None, "VWcdefghijklmnXY", None)
    )
    with stopping_at("v000002"):
        merge_batch(1, linking_company)
    assert Zone(spark, output).read("company_mapping").isEmpty()
    merge_batch(1, linking_company)
    merge_batch(1, linking_company)
    assert_rows_equal(Zone(spark, output).read("company_mapping"), [(1, 3), (2, 3)])
    assert len(History(spark, output).commits()) == 2
    with pytest.raises(ValueError, match="threshold"):
        merge_batch(2, linking_company, threshold=0.9)


def test_existing_names_are_not_compared_with_each_other(spark):
    existing_df, new_df = (
        create_small_df(
            spark, [(f"vertelune {suffix}",) for suffix in suffixes], "name string"
        )
        for suffixes in ("bd", "ae")
    )
    matches_df = similar_names.find_similar_to_new_names(
        existing_df, new_df
    ).selectExpr("right(name_a, 1) || right(name_b, 1)")
    assert_rows_equal(matches_df, zip(["ab", "ad", "ae", "be", "de"]))


def test_large_batch_does_not_shuffle_lookups_for_existing_names(spark, monkeypatch):
    monkeypatch.setattr(similar_names, "MOST_BROADCAST_SIGNATURES", 0)
    rng = Random(3)
    names = ["".join(rng.choices(ascii_lowercase, k=20 + i % 10)) for i in range(1200)]
    pairs = [
        (names[0][1:], names[0]),
        (names[1], names[1] + "s"),
        (names[-1][1:], names[-1]),
    ]
    batch_names = [*names[1000:], pairs[0][0], pairs[1][1], pairs[2][0]]
    existing_df, new_df = (
        create_small_df(spark, list(zip(values)), "name string")
        for values in (names[:1000], batch_names)
    )
    matches_df = similar_names.find_similar_to_new_names(existing_df, new_df).select(
        "name_a", "name_b"
    )
    assert_rows_equal(matches_df.collect(), pairs)
    assert 0 < sum_shuffle_metric(matches_df, "shuffleRecordsWritten") < 15 * len(names)


def test_segment_boundaries_are_recomputed_only_when_name_count_doubles(
    spark, output, monkeypatch
):
    original_top_per_group = segment_borders.top_per_group
    sample_calls = []
    rng = Random(4)
    monkeypatch.setattr(
        segment_borders,
        "top_per_group",
        lambda *args: sample_calls.append(args) or original_top_per_group(*args),
    )
    monkeypatch.setattr(segment_borders, "MEASURED_NAMES", 12)
    monkeypatch.setattr(company_lots, "LOTS_PER_REWRITE", 0)
    names = ["".join(rng.choices(ascii_lowercase, k=12)) for _ in range(40)]
    batches = [
        enumerate(names[:20]),
        [(100, names[3][1:])],
        [*enumerate(names[20:], 20), (101, names[5][:-1])],
    ]
    for batch_id, (companies, expected_calls) in enumerate(zip(batches, [1, 1, 2])):
        rows = [(company_id, None, name, None) for company_id, name in companies]
        merge_company_batch(
            create_small_df(spark, rows, SCHEMAS["d_entreprise"]), output, batch_id
        )
        assert len(sample_calls) == expected_calls
    assert_rows_equal(Zone(spark, output).read("company_mapping"), [(100, 3), (101, 5)])


def test_boundaries_cached_at_higher_threshold_find_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(segment_borders, "MEASURED_NAMES", 12)
    names = generate_misspellings(8, ascii_lowercase, [12, 13] * 8)
    cache = segment_borders.CutCache()
    for threshold in (0.9, 0.7, 0.7):
        matches_df = similar_names.similar_names(
            make_names_df(spark, names), threshold, kept=cache
        )
        assert_rows_equal(
            matches_df,
            score_qualifying_pairs(make_length_ordered_pairs(names), threshold),
        )
        assert cache.measured


def test_batch_writes_only_affected_clusters(spark, output, monkeypatch):
    def merge_batch(batch_id, *companies):
        merge_company_batch(
            create_small_df(spark, companies, SCHEMAS["d_entreprise"]), output, batch_id
        )
        return Zone(spark, output)

    monkeypatch.setattr(company_lots, "LOTS_PER_REWRITE", 1)
    merge_batch(
        0,
        *((i, None, "abcdefghij"[i // 3] * 12 + "xyz"[i % 3], None) for i in range(30)),
    )
    zone = merge_batch(
        1,
        (40, None, "b" * 12, "De 1 à 50 employés"),
        (41, None, "Vertelune", None),
        (42, "1", None, None),
    )
    written_df = Zone(spark, zone.folder).read("companies")
    written_df = written_df.select(
        "id_entreprise", "cluster_id", "kept_id", "first_kept_id"
    )
    assert_rows_equal(
        written_df,
        [
            (3, 3, 40, 3),
            (4, 3, 40, 3),
            (5, 3, 40, 3),
            (40, 3, 40, 40),
            (41,) * 4,
            (42,) * 4,
        ],
    )
    survivor_ids = {*range(0, 30, 3), 40, 41, 42} - {3}
    assert_rows_equal(
        zone.read("d_entreprise").select("id_entreprise"), zip(survivor_ids)
    )

    zone = merge_batch(2, (-1, None, "VERTELUNE", None))
    assert len(zone.earlier) == 1 and zone.counts["companies"] == 2
    assert_rows_equal(
        zone.read("d_entreprise").select("id_entreprise"), zip(survivor_ids ^ {41, -1})
    )


def test_later_batch_matches_pair_with_asymmetric_similarity(spark, output):
    name_a, name_b = "aaaaabaa", "aabaaaba"
    assert similarity(name_a, name_b) >= 0.85 > similarity(name_b, name_a)
    for batch_id, names, expected_mapping in [
        (0, {1: name_a, 0: name_b}, []),
        (1, {2: name_b}, [(1, 0), (2, 0)]),
    ]:
        rows = [(company_id, None, name, None) for company_id, name in names.items()]
        merge_company_batch(
            create_small_df(spark, rows, SCHEMAS["d_entreprise"]), output, batch_id
        )
        assert_rows_equal(Zone(spark, output).read("company_mapping"), expected_mapping)
