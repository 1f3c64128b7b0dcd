import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from jobmart.plans import company_reports, matching
from tests.brute_force.matching import components, score_if_similar
from tests.support import Lake, assert_rows_equal, result_of, utc, write_table


@result_of(matching.company_similar_pairs)
def test_similar_pairs(result, lake):
    expected = [
        (*pair, position)
        for position, pair in enumerate(lake.resolution.pairs(0.85), 1)
    ]
    assert_rows_equal(result, expected)


@result_of(matching.approx_company_similar_pairs)
def test_approximate_pairs_are_high_recall_subset_of_exact_pairs(result, lake):
    actual = list(map(tuple, result))
    expected = set(lake.resolution.pairs(0.85))
    missed = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert all(score < 1 for *_, score in missed)
    assert len(missed) <= math.ceil(0.05 * sum(score < 1 for *_, score in expected))


@result_of(matching.company_clusters)
def test_clusters(result, lake):
    resolution = lake.resolution
    names = {company_id: row[2] for company_id, row in resolution.companies.items()}
    members = [
        (company_id, cluster, resolution.kept(company_id))
        for company_id, cluster in resolution.cluster_of.items()
    ]
    expected = [
        (
            company_id,
            names[company_id],
            min(cluster),
            len(cluster),
            survivor_id,
            names[survivor_id],
            company_id != survivor_id,
        )
        for company_id, cluster, survivor_id in members
    ]
    assert_rows_equal(result, expected)


@result_of(matching.company_dedupe)
def test_dedupe_keeps_one_company_per_cluster_and_records_counts(result, lake):
    resolution = lake.resolution
    expected = [
        (*row, resolution.names[row[0]], resolution.unknowns[row[0]])
        for row in resolution.survivors()
    ]
    assert_rows_equal(result, expected)
    assert result.zone.table("d_entreprise").counts() == {
        "pairs": len(resolution.pairs(0.85)),
        "clusters": len(set(resolution.cluster_of.values())),
        "rows_removed": len(resolution.companies) - len(expected),
    }


def test_dedupe_is_idempotent(spark, awkward_lake, output):
    deduped_df = matching.company_dedupe(spark, awkward_lake.folder, output)
    assert_rows_equal(
        matching.company_dedupe(spark, output).select("id_entreprise"),
        deduped_df.select("id_entreprise"),
    )


def test_dedupe_with_approximate_search(spark, awkward_lake):
    survivors_df = matching.company_dedupe(
        spark, awkward_lake.folder, approximate=True
    ).select("id_entreprise")
    assert_rows_equal(
        survivors_df, [row[:1] for row in awkward_lake.resolution.survivors()]
    )


def test_dedupe_rejects_table_without_name_column(spark, tmp_path):
    spark.range(3).toDF("id_entreprise").write.parquet(
        f"{tmp_path}/d_entreprise.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns nom_entreprise"):
        matching.company_dedupe(spark, str(tmp_path))


def test_name_matching_depends_on_id_order(spark, tmp_path):
    companies = [
        (1, None, "tide", None),
        (2, None, "diet", None),
        (3, None, "wonk", None),
        (4, None, "kown", None),
    ]
    clusters_df = matching.company_clusters(
        spark, Lake.of(tmp_path, d_entreprise=companies).folder, threshold=0.5
    )
    assert_rows_equal(
        clusters_df.select("id_entreprise", "cluster_id"), [(3, 3), (4, 3)]
    )


@result_of(matching.company_threshold_sweep)
def test_threshold_sweep(result, lake):
    def compute_cluster_stats(threshold_pct):
        pairs = lake.resolution.pairs(threshold_pct / 100)
        sizes = [len(cluster) for cluster in components(pairs)]
        return (
            threshold_pct,
            len(pairs),
            len(sizes),
            sum(sizes) - len(sizes),
            max(sizes, default=0),
        )

    assert_rows_equal(result, map(compute_cluster_stats, (80, 85, 90, 95, 100)))


@result_of(matching.company_match_across_sources)
def test_employers_match_known_companies(result, lake):
    resolution = lake.resolution
    page_counts = Counter(
        record["entreprise"]
        for record in lake.records
        if record["key"][1] == "LINKEDIN_EMP"
    )

    def find_best_match(employer):
        normalized_name = re.sub(r"[\W_]+", " ", employer.lower()).strip()
        scores = {
            company_id: score_if_similar(name, normalized_name, 0.85)
            for company_id, name in resolution.names.items()
            if name
        }
        best_id = min(
            scores,
            key=lambda company_id: (
                -scores[company_id],
                resolution.unknowns[company_id],
                company_id,
            ),
            default=None,
        )
        return (best_id, scores[best_id]) if scores.get(best_id) else (None, None)

    expected = [
        (employer, count, *find_best_match(employer))
        for employer, count in page_counts.items()
        if employer
    ]
    assert_rows_equal(result, expected)


@result_of(matching.facts_company_remap)
def test_fact_remap_changes_only_company_id(result, lake):
    get_survivor_id = lake.resolution.kept
    expected = []
    for table_name, key_col in (("f_offres", "id_offre"), ("f_avis", "id_avis")):
        rows, updated_table = lake.dicts(table_name), result.zone.table(
            f"{table_name}_updated"
        )
        mappings = [
            (
                table_name,
                row[key_col],
                row["id_entreprise"],
                get_survivor_id(row["id_entreprise"]),
            )
            for row in rows
        ]
        expected += [(*mapping, mapping[2] != mapping[3]) for mapping in mappings]
        assert_rows_equal(
            updated_table.read(),
            [
                (
                    row | {"id_entreprise": get_survivor_id(row["id_entreprise"])}
                ).values()
                for row in rows
            ],
        )
        assert updated_table.counts() == {
            "ids_replaced": sum(mapping[2] != mapping[3] for mapping in mappings)
        }
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("file", ["f_avis.parquet", "f_avis.parquet/part.parquet"])
def test_in_place_remap_is_idempotent_and_skips_missing_fact_table(
    spark, tmp_path, file
):
    write_table(
        tmp_path / "d_entreprise.parquet",
        "d_entreprise",
        [(1, None, "Vertelune", None), (2, None, "VERTELUNE", "2")],
    )
    write_table(
        tmp_path / file, "f_avis", [(7, 1, None, "a", "b", "c", 1, utc(2020, 1, 1))]
    )

    assert_rows_equal(
        matching.facts_company_remap(spark, str(tmp_path), in_place=True),
        [("f_avis", 7, 1, 2, True)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/f_avis.parquet").select("id_entreprise"), [(2,)]
    )
    assert_rows_equal(
        matching.facts_company_remap(spark, str(tmp_path), in_place=True),
        [("f_avis", 7, 2, 2, False)],
    )


@result_of(company_reports.resolved_company_scorecard)
def test_scorecard(result, lake):
    resolution = lake.resolution
    ratings = dict(lake.rows("d_note"))
    offers = defaultdict(set)
    reviews = defaultdict(dict)
    for row in lake.dicts("f_offres"):
        offers[resolution.kept(row["id_entreprise"])].add(row["id_offre"])
    for row in lake.dicts("f_avis"):
        reviews[resolution.kept(row["id_entreprise"])][row["id_avis"]] = row["id_note"]

    def build_scorecard_row(company_id, name):
        rating_ids = [
            rating_id
            for rating_id in reviews[company_id].values()
            if rating_id in ratings
        ]
        means = [
            fmean(ratings[rating_id] for rating_id in ids) if rating_ids else None
            for ids in (set(rating_ids), rating_ids)
        ]
        counts = len(offers[company_id]), len(reviews[company_id])
        return (
            company_id,
            name,
            len(resolution.cluster_of.get(company_id, [company_id])),
            *counts,
            *means,
            math.prod(counts) or None,
        )

    expected = [build_scorecard_row(row[0], row[2]) for row in resolution.survivors()]
    assert_rows_equal(result, expected)
