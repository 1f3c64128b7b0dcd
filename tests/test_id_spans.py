from random import Random

import pytest

from jobmart.operators.frames import create_small_df
from jobmart.operators.joins import compute_covering_ranges, filter_by_ids
from jobmart.sources.history import UPSERT
from jobmart.sources.zones import Zone, new_release
from tests.support import assert_rows_equal


def make_ids_df(spark, values):
    return create_small_df(spark, list(zip(values)), "cluster_id bigint")


def test_covering_ranges_exclude_largest_gaps(spark):
    assert compute_covering_ranges(
        make_ids_df(spark, [900, 1, 3, 3, None, 50, 58, 2]), 3
    ) == [(1, 3), (50, 58), (900, 900)]


@pytest.mark.parametrize(
    "sought",
    [
        [],
        [None],
        [7, 7],
        [-(2**63), -1, 0, 2**63 - 1],
        Random(0).sample(range(-9000, 9000), 500),
    ],
)
def test_filter_by_ids_matches_semi_join(spark, sought):
    stored_ids = [None, -(2**63), 2**63 - 1, 7, *range(-5000, 5000)]
    lookup_ids = set(sought) - {None}
    filtered_df = filter_by_ids(
        make_ids_df(spark, stored_ids), make_ids_df(spark, sought)
    )
    assert_rows_equal(
        filtered_df, [(value,) for value in stored_ids if value in lookup_ids]
    )


def test_filter_by_ids_skips_data_between_distant_cluster_ids(spark, settings, output):
    settings(
        {"spark.sql.adaptive.enabled": "false", "parquet.page.row.count.limit": "1000"}
    )
    members_df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "id - id % 2 AS cluster_id"
    )
    with new_release(spark, output) as release:
        release.add("members", members_df)
    with new_release(spark, output, kind=UPSERT) as release:
        release.keys = {"members": ["id"]}
        release.add(
            "members",
            create_small_df(spark, [(500, 4), (5, 0)], "id bigint, cluster_id bigint"),
        )

    filtered_df = filter_by_ids(
        Zone(spark, output).read("members"), make_ids_df(spark, [4, 99_990])
    )
    assert sorted(row.id for row in filtered_df.collect()) == [4, 500, 99_990, 99_991]
    leaves = filtered_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    assert (
        0 < sum(scan.metrics().apply("numOutputRows").value() for scan in scans) < 3000
    )
