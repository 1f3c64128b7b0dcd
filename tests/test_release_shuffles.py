"""Check shuffle behavior when publishing a release whose tables are too large to broadcast."""

from random import Random
from string import ascii_lowercase

import pytest

from jobmart.operators import joins, name_tiles
from jobmart.operators.differences import diff_tables
from jobmart.operators.frames import create_small_df
from jobmart.operators.similar_names import similar_names
from jobmart.plans.publishing import production_zone_publish
from jobmart.sources.workspace import stage
from jobmart.sources.zones import Zone
from tests.support import assert_rows_equal, sum_shuffle_metric
from tests.test_plans_at_scale import get_executed_plan
from tests.test_similar_names import (
    NAMES,
    make_names_df,
    score_qualifying_pairs,
    make_length_ordered_pairs,
)


@pytest.fixture(autouse=True)
def no_broadcast_by_size(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_names_are_not_shuffled_once_per_lookup(spark, monkeypatch):
    monkeypatch.setattr("jobmart.operators.similar_names.MOST_BROADCAST_SIGNATURES", 0)
    rng = Random(1)
    names = ["".join(rng.choices(ascii_lowercase, k=20 + i % 10)) for i in range(1000)]
    pairs_df = similar_names(make_names_df(spark, [*names, names[0] + "s"]))
    assert_rows_equal(
        pairs_df.collect(), score_qualifying_pairs([(names[0], names[0] + "s")], 0.85)
    )
    assert 0 < sum_shuffle_metric(pairs_df, "shuffleRecordsWritten") < 15 * len(names)


@pytest.mark.parametrize("most_broadcast", [0, 2_000_000])
def test_finds_all_pairs_when_length_groups_exceed_tile_limit(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(
        "jobmart.operators.similar_names.MOST_BROADCAST_SIGNATURES", most_broadcast
    )
    monkeypatch.setattr("jobmart.operators.similar_names.MOST_TILE_ROWS", 2)
    assert_rows_equal(
        similar_names(make_names_df(spark, NAMES), 0.8, 2),
        score_qualifying_pairs(make_length_ordered_pairs(NAMES), 0.8),
    )


def test_finds_all_pairs_when_tile_spans_multiple_chunks(spark):
    rng = Random(2)
    names = [
        "groupe " + "".join(rng.choices(ascii_lowercase, k=20))
        for _ in range(name_tiles._CHUNK_SIZE // 20)
    ]
    pairs = [
        (name[:index] + name[index + 1 :], name)
        for name in names
        for index in [rng.randrange(27)]
    ]
    pairs_df = similar_names(
        make_names_df(spark, [name for pair in pairs for name in pair])
    )
    assert_rows_equal(pairs_df.select("name_a", "name_b"), pairs)


def test_diff_does_not_shuffle_text_of_unchanged_rows(spark):
    before_df = stage(
        spark.range(2000).selectExpr(
            "id", "repeat(sha(string(id)), 25) AS text", "0 AS note"
        )
    )
    after_df = before_df.selectExpr("id", "text", "int(id = 7) AS note")
    diff_df = diff_tables({"t": before_df}, {"t": after_df}, {"t": "id"})
    assert_rows_equal(diff_df.collect(), [("t", 7, "changed", 1, 1, "note")])
    assert 0 < sum_shuffle_metric(diff_df, "dataSize") < 50_000


def test_filter_by_keys_has_no_false_positives_with_saturated_bitmap(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "_BITMAP_BITS", 1)
    rows = [(name, row_id) for name in ("a", "b", None) for row_id in (1, 2, None)]
    schema = "name string, id bigint"
    keys = [("a", 1), ("a", 1), ("b", None), (None, 2)]
    assert_rows_equal(
        joins.filter_by_keys(
            create_small_df(spark, rows, schema), create_small_df(spark, keys, schema)
        ),
        set(keys),
    )


def test_company_remap_does_not_shuffle_facts(spark, awkward_lake, output, monkeypatch):
    original_add, plans = Zone.add, {}

    def add_and_capture_plan(zone, name, df):
        plans[name] = get_executed_plan(df)
        return original_add(zone, name, df)

    monkeypatch.setattr(Zone, "add", add_and_capture_plan)
    production_zone_publish(spark, awkward_lake.folder, output)
    assert "hashpartitioning" not in plans["f_avis"] + plans["f_offres"]
