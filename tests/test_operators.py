from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from jobmart.functions.numbers import format_percent
from jobmart.operators.components import connected_components
from jobmart.operators.frames import run_concurrently, create_small_df
from jobmart.operators.joins import tiled_join
from jobmart.operators.numbering import number_rows, rank_few, rank_many
from jobmart.operators.words import MAX_STOP_WORDS, make_stop_word_filter
from tests.brute_force.matching import components
from tests.support import assert_rows_equal


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing so that small inputs span several partitions, as large ones do."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def test_row_numbers_are_contiguous_across_partitions_and_restart_per_group(
    spark, many_partitions
):
    rows = [
        ("abbbb"[value % 5], value) for value in Random(0).sample(range(10**6), 2000)
    ]
    df = create_small_df(spark, rows, "kind string, value bigint")

    numbered_df = number_rows(df, [desc("value")], "number", after=5_000_000_000)
    assert numbered_df.rdd.getNumPartitions() == 7
    assert_rows_equal(
        numbered_df,
        [
            (*row, n)
            for n, row in enumerate(
                sorted(rows, key=lambda row: -row[1]), 5_000_000_001
            )
        ],
    )
    expected_by_kind = [
        (*row, n)
        for kind in "ab"
        for n, row in enumerate(sorted(row for row in rows if row[0] == kind), 1)
    ]
    assert_rows_equal(
        number_rows(df, ["value"], "number", within="kind"), expected_by_kind
    )


@pytest.mark.parametrize("rank", [rank_few, rank_many])
def test_ties_share_a_rank(spark, rank):
    counts_df = create_small_df(
        spark, [("a", 5), ("b", 9), ("c", 5), (None, 1)], "label string, n bigint"
    )
    ranked_df = rank(counts_df, "n").select("label", "rank", "total", "largest")
    assert_rows_equal(
        ranked_df, [("b", 1, 20, 9), ("a", 2, 20, 9), ("c", 2, 20, 9), (None, 4, 20, 9)]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, many_partitions):
    rng = Random(0)
    chain = rng.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 1300))]
    edges += [
        (rng.randrange(2**40, 2**40 + 300), rng.randrange(2**40, 2**40 + 300))
        for _ in range(170)
    ]
    edges += [edges[0], (7000, 7000)]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), links_per_merge=50
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for component in components(edges)
            for node in component
            if node != min(component)
        ],
    )


def test_tiled_join_splits_skewed_key_across_tasks(spark, many_partitions):
    keys = ["hot"] * 60 + ["warm"] * 11 + ["cold", "cold", None]
    left_df = create_small_df(spark, list(enumerate(keys)), "a bigint, key string")
    joined_df = tiled_join(
        left_df,
        left_df.toDF("b", "key"),
        "key",
        expr("a < b"),
        most_rows_per_key=60,
        tile_rows=10,
    )

    expected = [
        (left_key, a, b)
        for a, left_key in enumerate(keys)
        for b, right_key in enumerate(keys)
        if a < b and left_key == right_key
    ]
    assert_rows_equal(joined_df.select("key", "a", "b"), expected)
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(expected) / 2


def test_rejects_oversized_stop_word_table(spark):
    with pytest.raises(ValueError, match="stop words"):
        make_stop_word_filter(
            spark.range(MAX_STOP_WORDS + 1).selectExpr("string(id) AS mot")
        )


def test_percentages_round_half_away_from_zero(spark):
    cases = [
        (1, 200, "1 %"),
        (-1, 200, "-1 %"),
        (29, 200, "15 %"),
        (-1, 201, "0 %"),
        (-7, 7, "-100 %"),
        (1, None, None),
    ]
    df = create_small_df(spark, cases, "part bigint, whole bigint")
    assert_rows_equal(
        df.withColumn("text", format_percent(col("part"), col("whole"))), cases
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
