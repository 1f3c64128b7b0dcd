import re

from jobmart.operators.frames import create_small_df
from jobmart.sources import tables
from jobmart.sources.key_ranges import MOST_RANGES, RANGE_BITS, RangePartitionedTable
from jobmart.streaming.pages import stream_eav_assemble
from tests.support import assert_rows_equal, write_table

RANGE_WIDTH = 1 << RANGE_BITS


def get_scanned_ranges(df):
    return {int(re.search("id_range=([0-9]+)", path)[1]) for path in df.inputFiles()}


def test_batch_with_old_and_new_ids_scans_only_two_partitions(
    spark, tmp_path, output, monkeypatch
):
    def process_batch(file_name, lines):
        rows = [
            (line_no, page_id, "GLASSDOOR_SOC", "ville", value)
            for line_no, page_id, value in lines
        ]
        write_table(
            tmp_path / "metadata_descriptives.parquet" / file_name,
            "metadata_descriptives",
            rows,
        )
        return stream_eav_assemble(spark, str(tmp_path), output).select(
            "object_id", "ville"
        )

    def spy_rows_for(table, batch):
        scanned_ranges.append(get_scanned_ranges(df := original_rows_for(table, batch)))
        return df

    scanned_ranges = []
    original_rows_for = RangePartitionedTable.rows_for
    monkeypatch.setattr(RangePartitionedTable, "rows_for", spy_rows_for)
    process_batch(
        "history.parquet", [(10 + i, i * RANGE_WIDTH, "Havre") for i in range(12)]
    )
    records_df = process_batch(
        "late.parquet", [(1, 0, "Le"), (99, 11 * RANGE_WIDTH + 1, "Lyon")]
    )
    assert scanned_ranges == [set(range(12)), {0, 11}]
    assert_rows_equal(
        records_df,
        [
            (0, "Le Havre"),
            (11 * RANGE_WIDTH + 1, "Lyon"),
            *((n * RANGE_WIDTH, "Havre") for n in range(1, 12)),
        ],
    )


def test_range_partitioning_survives_upserts_and_compaction_with_extreme_ids(
    spark, output, monkeypatch
):
    def make_df(values):
        return create_small_df(spark, list(values.items()), "id bigint, label string")

    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)
    table = RangePartitionedTable(spark, output, "id", "id bigint, label string")
    expected = {}
    assert table.rows_for(make_df({1: None})).isEmpty()
    batches = (
        {1: "a", -1: "b", MOST_RANGES * RANGE_WIDTH: "c"},
        {1: "d", RANGE_WIDTH: "e"},
        {},
        {2**63 - 1: "f", RANGE_WIDTH: "g"},
    )
    for changes in batches:
        table.upsert(make_df(changes), ["id"])
        expected |= changes
    assert_rows_equal(tables.Table(spark, output).read(), expected.items())
    assert_rows_equal(
        table.rows_for(make_df(dict.fromkeys([1, -1, 2]))), [(1, "d"), (-1, "b")]
    )
    assert_rows_equal(
        matched_df := table.rows_for(make_df({RANGE_WIDTH: None})), [(RANGE_WIDTH, "g")]
    )
    assert (
        get_scanned_ranges(matched_df) == {1}
        and table.rows_for(make_df({7 * RANGE_WIDTH: None})).isEmpty()
    )
