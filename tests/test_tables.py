from types import SimpleNamespace

import pytest

from jobmart.operators.frames import create_small_df
from jobmart.sources import filesystem, tables, workspace
from jobmart.sources.tables import MissingTableError, Table
from jobmart.sources.zones import Zone, new_release
from tests.support import SimulatedCrash, assert_rows_equal, stopping_at

SCHEMA = "id bigint, label string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd {name} [1]"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


def test_missing_table_raises_or_reads_as_empty(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert not table.exists() and table.read_or_empty().columns == ["id", "label"]


def test_replace_keeps_backup_and_can_read_from_target_table(table, rows):
    table.replace(rows((1, "a"), (2, "b")))
    table.replace(table.read().where("id = 2"))
    assert_rows_equal(table.read(), [(2, "b")])
    assert_rows_equal(table.read_backup(), [(1, "a"), (2, "b")])


def test_uncommitted_write_is_not_visible(table, rows):
    table.replace(rows((1, "a")))
    with stopping_at("v000002"):
        table.append(rows((2, "lost")))
    assert_rows_equal(table.read(), [(1, "a")])
    table.append(rows((2, "b")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_append_preserves_existing_unversioned_parquet_data(table, rows):
    rows((1, "a")).write.parquet(table.location)
    table.append(rows((2, "b")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_upserts_replace_by_key_and_compact_without_full_rewrite(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)
    table.append(rows((1, "a"), (None, "no key"), (9, "kept")))
    expected = {1: "a", None: "no key", 9: "kept"}
    for changes in ({1: "b", 2: "c"}, {None: "changed", 1: None}, {3: "d"}):
        table.upsert(rows(*changes.items()), ["id"])
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert list(table.history.live().values()) == [0, 2, 1]


def test_appends_compact_in_tiers_and_are_consumed_exactly_once(
    spark, table, rows, output, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)
    for i in range(6):
        table.append(rows((i, "a")))
        if i % 3 == 2:
            downstream_df = Table(spark, output).catch_up(
                table.history, lambda commits: table.read_commits(*commits)
            )
    assert list(table.history.live().values()) == [4, 1, 1]
    assert_rows_equal(table.read(), [(i, "a") for i in range(6)])
    assert_rows_equal(downstream_df, table.read())


@pytest.mark.parametrize(("renames", "label"), [(0, "old"), (1, "old"), (2, "new")])
def test_interrupted_replace_in_place_leaves_table_consistent(
    table, rows, monkeypatch, renames, label
):
    rows((1, "old")).write.parquet(table.location)
    remaining_renames = [filesystem.rename] * renames
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            filesystem, "rename", lambda *args: remaining_renames.pop()(*args)
        )
        table.replace_in_place(rows((1, "new")))
    assert_rows_equal(table.read(), [(1, label)])
    table.replace_in_place(table.read().selectExpr("id + 1 AS id", "label"))
    assert_rows_equal(table.read(), [(2, label)])


def test_release_is_atomic(spark, rows, output):
    with new_release(spark, output) as release:
        release.add("one", rows((1, "old")))
    with pytest.raises(SimulatedCrash), new_release(spark, output) as release:
        release.add("one", rows((1, "new")))
        raise SimulatedCrash
    assert_rows_equal(Zone(spark, output).read("one"), [(1, "old")])


def test_intermediate_results_are_staged_in_configured_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in workspace.stage(rows((1, "a"))).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
