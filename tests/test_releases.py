from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from jobmart.operators.differences import diff_tables
from jobmart.operators.frames import create_small_df
from jobmart.plans import releases
from jobmart.plans.releases import (
    change_logs,
    release_history,
    release_publish,
    release_rollback,
)
from jobmart.schemas import SCHEMAS, STAR_KEYS
from jobmart.sources import filesystem, history
from jobmart.sources.history import ConcurrentWriteError, History
from jobmart.sources.landing_zone import LandingZone
from jobmart.sources.saved_pages import SavedPages
from jobmart.sources.tables import Table
from jobmart.sources.zones import Zone, new_release
from tests.support import Lake, assert_rows_equal, result_of, stopping_at
from tests.test_publishing import published


def list_stored_versions(location):
    return sorted(
        int(folder.name[1:7])
        for folder in Path(location.removeprefix("file:")).glob("v*")
    )


def differences(before, after, columns):
    rows_by_id = defaultdict(lambda: ([], []))
    for side, rows in enumerate((before, after)):
        for row in rows:
            rows_by_id[row[0]][side].append(row)
    for row_id, (old_rows, new_rows) in rows_by_id.items():
        if not (old_rows and new_rows):
            yield row_id, "added" if new_rows else "removed", len(old_rows), len(
                new_rows
            ), None
        elif Counter(old_rows) != Counter(new_rows):
            changed_columns = sorted(
                name
                for name, old_values, new_values in zip(
                    columns, zip(*old_rows), zip(*new_rows)
                )
                if set(old_values) != set(new_values)
            )
            yield row_id, "changed", len(old_rows), len(new_rows), ",".join(
                changed_columns
            )


@result_of(release_history)
def test_change_logs_match_brute_force_and_one_backup_is_retained(
    spark, result, lake, tmp_path
):
    input_tables = {name: lake.rows(name) for name in (*STAR_KEYS, "stop_words")}
    companies = {
        row[0]: row[:4]
        for row in lake.rows("new_companies") + input_tables["d_entreprise"]
    }
    release_overrides = [
        {
            name: [row for row in input_tables[name] if row[-1].year < year]
            for name in ("f_offres", "f_avis")
        }
        for year in (2021, 2022)
    ] + [{"d_entreprise": companies.values()}]
    snapshots = [
        published(Lake.of(tmp_path / str(index), **input_tables | overrides))
        for index, overrides in enumerate(release_overrides)
    ]
    expected = [
        (release_no, name, *change)
        for release_no in (2, 3)
        for name in STAR_KEYS
        for change in differences(
            snapshots[release_no - 2][name],
            snapshots[release_no - 1][name],
            result.zone.read(name).columns,
        )
    ]
    assert_rows_equal(result, expected)
    zone_path = result.zone.folder.rpartition("/")[0]
    assert list_stored_versions(zone_path) == [2, 3]
    initial_id_count = sum(
        len({row[0] for row in rows}) for rows in snapshots[0].values()
    )
    assert (
        change_logs(spark, zone_path)
        .where("release_no = 1 AND change = 'added'")
        .count()
        == initial_id_count
    )


def test_diff_handles_duplicates_swapped_values_nulls_and_new_columns(spark):
    old_rows = [
        (1, "a", None),
        (2, "a", "x"),
        (2, "b", "y"),
        (3, None, ""),
        (4, "a", "b"),
        (5, "a", "b"),
        (None, "a", "b"),
    ]
    new_rows = [
        *old_rows[:1] * 2,
        (2, "a", "y"),
        (2, "b", "x"),
        (3, "", None),
        (4, "a", "b"),
        (6, "a", "b"),
        (None, "c", "b"),
    ]
    before_df, after_df = (
        create_small_df(spark, rows, "id bigint, b string, a string")
        for rows in (old_rows, new_rows)
    )
    diff_df = diff_tables(
        {"t": before_df},
        {"t": after_df.selectExpr("*", "if(id = 3, 1, NULL) AS c")},
        {"t": "id"},
    )
    expected = [
        (1, 1, 2, ""),
        (2, 2, 2, ""),
        (3, 1, 1, "a,b,c"),
        (5, 1, 0, None),
        (6, 0, 1, None),
        (None, 1, 1, "b"),
    ]
    assert_rows_equal(
        diff_df.select("row_id", "n_before", "n_after", "changed_columns"), expected
    )


def test_conflicting_or_interrupted_publish_has_no_effect_and_rollback_restores_backup(
    spark, tmp_path, output, monkeypatch
):
    def publish(rating):
        return release_publish(
            spark, Lake.of(tmp_path / str(rating), d_note=[(1, rating)]).folder, output
        )

    def copy_tables(release, tables, *_):
        for name, df in tables.items():
            release.add(name, df)
        if concurrent_writes:
            publish(concurrent_writes.pop())

    def read_state():
        return (
            Zone(spark, output).read("d_note").first().note,
            change_logs(spark, output).count(),
        )

    concurrent_writes = []
    monkeypatch.setattr(releases, "add_production_tables", copy_tables)
    publish(1.0)
    concurrent_writes.append(2.0)
    with pytest.raises(ConcurrentWriteError, match="another writer"):
        publish(9.0)
    assert read_state() == (2.0, 2) and list_stored_versions(output) == [1, 2]
    assert len(list(Path(output).glob("change_logs/*"))) == 2
    with stopping_at("v000003"):
        publish(8.0)
    assert read_state() == (2.0, 2)
    assert_rows_equal(
        release_rollback(spark, output),
        [(1, name, int(name == "d_note")) for name in STAR_KEYS],
    )
    assert read_state() == (1.0, 2)
    with pytest.raises(FileNotFoundError, match="no backup"):
        release_rollback(spark, output)


def test_exactly_one_concurrent_writer_claims_folder(spark, tmp_path):
    for attempt in range(10):
        folder = tmp_path / str(attempt) / "claim"
        with ThreadPoolExecutor(8) as pool:
            claim_results = list(
                pool.map(
                    lambda name: filesystem.claim(spark, str(folder), name, ""),
                    "abcdefgh",
                )
            )
        assert claim_results.count(True) == 1
        assert [path.name for path in folder.parent.rglob("[!.]*")] == [
            "claim",
            "abcdefgh"[claim_results.index(True)],
        ]


def test_conflicting_landing_fails_without_assigning_duplicate_ids(spark, output):
    def make_pages(name):
        return SavedPages.packed(
            create_small_df(
                spark, [(f"{name}-INFO-EMP.html", None, "")], SCHEMAS["web_files"]
            )
        )

    def fetch_with_concurrent_write(files_df):
        LandingZone(spark, output).land(make_pages("quick"))
        return files_df

    with pytest.raises(ConcurrentWriteError):
        LandingZone(spark, output).land(
            make_pages("slow")._replace(fetch=fetch_with_concurrent_write)
        )
    assert_rows_equal(
        LandingZone(spark, output).land(make_pages("slow")).select("object_id"), [(2,)]
    )
    assert LandingZone(spark, output).pages().count() == 2


def test_rejects_write_based_on_stale_read(spark, output):
    writer = Table(spark, output)
    concurrent_writer = Table(spark, output)
    writer.append(spark.range(1))
    next_id_df = writer.read().selectExpr("max(id) + 1 AS id")
    concurrent_writer.append(spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        writer.append(next_id_df)
    writer.append(writer.read().selectExpr("max(id) + 1 AS id"))
    assert_rows_equal(concurrent_writer.read(), [(0,), (1,), (2,)])


@pytest.mark.parametrize(
    ("backups", "kept"), [(0, [5]), (1, [4, 5]), (3, [2, 3, 4, 5])]
)
def test_backup_retention_is_configurable(spark, settings, output, backups, kept):
    settings({history.BACKUPS_SETTING: backups})
    for _ in range(5):
        with new_release(spark, output) as release:
            Path(release.folder).mkdir(parents=True)
    assert (
        list_stored_versions(output) == kept and History(spark, output).expired() == []
    )


def test_versions_from_earlier_runs_are_listed_as_expired_but_not_deleted(
    spark, output, monkeypatch
):
    for _ in range(2):
        monkeypatch.setattr(history, "_own_folders", {})
        for _ in range(3):
            with new_release(spark, output) as release:
                Path(release.folder).mkdir(parents=True)
    assert list_stored_versions(output) == [2, 3, 5, 6]
    assert [commit.number for commit in History(spark, output).expired()] == [2, 3]
