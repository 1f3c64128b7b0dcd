"""Tests for reading folders of saved pages. The files are synthetic."""

import os

import pytest
from pyarrow import fs
from pyspark.sql.functions import lit

from jobmart.operators.frames import create_small_df
from jobmart.sources import filesystem, folder_scan, saved_pages
from jobmart.sources.landing_zone import LandingZone
from tests.support import assert_rows_equal

FILES = {
    "1-INFO-EMP é+%20.html": b"a",
    "_2-INFO-EMP.html": b"\xff\xfe",
    ".3-INFO-EMP.html": b"",
    "4.txt": b"",
}


@pytest.fixture
def folder(tmp_path):
    (folder := tmp_path / "saved [pages] é").mkdir()
    (folder / "_logs").mkdir()
    for name, content in FILES.items():
        (folder / name).write_bytes(content)
    return folder


def read_page_contents(spark, folder):
    return (
        saved_pages.load_saved_pages(spark, str(folder))
        .read(lit(True))
        .select("file_name", "content")
    )


def test_files_are_not_listed_or_read_on_driver(spark, folder, monkeypatch):
    for operation in ("listed_files", "read_bytes"):
        monkeypatch.delattr(filesystem, operation)
    monkeypatch.setattr(folder_scan, "BYTES_PER_BATCH", 1)
    (folder / os.fsdecode(b"caf\xe9.html")).write_bytes(b"latin")
    with monkeypatch.context() as driver_patch:
        driver_patch.setattr(os, "scandir", None)
        actual = read_page_contents(spark, folder).collect()
    assert_rows_equal(
        actual, [*FILES.items(), ("caf\N{REPLACEMENT CHARACTER}.html", b"latin")]
    )


def test_manifest_replaces_listing_and_blocks_path_traversal(
    spark, folder, monkeypatch
):
    monkeypatch.delattr(saved_pages, "list_files")
    (folder.parent / "outside.html").write_bytes(b"secret")
    manifest_entries = [
        "_2-INFO-EMP.html",
        "4.txt",
        "4.txt",
        "gone.html",
        "../outside.html",
        "..",
        "",
        None,
    ]
    create_small_df(
        spark, list(zip(manifest_entries)), "file_name string"
    ).write.parquet(f"{folder}/file_manifest.parquet")
    assert_rows_equal(
        read_page_contents(spark, folder),
        [(name, FILES[name]) for name in manifest_entries[:2]],
    )


@pytest.mark.parametrize("through_arrow", [True, False])
def test_other_filesystems_return_same_files(spark, folder, monkeypatch, through_arrow):
    remote_folder = (
        folder_scan.RemoteFolder(fs.LocalFileSystem(), str(folder))
        if through_arrow
        else None
    )
    monkeypatch.setattr(saved_pages, "reachable_folder", lambda *_: remote_folder)
    assert_rows_equal(read_page_contents(spark, folder), FILES.items())


def test_incremental_ingestion_fetches_only_new_files(spark, folder, output):
    landing_zone = LandingZone(spark, output)
    fetched_names = []
    landing_zone.land(saved_pages.load_saved_pages(spark, str(folder)))
    (folder / "5-INFO-SOC.html").write_bytes(b"new")
    source = saved_pages.load_saved_pages(spark, str(folder))

    def spy_fetch(files_df):
        fetched_names.extend(row.file_name for row in files_df.collect())
        return source.fetch(files_df)

    assert_rows_equal(
        landing_zone.land(source._replace(fetch=spy_fetch)).select(
            "object_id", "n_bytes"
        ),
        [(4, 3)],
    )
    assert fetched_names == ["5-INFO-SOC.html"]
