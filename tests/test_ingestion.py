import csv
from datetime import UTC, datetime
from pathlib import Path

import pytest

from jobmart.plans.ingestion import curated_zone_extract, landing_zone_ingest
from jobmart.plans.quality import landing_ledger_audit
from jobmart.sources.landing_zone import LandingZone
from jobmart.sources.tables import MissingTableError
from tests.brute_force import pages
from tests.support import assert_rows_equal, result_of, stopping_at


def landed_paths(lake):
    return [
        (object_id, path)
        for object_id, attribute, path in sorted(lake.rows("metadata_technique"))
        if attribute == "fichier_cible"
    ]


@pytest.fixture
def source(tmp_path):
    """Create a directory of synthetic pages, including an empty file and a non-UTF-8 file."""
    folder = tmp_path / "saved [pages]"
    folder.mkdir()
    files = {
        "1-INFO-EMP-LINKEDIN (é) +%20.html": b'<h1 class="topcard__title">Caf\xe9</h1>',
        "2-INFO-SOC-GLASSDOOR é+.html": b"",
        "3-INFO-EMP-AVIS-SOC.html": b"both",
        "notes.txt": b"ignored",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return folder


def test_ingests_only_new_files_and_is_idempotent(spark, lake, output):
    ledger = lake.rows("metadata_technique")
    existing_paths = {path for _, path in landed_paths(lake)}
    new_landings = [
        landing
        for landing in pages.landings(lake.dicts("web_files"))
        if landing[0] not in existing_paths
    ]
    first_id = max((row[0] for row in ledger), default=0) + 1
    started_at = f"{datetime.now(UTC):%F %T}"

    landings = landing_zone_ingest(spark, lake.folder, output).collect()

    expected = [
        (target_path, source_path, object_id, size)
        for object_id, (target_path, source_path, size) in enumerate(
            new_landings, first_id
        )
    ]
    assert_rows_equal([row[:4] for row in landings], expected)
    assert all(
        started_at <= row.date_ingestion <= f"{datetime.now(UTC):%F %T}"
        for row in landings
    )
    attributes = ("fichier_source", "fichier_cible", "date_ingestion")
    assert landing_zone_ingest(spark, lake.folder, output).isEmpty()
    appended_rows = [
        (row.object_id, attribute, row[attribute])
        for row in landings
        for attribute in attributes
    ]
    assert_rows_equal(LandingZone(spark, output).ledger.read(), ledger + appended_rows)


def test_directory_ingest_preserves_bytes_and_writes_quoted_ledger(
    spark, source, output
):
    landing_zone_ingest(spark, str(source), output)

    stored_pages = LandingZone(spark, output).pages().collect()
    assert sorted((page.file_name[0], page.kind) for page in stored_pages) == [
        ("1", "EMP"),
        ("2", "SOC"),
        ("3", "AVI"),
        ("3", "EMP"),
    ]
    assert all(
        bytes(page.content) == (source / page.file_name).read_bytes()
        for page in stored_pages
    )
    (ledger_path,) = Path(output).glob("metadata_technique.csv/*/*.csv")
    lines = ledger_path.read_text("utf-8").splitlines()
    assert lines[0] == '"object_id";"colonne";"valeur"'
    assert (
        lines[1]
        == '"1";"fichier_source";"0_SOURCE_WEB/1-INFO-EMP-LINKEDIN (é) +%20.html"'
    )
    assert len(list(csv.reader(lines, delimiter=";"))) == 1 + 4 * 3

    titles_df = curated_zone_extract(spark, output).where("colonne = 'libelle_emploi'")
    assert_rows_equal(
        titles_df,
        [(2, "LINKEDIN_EMP", "libelle_emploi", "Caf\N{REPLACEMENT CHARACTER}")],
    )


def test_audit_reconciles_landing_zone_with_source(spark, source, output):
    landing_zone_ingest(spark, str(source), output)
    (source / "4-INFO-SOC.html").write_text("saved later")
    statuses_df = landing_ledger_audit(spark, str(source), lake=output).selectExpr(
        "left(file_name, 1)", "status"
    )
    assert_rows_equal(
        statuses_df,
        [
            ("1", "landed"),
            ("2", "landed"),
            ("3", "landed"),
            ("4", "pending"),
            ("n", "ignored"),
        ],
    )


def test_ingests_files_spark_treats_as_hidden(spark, tmp_path):
    contents = {
        "1-INFO-EMP.html": b"a",
        "_2-INFO-EMP é.html": b"\xff\xfe",
        ".3-INFO-EMP.html": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    landings_df = landing_zone_ingest(spark, str(tmp_path)).select(
        "fichier_source", "n_bytes"
    )
    assert_rows_equal(
        landings_df,
        [(f"0_SOURCE_WEB/{name}", len(content)) for name, content in contents.items()],
    )


def test_routes_are_configurable(spark, source):
    landings_df = landing_zone_ingest(
        spark, str(source), routes={"*.tx?": "OFFICE/NOTES"}
    )
    assert_rows_equal(
        landings_df.select("fichier_cible"),
        [("1_LANDING_ZONE/OFFICE/NOTES/notes.txt",)],
    )


def test_retry_after_failure_before_ledger_commit_creates_no_duplicates(
    spark, source, output
):
    with stopping_at("metadata_technique"):
        landing_zone_ingest(spark, str(source), output)
    assert LandingZone(spark, output).pages().isEmpty()

    assert_rows_equal(
        landing_zone_ingest(spark, str(source), output).select("object_id"),
        [(1,), (2,), (3,), (4,)],
    )
    assert LandingZone(spark, output).pages().count() == 4


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        landing_zone_ingest(spark, str(tmp_path / "nowhere"))


@result_of(curated_zone_extract)
def test_extracts_metadata_for_landed_pages_and_reports_missing_files(result, lake):
    files = lake.dicts("web_files")
    ledger_paths = landed_paths(lake)
    assert_rows_equal(
        result, pages.build_curated_rows([path for _, path in ledger_paths], files)
    )

    curated_zone = result.zone
    file_names = {file["file_name"] for file in files}
    assert_rows_equal(
        curated_zone.read("absent_pages"),
        [row for row in ledger_paths if row[1].split("/")[-1] not in file_names],
    )
    assert (
        curated_zone.read("metadata_descriptives")
        .groupBy("line_no")
        .count()
        .where("count > 1")
        .isEmpty()
    )
