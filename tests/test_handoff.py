import csv
import re
from pathlib import Path
from random import Random

import pytest

from jobmart.operators.frames import create_small_df
from jobmart.plans import handoff
from jobmart.sources import files as file_sources
from jobmart.sources.handoff import ESCAPED_DIALECT, LINE_DIALECT, QUOTED_DIALECT
from jobmart.sources.history import History
from jobmart.sources.tables import MissingTableError
from jobmart.sources.zones import Zone
from tests.brute_force import handoff as plainly
from tests.support import assert_rows_equal, result_of

REFERENCE_READERS = {
    handoff.eav_lines_read: plainly.metadata_lines,
    handoff.offers_csv_typed_load: plainly.offers,
    handoff.note_csv_load: plainly.notes,
    handoff.reviews_csv_read: plainly.reviews,
    handoff.city_csv_read: plainly.cities,
}
parametrize_readers = pytest.mark.parametrize(
    "job", REFERENCE_READERS, ids=lambda job: job.__name__
)


def read_exported_files(spark, location):
    folder = Path(History(spark, location).latest().folder.removeprefix("file:"))
    return [file.read_bytes().decode() for file in sorted(folder.glob("part-*"))]


@parametrize_readers
def test_reads_files_stored_in_table(result, lake, job):
    assert_rows_equal(result, REFERENCE_READERS[job](lake.dicts("csv_files")))


@parametrize_readers
def test_reads_files_from_directory_with_small_splits(
    spark, settings, awkward_lake, tmp_path, job
):
    files = awkward_lake.dicts("csv_files")
    folder = tmp_path / "hand-off é+"
    for file in files:
        (folder / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["file_path"]).write_bytes(file["file_bytes"] or b"")
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "23",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_rows_equal(job(spark, str(folder)), REFERENCE_READERS[job](files))


def test_missing_input_returns_empty_df_with_same_schema(spark, awkward_lake, tmp_path):
    cities_df = handoff.city_csv_read(spark, str(tmp_path / "nowhere"))
    assert (
        cities_df.isEmpty()
        and cities_df.dtypes == handoff.city_csv_read(spark, awkward_lake.folder).dtypes
    )


def test_reads_very_long_quoted_field(spark, tmp_path):
    text = 'a "quoted", line\n' * 50_000
    with open(tmp_path / "F_avis.csv", "w", newline="") as file:
        csv.writer(file).writerows([["id_avis", "contenu"], ["1", text]])
    assert_rows_equal(
        handoff.reviews_csv_read(spark, str(tmp_path)).select("id_avis", "contenu"),
        [("1", text)],
    )


def test_malformed_files_are_reported(spark, awkward_lake, output):
    handoff.reviews_csv_read(spark, awkward_lake.folder, output)
    handoff.city_csv_read(spark, awkward_lake.folder, output)
    reports = Zone(spark, output)
    assert_rows_equal(
        reports.read("review_file_problems"),
        [("lot_3/F_avis.csv", False, 1), ("lot_4/F_avis.csv", True, 0)],
    )
    assert_rows_equal(
        reports.read("rejected_city_files"), [("lot_5/d_ville.csv", ["ville"])]
    )


def test_metadata_export_escaping_is_reversible(spark, lake, output):
    handoff.eav_csv_export(spark, lake.folder, output)

    files = read_exported_files(spark, f"{output}/metadata_descriptives.csv")
    header = "OBJECT_ID;TYPE_FICHIER;colonne;valeur\n"
    assert files and all(text.startswith(header) for text in files)
    fields = re.findall(
        r"(?s)((?:\\.|[^;\\\n])*)[;\n]",
        "".join(text.removeprefix(header) for text in files),
    )
    rows = sorted(lake.rows("metadata_descriptives"))
    expected = [
        "NULL" if value is None else str(value) for row in rows for value in row[1:]
    ]
    assert [re.sub(r"(?s)\\(.)", r"\1", field) for field in fields] == expected


def test_fact_export_writes_csv_with_headers_and_retains_previous_version(
    spark, awkward_lake, open_lake, output
):
    handoff.facts_csv_export(spark, open_lake("empty").folder, output)
    handoff.facts_csv_export(spark, awkward_lake.folder, output)

    parsed_files = [
        list(csv.reader(text.split("\n")[:-1]))
        for text in read_exported_files(spark, f"{output}/f_offres.csv")
    ]
    assert all(
        rows[0][0] == "id_offre" and {len(row) for row in rows} == {7}
        for rows in parsed_files
    )
    titles = [(row[4],) for rows in parsed_files for row in rows[1:]]
    assert_rows_equal(
        titles, [(row[4] or "NULL",) for row in awkward_lake.expected("offers_clean")]
    )
    assert len(History(spark, f"{output}/f_offres.csv").commits()) == 2
    assert handoff.offers_csv_typed_load(spark, output).count() == len(titles)


@result_of(handoff.eav_csv_import)
def test_escaped_metadata_files_are_imported(result, lake):
    records = list(plainly.parse_escaped_metadata(lake.dicts("csv_files")))
    valid_records = [
        (line_no, *record) for line_no, record in enumerate(filter(None, records), 1)
    ]
    assert_rows_equal(result, valid_records)
    assert result.zone.counts["rejected_records"] == records.count(None)


def test_latest_metadata_export_round_trips_through_import(
    spark, awkward_lake, tmp_path, output
):
    for _ in range(2):
        handoff.eav_csv_export(spark, awkward_lake.folder, f"{tmp_path}/csv")
    handoff.eav_csv_import(spark, f"{tmp_path}/csv", output)
    for source, file_pattern in (
        (f"{tmp_path}/mistyped", "metadata_descriptives.csv"),
        (f"{tmp_path}/csv", "part-*"),
    ):
        with pytest.raises(MissingTableError):
            handoff.eav_csv_import(spark, source, output, file_pattern)

    rows = enumerate(sorted(awkward_lake.rows("metadata_descriptives")), 1)
    expected = [
        (line_no, *row[1:4], None if row[4] == "NULL" else row[4])
        for line_no, row in rows
    ]
    assert_rows_equal(Zone(spark, output).read("metadata_descriptives"), expected)


@pytest.mark.parametrize(
    "dialect",
    [QUOTED_DIALECT, ESCAPED_DIALECT, LINE_DIALECT],
    ids=["quoted", "escaped", "lines"],
)
def test_records_are_independent_of_split_boundaries(
    spark, settings, monkeypatch, tmp_path, dialect
):
    rng = Random(0)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "\r", "\\", "x", "é"]
    files = {
        f"{n}.csv": "\N{BYTE ORDER MARK}" * (n % 2)
        + "".join(rng.choices(tokens, k=n * 4))
        for n in range(30)
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "60",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(file_sources, "LINES_PER_CHUNK", 2)
    contents = [(name, text.encode()) for name, text in files.items()]
    whole_files_df = create_small_df(
        spark, contents, "file_path string, file_bytes binary"
    )
    split_files = file_sources.find_handoff_files(spark, str(tmp_path), "*.csv")
    assert_rows_equal(
        split_files.records(dialect),
        file_sources.PackedFiles(whole_files_df).records(dialect),
    )
