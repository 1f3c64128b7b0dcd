import csv
import io
import re
from datetime import datetime

import pytest

from jobmart.plans import offer_reports
from jobmart.plans.handoff import facts_csv_export
from jobmart.plans.measures import market_measures
from jobmart.plans.publishing import production_zone_publish
from jobmart.plans.star_exchange import (
    published_star_load,
    star_csv_export,
    star_csv_import,
)
from jobmart.schemas import PUBLISHED_SCHEMAS, STAR_KEYS, column_types
from jobmart.sources.tables import MissingTableError
from jobmart.sources.zones import Zone
from tests.support import assert_rows_equal, result_of, stopping_at


def read_table_texts(lake, zone, table_name):
    encoding = "cp1252" if (zone, table_name) == ("published", "d_note") else "utf-8"
    file_contents = (
        data
        for path, data in lake.rows("star_csv_files")
        if re.fullmatch(rf"{zone}/{table_name}/.*\.csv", path)
    )
    return [
        data.removeprefix(b"\xef\xbb\xbf").decode(encoding, "replace")
        for data in file_contents
        if data
    ]


def convert_value(text, data_type):
    if data_type == "bigint":
        return int(text) if re.fullmatch("[0-9]{1,18}", text) else None
    if data_type == "double":
        return float(text) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text.strip()) else None
    if data_type == "string":
        return text
    try:
        return (
            datetime.strptime(text, "%d/%m/%Y").date()
            if re.fullmatch(r"\d\d/\d\d/\d{4}", text)
            else None
        )
    except ValueError:
        return None


@result_of(published_star_load)
def test_loads_and_profiles_published_star_schema(result, lake):
    expected_profiles = []
    for table_name in STAR_KEYS:
        records, columns = [], []
        for text in read_table_texts(lake, "published", table_name):
            header, *rows = (
                next(csv.reader([line])) for line in re.split("\r?\n", text) if line
            )
            records += [dict(zip(map(str.strip, header), row)) for row in rows]
        for column, data_type in column_types(table_name, PUBLISHED_SCHEMAS).items():
            raw_values = [
                None if record.get(column) in ("", "NULL") else record.get(column)
                for record in records
            ]
            columns.append(
                values := [
                    text and convert_value(text, data_type) for text in raw_values
                ]
            )
            distinct_values = [
                f"{value:.1f}" if data_type == "double" else str(value)
                for value in sorted(set(values) - {None})
            ]
            counts = (
                len(values),
                values.count(None),
                values.count(None) - raw_values.count(None),
                len(distinct_values),
            )
            expected_profiles.append(
                (
                    table_name,
                    column,
                    *counts,
                    *(distinct_values[:1] + distinct_values[-1:] or [None, None]),
                )
            )
        assert_rows_equal(
            result.zone.read(table_name).drop("date_texte"), zip(*columns)
        )
    assert_rows_equal(result, expected_profiles)
    assert result.zone.counts["failed_values"] == sum(row.n_failed for row in result)


@result_of(star_csv_import)
def test_import_counts_every_raw_record_as_written_or_skipped(result, lake):
    def count_written_and_skipped(table_name):
        rows_per_file = [
            list(filter(None, csv.reader(io.StringIO(text, newline=""))))
            for text in read_table_texts(lake, "raw", table_name)
        ]
        has_extra_fields = [
            len(row) > len(rows[0]) for rows in rows_per_file for row in rows[1:]
        ]
        return table_name, has_extra_fields.count(False), has_extra_fields.count(True)

    assert_rows_equal(
        [row[:3] for row in result], map(count_written_and_skipped, STAR_KEYS)
    )
    assert all(result.zone.counts[row.table_name] == row.rows_written for row in result)


def test_star_schema_round_trips_through_csv(spark, lake, tmp_path, output):
    row_counts = [(table_name, len(lake.rows(table_name))) for table_name in STAR_KEYS]
    assert_rows_equal(
        star_csv_export(spark, lake.folder, f"{tmp_path}/csv"), row_counts
    )
    assert_rows_equal(
        star_csv_import(spark, f"{tmp_path}/csv", output),
        [(*entry, 0, 0) for entry in row_counts],
    )
    for table_name in STAR_KEYS:
        assert_rows_equal(Zone(spark, output).read(table_name), lake.rows(table_name))


def test_production_star_schema_round_trips_through_csv(
    spark, awkward_lake, tmp_path, output
):
    production_path = f"{tmp_path}/production"
    production_zone_publish(spark, awkward_lake.folder, production_path)
    star_csv_export(spark, production_path, f"{tmp_path}/csv")
    star_csv_import(spark, f"{tmp_path}/csv", output)
    for table_name in STAR_KEYS:
        assert_rows_equal(
            Zone(spark, output).read(table_name),
            Zone(spark, production_path).read(table_name),
        )
    assert_rows_equal(
        *(
            market_measures(spark, path, by=["pays", "annee"])
            for path in (output, production_path)
        )
    )


def test_import_parses_each_external_file_by_its_own_header(spark, tmp_path, output):
    lines = [
        " id_note,id_avis ,avantage,source",
        '3.0,1,"a, b",x',
        "N/A,2,NULL",
        "x,3,c,x,one too many",
        '?,4,"",x',
    ]
    (tmp_path / "F_avis.csv").write_text("\r\n".join(lines))
    (cities_dir := tmp_path / "d_ville").mkdir()
    files = {
        "a.csv": "id_ville,ville\n1,Lyon",
        "b.csv": "ville,id_ville\nNice,2",
        "b.csv.bak": "ville\nx",
    }
    for file_name, text in files.items():
        (cities_dir / file_name).write_text(text)
    summary_df = star_csv_import(spark, str(tmp_path), output, missing=["NULL", "N/A"])
    (cities_dir / "c.csv").write_text("id_ville,ville,pays\n3,Lund,Suisse")
    with pytest.raises(ValueError, match="cleaned column pays"):
        star_csv_import(spark, str(tmp_path), output)

    zone = Zone(spark, output)
    assert_rows_equal(
        summary_df.where("rows_written > 0"),
        [("f_avis", 3, 1, 1), ("d_ville", 2, 0, 0)],
    )
    reviews_df = zone.read("f_avis").where(
        "date_ingestion IS NOT NULL AND inconvenient IS NULL"
    )
    assert_rows_equal(
        reviews_df.select("id_avis", "id_note", "avantage"),
        [(1, 3, "a, b"), (2, None, None), (4, None, "")],
    )
    assert_rows_equal(zone.read("d_ville"), [(1, "Lyon"), (2, "Nice")])
    assert_rows_equal(
        zone.read("failed_values"), [("f_avis", "F_avis.csv", 4, "id_note", "?")]
    )
    assert_rows_equal(
        zone.read("ignored_columns"), [("f_avis", "F_avis.csv", "source")]
    )


def test_exported_facts_load_and_survive_interrupted_reload(
    spark, awkward_lake, tmp_path, output
):
    facts_csv_export(spark, awkward_lake.folder, f"{tmp_path}/csv")
    published_star_load(spark, f"{tmp_path}/csv", output)
    with stopping_at("v000002"):
        published_star_load(spark, awkward_lake.folder, output)
    assert_rows_equal(
        Zone(spark, output).read("f_offres"), awkward_lake.expected("offers_clean")
    )
    assert_rows_equal(
        offer_reports.offers_growth_yearly(spark, output),
        awkward_lake.expected("offers_growth_yearly"),
    )
    with pytest.raises(ValueError, match="published_star_load"):
        star_csv_import(spark, f"{tmp_path}/csv")


@pytest.mark.parametrize("load", [star_csv_import, published_star_load])
def test_rejects_folder_without_star_schema_tables(spark, tmp_path, load):
    with pytest.raises(MissingTableError):
        load(spark, str(tmp_path), str(tmp_path / "star"))
    assert not list(tmp_path.iterdir())
