from datetime import date

import pytest

from jobmart.plans import cleaning
from jobmart.sources.tables import MissingTableError
from jobmart.sources.zones import Zone
from tests.support import Lake, assert_rows_equal, result_of, stopping_at, utc

LOCATION_CASES = {
    "Leeds, Angleterre (Royaume-Uni)": ("Leeds", "Royaume-Uni"),
    "Marseille 08, FR": ("Marseille", "France"),
    "Lille Area, France": ("Lille", "France"),
    "75009, Paris, France": ("Paris", "France"),
    "33000, Bordeaux, France": ("Inconnu", "Inconnu"),
    "De 51 à 200 employés": ("Inconnu", "Inconnu"),
    "Colmar, Alsace": ("Colmar", "Alsace"),
    "Bergen (Norvège)": ("Bergen", "Norvège"),
    "Lund (SUÈDE)": ("Lund", "Suède"),
    "Pau, ＦＲ": ("Pau", "France"),
    None: ("Inconnu", "Inconnu"),
}

# Free-text dates of reviews ingested on 31 March 2021, mapped to the expected date and precision.
FREE_TEXT_DATE_CASES = {
    "Feb 3, 2020": (date(2020, 2, 3), "day"),
    "Modifié le 6 janvier 2018": (date(2018, 1, 6), "day"),
    "le 1er AOUT 2019 à 10:30": (date(2019, 8, 1), "day"),
    "Posted on March 3rd, 2020": (date(2020, 3, 3), "day"),
    "Tue Mar 17 10:30:00 UTC 2020": (date(2020, 3, 17), "day"),
    "the 2nd of June 2020": (date(2020, 6, 2), "day"),
    "vu le 04.05.2020": (date(2020, 4, 5), "day"),
    "vu le 24-05-98": (date(1998, 5, 24), "day"),
    "maj 2020/5/4": (date(2020, 5, 4), "day"),
    "20200504": (date(2020, 5, 4), "day"),
    "il y a 3 jours": (date(2021, 3, 28), "day"),
    "il y a un mois": (date(2021, 2, 28), "month"),
    "il y a 2 années": (date(2019, 3, 31), "year"),
    "2 weeks ago": (date(2021, 3, 17), "week"),
    "avant-hier": (date(2021, 3, 29), "day"),
    "Aujourd’hui": (date(2021, 3, 31), "day"),
    "en févr. 2020": (date(2020, 2, 1), "month"),
    "11/2019": (date(2019, 11, 1), "month"),
    "printemps 2017": (date(2017, 1, 1), "year"),
    "March 5 written by a former employee of this company in the year 2020": (
        date(2020, 3, 5),
        "day",
    ),
    "Tue 17 Mar 10am 2020": (date(2020, 3, 17), "day"),
    "Sun 29 May 12:25 PM 2016": (date(2016, 5, 29), "day"),
    "le 5 mars à 14h en 2020": (date(2020, 3, 5), "day"),
    "22h48, le 3/11/2019": (date(2019, 3, 11), "day"),
    "2020 March 5": (date(2020, 3, 5), "day"),
    "5 Jan 21": (date(2021, 1, 5), "day"),
    "3 mars 20": (date(2020, 3, 3), "day"),
    "09-Sep-19": (date(2019, 9, 9), "day"),
    "Jul 23, '19": (date(2019, 7, 23), "day"),
    "réf. 26625, 23 novembre 2018": (date(2018, 11, 23), "day"),
    "du 21 nov. 2018 au 22 déc. 2019": (date(2018, 11, 21), "day"),
    "Hier à 10h10": (date(2021, 3, 30), "day"),
    "le 24 décembre": (date(2020, 12, 24), "day"),
    "March 31": (date(2021, 3, 31), "day"),
    "en nov.": (date(2020, 11, 1), "month"),
    "2020-03": (date(2020, 3, 1), "month"),
    "2019-2020": (date(2019, 1, 1), "year"),
    "le 31 juin 2020 à 9h": (None, None),
    "marché de Noël": (None, None),
    "Feb 30, 2020": (None, None),
    "31/04/2017": (None, None),
    "sans date": (None, None),
    "NULL": (None, None),
}


def test_parses_city_and_country(spark, tmp_path):
    cities_df = cleaning.city_dimension_clean(
        spark, Lake.of(tmp_path, d_ville=enumerate(LOCATION_CASES)).folder
    )
    assert_rows_equal(
        cities_df,
        [
            (city_id, *location)
            for city_id, location in enumerate(LOCATION_CASES.values())
        ],
    )


def test_parses_free_text_dates(spark, tmp_path):
    reviews = [
        (review_id, None, text, None, None, None, None, utc(2021, 3, 31, 23))
        for review_id, text in enumerate(FREE_TEXT_DATE_CASES)
    ]
    inferred_df = cleaning.free_review_dates(
        spark, Lake.of(tmp_path, f_avis_libres=reviews * 2).folder
    )
    assert_rows_equal(
        inferred_df.select("id_avis", "jour", "precision"),
        [(i, *expected) for i, expected in enumerate(FREE_TEXT_DATE_CASES.values())],
    )
    assert inferred_df.where("method = 'unreadable'").count() == 5


@result_of(cleaning.review_dates_free_text)
def test_inferred_dates_match_strict_parser_on_supported_formats(result, lake):
    inferred_by_id = {row.id_avis: row for row in result}
    strict_rows = lake.expected("review_dates_parse")
    assert len(inferred_by_id) == len(strict_rows)
    assert all(
        (inferred_by_id[review_id].jour, inferred_by_id[review_id].method)
        == (day, date_format)
        for review_id, day, date_format in strict_rows
        if date_format != "unreadable"
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (cleaning.reviews_drop_blank, "f_avis"),
        (cleaning.company_dimension_clean, "d_entreprise"),
    ],
)
def test_dropped_rows_are_reported(result, lake, job, name):
    rows_read = len(lake.rows(name))
    rows_written = len(result)
    assert result.zone.table(name).counts() == {
        "rows_read": rows_read,
        "rows_dropped": rows_read - rows_written,
        "rows_written": rows_written,
    }


def test_missing_company_columns_and_sector_table_use_defaults(spark, tmp_path, output):
    spark.sql(
        "SELECT 1L AS id_entreprise, 'Vertelune' AS nom_entreprise"
    ).write.parquet(f"{tmp_path}/d_entreprise.parquet")
    assert_rows_equal(
        cleaning.company_dimension_clean(spark, str(tmp_path), output),
        [(1, 42, "Vertelune", "Inconnu", "Inconnu")],
    )
    assert_rows_equal(
        cleaning.sector_default_member(spark, output), [(42, "sans secteur")]
    )


def test_existing_sector_with_default_id_is_preserved(spark, tmp_path):
    assert_rows_equal(
        cleaning.sector_default_member(
            spark, Lake.of(tmp_path, d_secteur=[(42, "Eau")]).folder
        ),
        [(42, "Eau")],
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [(cleaning.offers_clean, "f_offres"), (cleaning.reviews_clean, "f_avis")],
)
def test_missing_input_or_interrupted_write_leaves_cleaned_table_intact(
    spark, awkward_lake, open_lake, tmp_path, output, job, name
):
    initial_count = job(spark, awkward_lake.folder, output).count()
    with pytest.raises(MissingTableError, match=name):
        job(spark, str(tmp_path / "nowhere"), output)
    with stopping_at(name):
        job(spark, open_lake("empty").folder, output)
    assert Zone(spark, output).read(name).count() == initial_count

    assert job(spark, open_lake("empty").folder, output).isEmpty()
    assert Zone(spark, output).table(name).read_backup().count() == initial_count
