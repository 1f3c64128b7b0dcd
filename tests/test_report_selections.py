"""Tests for reports with non-default filter selections."""

from datetime import date

import pytest

from jobmart.plans import offer_reports, report_pages
from jobmart.plans.measures import market_measures
from tests.support import Lake, assert_rows_equal, utc

LOADED_AT = utc(2022, 1, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return Lake.of(
        tmp_path_factory.mktemp("reports"),
        d_secteur=[(1, "Eau"), (2, "Banque")],
        d_type_poste=[(1, "Manager"), (2, "Stagiaire")],
        d_note=[(1, 4.5), (2, 2.0)],
        d_ville=[(1, "Lyon 03, FR")],
        d_entreprise=[
            (1, "1.0", "Source", "De 1 à 50 employés"),
            (2, "2.0", "Coffre", None),
            (3, "2.0", "Agio", None),
        ],
        f_offres=[
            (1, 1, 1, 1, "zingueur", "", "2019-03-01", LOADED_AT),
            (2, 1, None, 2, "Éclusier", "", "2020-03-01", LOADED_AT),
            (3, 2, 1, 1, "Caissier", "", "2020-04-01", LOADED_AT),
            (4, None, 1, 1, "Divers", "", "2020-04-02", LOADED_AT),
        ],
        f_avis=[
            (1, 1, None, "bien", "froid", "calme calme", 1, LOADED_AT),
            (2, 2, None, "bof", "stress", "prime", 2, LOADED_AT),
        ],
    ).folder


@pytest.mark.parametrize(
    ("sectors", "levels", "total"),
    [([], [], 4), (["Eau", "Banque"], [], 3), ([], ["Manager"], 3), (["Mines"], [], 0)],
)
def test_offers_page_filters_by_sector_and_level(spark, folder, sectors, levels, total):
    page_df = report_pages.offers_page_report(spark, folder, sectors, levels)
    assert_rows_equal(page_df.where("visual = 'total'"), [("total", None, total)])


def test_company_page_filters_by_sector(spark, folder):
    page_df = report_pages.company_page_report(
        spark, folder, stars=[], sectors=["Banque"]
    )
    assert_rows_equal(
        page_df,
        [
            ("entreprises", None, 2),
            ("offres", "Coffre", 1),
            ("avantage", "prime", 1),
            ("inconvenient", "stress", 1),
        ],
    )


def test_company_rating_rounds_half_up_to_five_stars(spark, folder):
    page_df = report_pages.company_page_report(spark, folder, stars=["⭐" * 5])
    assert_rows_equal(
        page_df.where("visual IN ('categorie', 'avantage')"),
        [("categorie", "TPE", 1), ("avantage", "calme", 2)],
    )


def test_archive_page_filters_by_year(spark, folder):
    page_df = report_pages.archive_page_report(
        spark, folder, year=2020, levels=["Manager"]
    )
    assert_rows_equal(
        page_df.where("visual = 'kpi'"), [("Manager", "kpi", None, 2, 1, 1.0)]
    )


def test_company_drillthrough_sort_is_accent_insensitive(spark, folder):
    details_df = offer_reports.offer_details_drillthrough(
        spark, folder, company="Source"
    )
    assert_rows_equal(
        details_df.select("position", "libelle_emploi", "ville"),
        [(1, "Éclusier", None), (2, "zingueur", "Lyon")],
    )


def test_excluding_names_keeps_null_group(spark, folder):
    assert_rows_equal(
        offer_reports.offers_by_company(spark, folder, excluded=["Source"]),
        [("Coffre", 1, 1), (None, 1, 1)],
    )


def test_calendar_end_date_is_exclusive(spark, folder):
    calendar_df = offer_reports.calendar_dimension(
        spark, folder, date(2020, 2, 29), date(2020, 3, 2)
    )
    assert_rows_equal(
        calendar_df.select(
            "mois_calendrier", "nom_jour_semaine", "fin_semaine", "nb_offres"
        ),
        [
            ("fév 2020", "samedi", date(2020, 3, 1), 0),
            ("mar 2020", "dimanche", date(2020, 3, 1), 1),
        ],
    )


def test_offers_page_cross_filters_by_city_and_year(spark, folder):
    page_df = report_pages.offers_page_report(
        spark, folder, sectors=[], levels=[], cities=["Lyon"], years=[2020]
    )
    assert_rows_equal(page_df.where("visual = 'mois'"), [("mois", "avril", 2)])


@pytest.mark.parametrize(
    ("by", "where", "wanted"),
    [
        ([], {}, [(4, 2, 3.25, 8)]),
        ([], {"secteur": ["Banque", None]}, [(2, 1, 2.0, 2)]),
        (
            ["categorie"],
            {"type_poste": ["Stagiaire"]},
            [("TPE", 1, 1, 4.5, 1), ("Inconnu", 0, 1, 2.0, None)],
        ),
        (
            ["pays"],
            {"etoile": ["⭐"]},
            [("France", 3, None, None, None), (None, 1, None, None, None)],
        ),
        (["etoile"], {"etoiles": ["⭐" * 5]}, [("⭐" * 4, None, 1, 4.5, None)]),
    ],
)
def test_filters_and_groupings_apply_only_to_related_fact_tables(
    spark, folder, by, where, wanted
):
    assert_rows_equal(market_measures(spark, folder, by, where), wanted)


@pytest.mark.parametrize("by", [["salaire"], ["ville", "etoile"]])
def test_rejects_invalid_grouping(spark, folder, by):
    with pytest.raises(ValueError, match=by[0]):
        market_measures(spark, folder, by)
