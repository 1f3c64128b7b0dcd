"""Check results against hand-computed values on a small synthetic data lake, independently of any SQL."""

import pytest

from jobmart.functions.text import clean_offer_text, clean_review_text
from jobmart.operators.frames import create_small_df
from jobmart.operators.words import remove_opinion_stop_words
from jobmart.plans import (
    cleaning,
    company_reports,
    matching,
    offer_reports,
    quality,
    report_pages,
    star_build,
)
from jobmart.plans.head_offices import head_office_report
from jobmart.plans.measures import market_measures
from jobmart.sources.zones import Zone
from tests.support import Lake, assert_rows_equal, utc

LOADED = utc(2022, 1, 1)
CORRECTED = utc(2022, 2, 1)
SMALL = "De 51 à 200 employés"
HUGE = "Plus de 10 000 employés"

# Offer 1 and review 1 are duplicated, offer 2 has a later version in Lund, and offer 4 has an unknown company and mostly null fields.
OFFERS = [
    *[(1, 1, 1, 1, "Chef de projet", "NULL", "2020-03-01", LOADED)] * 2,
    (2, 1, 1, 1, "Chef de rang", " ", "2021-03-05", LOADED),
    (2, 1, 2, 1, "Chef de rang", "nan", "2021-03-05", CORRECTED),
    (3, 2, 1, 2, "- Analyste", None, "2021-03-09T23:00:00-05:00", LOADED),
    (4, 9, None, None, None, "texte", None, LOADED),
]
TABLES = {
    "f_offres": OFFERS,
    "f_avis": [
        *[(1, 1, "Feb 3, 2020", "a", "bruit", "prime", 1, LOADED)] * 2,
        (2, 3, "2020-05-01", "b", None, "la prime", 1, LOADED),
        (3, 3, "4 mars 2021", "c", None, None, 1, LOADED),
        (4, 2, "hier", " ", None, "ignoré", 3, LOADED),
    ],
    "d_entreprise": [
        (1, "1.0", "Alpha S.A.", SMALL),
        (2, "1.0", "Bêta", HUGE),
        (3, None, "Gamma", None),
        (4, None, None, None),
    ],
    "d_secteur": [(1, "Banque"), (2, "eau")],
    "d_type_poste": [(1, "Manager"), (2, "Non pertinent"), (3, "Élu")],
    "d_note": [(1, 2.0), (2, 4.5), (3, 5.0)],
    "d_ville": [(1, "Lyon, FR"), (2, "Lund (SUÈDE)")],
    "stop_words": [("la",)],
}


def make_company_page_rows(*pages):
    fields = [
        (page, *field)
        for page, values in enumerate(pages)
        for field in zip(("nom_entreprise", "ville"), values)
    ]
    return [
        (row_id, page, "GLASSDOOR_SOC", name, value)
        for row_id, (page, name, value) in enumerate(fields)
    ]


PAGES = make_company_page_rows(
    ("Alpha S.A.", "Nice"),
    ("Alpha S.A.", "Lund (SUÈDE)"),
    ("Alpha S.A.", "NULL"),
    ("Bêta", HUGE),
)

EXPECTED_ROWS = {
    star_build.company_headquarters: [
        ("Alpha S.A.", "Lund", "Suède", 3),
        ("Bêta", "Inconnu", "Inconnu", 1),
    ],
    star_build.job_type_from_title: [(1, "Chef de", 2), (2, "Analyste", 1)],
    cleaning.company_size_band_numeric: [
        (1, 2, 200, "PME"),
        (2, 1, 10_000, "Grande entreprise"),
        (3, 0, None, "Inconnu"),
        (4, 0, None, "Inconnu"),
    ],
    matching.company_match_keys: [(1, "alpha s a", 0), (2, "bêta", 0), (3, "gamma", 2)],
    quality.missing_value_profile: [
        ("f_offres", "libelle_emploi", 6, 1, 0, 0, 0, 5),
        ("f_offres", "contenu", 6, 1, 1, 2, 1, 1),
        ("f_offres", "date_posted", 6, 1, 0, 0, 0, 5),
        ("f_avis", "date_publication", 5, 0, 0, 0, 0, 5),
        ("f_avis", "contenu_avis", 5, 0, 1, 0, 0, 4),
        ("f_avis", "inconvenient", 5, 3, 0, 0, 0, 2),
        ("f_avis", "avantage", 5, 1, 0, 0, 0, 4),
        ("d_entreprise", "id_secteur", 4, 2, 0, 0, 0, 2),
        ("d_entreprise", "nom_entreprise", 4, 1, 0, 0, 0, 3),
        ("d_entreprise", "taille", 4, 2, 0, 0, 0, 2),
        ("d_ville", "ville", 2, 0, 0, 0, 0, 2),
    ],
    offer_reports.offers_by_level: [("Manager", 2, 1.0, 1), (None, 1, 0.5, 2)],
    offer_reports.offers_by_period_mean_line: [
        ("annee", 2020, "2020", 1, 4 / 3),
        ("annee", 2021, "2021", 2, 4 / 3),
        ("annee", None, None, 1, 4 / 3),
        ("mois", 3, "mars", 3, 2.0),
        ("mois", None, None, 1, 2.0),
    ],
    offer_reports.offers_calendar_drill: [
        ("total", None, None, None, None, 4),
        ("annee", 2020, None, None, None, 1),
        ("annee", 2021, None, None, None, 2),
        ("trimestre", 2020, 1, None, None, 1),
        ("trimestre", 2021, 1, None, None, 2),
        ("mois", 2020, 1, 3, None, 1),
        ("mois", 2021, 1, 3, None, 2),
        ("jour", 2020, 1, 3, 1, 1),
        ("jour", 2021, 1, 3, 5, 1),
        ("jour", 2021, 1, 3, 9, 1),
    ],
    offer_reports.offers_growth_monthly_by_sector: [
        ("Banque", 2020, 3, 1, None, None),
        ("Banque", 2021, 3, 2, 1, 1.0),
        ("Banque", 2022, 3, 0, 2, -1.0),
    ],
    company_reports.headline_totals: [(4, 4, 4, 11.5 / 3)],
    company_reports.companies_by_category: [
        ("PME", 1, 0.5, 1),
        ("Multinationale", 1, 0.5, 1),
    ],
    company_reports.company_attractiveness: [
        (1, "Alpha S.A.", 2, 3, 6),
        (2, "Bêta", 1, 0, None),
        (3, "Gamma", 0, 1, None),
        (4, None, 0, 0, None),
    ],
    company_reports.sector_ratings: [
        ("Banque", 3, 3.5, 4.0, 4.0),
        ("eau", 0, None, None, 4.0),
        ("sans secteur", 1, 4.5, 4.5, 4.0),
    ],
    company_reports.reviews_by_year_and_stars: [
        (2020, "⭐⭐", 1, 1, 2.0),
        (2020, "⭐⭐⭐⭐⭐", 1, 1, 5.0),
        (2021, "⭐⭐⭐⭐⭐", 1, 1, 5.0),
        (None, "⭐⭐⭐⭐", 1, 1, 4.5),
    ],
    company_reports.company_profiles: [
        (1, "Alpha S.A.", "Banque", SMALL, "PME", "Lund", "Suède", 3.5, "⭐⭐⭐⭐"),
        (
            2,
            "Bêta",
            "Banque",
            HUGE,
            "Multinationale",
            "Inconnu",
            "Inconnu",
            3.5,
            "⭐⭐⭐⭐",
        ),
        (
            3,
            "Gamma",
            "sans secteur",
            "Inconnu",
            "Inconnu",
            "Inconnu",
            "Inconnu",
            4.5,
            "⭐⭐⭐⭐⭐",
        ),
    ],
    report_pages.slicer_values: [
        ("secteur", "Banque", 1),
        ("secteur", "eau", 2),
        ("secteur", "sans secteur", 3),
        ("type_poste", "Élu", 1),
        ("type_poste", "Manager", 2),
        ("type_poste_archive", "Manager", 1),
        ("etoiles", "⭐⭐⭐⭐", 1),
        ("etoiles", "⭐⭐⭐⭐⭐", 2),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return Lake.of(
        tmp_path_factory.mktemp("by_hand"), metadata_descriptives=PAGES, **TABLES
    ).folder


@pytest.mark.parametrize("report", EXPECTED_ROWS, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, folder, report):
    assert_rows_equal(report(spark, folder), EXPECTED_ROWS[report])


def test_cube_counts_relocated_offer_in_both_cities_but_once_in_rollups(spark, folder):
    cube_df = offer_reports.offers_slicer_cube(spark, folder).where(
        "selection IN ('----', '--v-', 's--a')"
    )
    expected = [
        ("----", None, None, None, None, 4, 3),
        ("--v-", None, None, "Lyon", None, 3, 2),
        ("--v-", None, None, "Lund", None, 1, 1),
        ("--v-", None, None, None, None, 1, 1),
        ("s--a", "Banque", None, None, 2020, 1, 1),
        ("s--a", "Banque", None, None, 2021, 2, 2),
        ("s--a", None, None, None, None, 1, 1),
    ]
    assert_rows_equal(cube_df, expected)


def test_filters_support_nulls_months_categories_and_names(spark, folder):
    def total(**filters):
        page_df = report_pages.offers_page_report(
            spark, folder, **{"sectors": [], "levels": []} | filters
        )
        return page_df.where("visual = 'total'").first().nb_offres

    assert [
        total(),
        total(sectors=[None]),
        total(months=["mars", None], years=[2020, None]),
    ] == [4, 1, 2]
    measure_rows = (
        market_measures(spark, folder, [], {"secteur": sectors}).first()
        for sectors in ([], [None])
    )
    assert [row.nb_offres for row in measure_rows] == [4, 1]
    company_filters = {
        "categories": ["PME", "Inconnu"],
        "names": ["Alpha S.A.", "Bêta"],
    }
    page_df = report_pages.company_page_report(
        spark, folder, stars=[], **company_filters
    )
    expected = [
        ("entreprises", None, 1),
        ("categorie", "PME", 1),
        ("offres", "Alpha S.A.", 2),
    ]
    assert_rows_equal(
        page_df, [*expected, ("avantage", "prime", 2), ("inconvenient", "bruit", 1)]
    )


def test_cross_filter_keeps_only_versions_matching_clicked_label(spark, folder):
    cross_filter_df = report_pages.report_cross_filter(spark, folder)
    cross_filter_df = cross_filter_df.where(
        "click_label IN ('Lund', 'Non pertinent', 'Bêta', 'Gamma')"
    )
    lund_visuals = [
        ("total", None),
        ("type_poste", "Manager"),
        ("annee", "2021"),
        ("mois", "mars"),
    ]
    company_visuals = [("entreprises", None), ("categorie", "Multinationale")]
    expected = [("offres", "ville", "Lund", *visual, 1) for visual in lund_visuals]
    assert_rows_equal(
        cross_filter_df,
        expected
        + [("entreprise", "offres", "Bêta", *visual, 1) for visual in company_visuals],
    )


def test_surviving_record_uses_own_head_office_with_cluster_fallback(
    spark, tmp_path, output
):
    companies = [
        *TABLES["d_entreprise"],
        (0, None, "BÊTA", None),
        (5, None, "GAMMA", SMALL),
    ]
    pages = make_company_page_rows(("BÊTA", "Pau"), ("Bêta", "Nice"), ("Gamma", "Lyon"))
    lake = Lake.of(
        tmp_path, **TABLES | {"d_entreprise": companies, "metadata_descriptives": pages}
    )
    expected = [
        ("total", None, None, 3, 3, 4, 11.5 / 3),
        ("pays", "France", None, 2, 1, 1, 4.5),
        ("pays", "Inconnu", None, 1, 2, 3, 3.5),
        ("ville", "France", "Nice", 1, 1, 0, None),
        ("ville", "France", "Lyon", 1, 0, 1, 4.5),
        ("ville", "Inconnu", "Inconnu", 1, 2, 3, 3.5),
    ]
    assert_rows_equal(head_office_report(spark, lake.folder, output), expected)
    stored_df = (
        Zone(spark, output)
        .read("company_head_offices")
        .select("id_entreprise", "siege_social")
    )
    assert_rows_equal(stored_df, [(1, "Inconnu"), (2, "Nice"), (5, "Lyon")])


@pytest.mark.parametrize(
    ("clean", "cases"),
    [
        (
            clean_review_text,
            {' — "Bien",\\ttrès\xa0\n bien\\n': "Bien très bien", "• a - b": "• a - b"},
        ),
        (clean_review_text, {'"NULL"': None, "--": None}),
        (
            clean_offer_text,
            {
                ' "• - Chef, "de" rang\\n" ': 'Chef "de" rang',
                "a\\tb": "a\\tb",
                '"': None,
                None: None,
            },
        ),
    ],
)
def test_text_cleaners(spark, clean, cases):
    assert_rows_equal(
        create_small_df(spark, list(cases.items()), "text string").select(
            "text", clean("text")
        ),
        cases.items(),
    )


def test_normalizes_opinions_and_removes_stop_words(spark):
    rows = [("Il y a l'ÉQUIPE et 35h assez bien-être !", "N/A"), (None, "la la")]
    reviews_df = create_small_df(spark, rows, "avantage string, inconvenient string")
    cleaned_df = remove_opinion_stop_words(
        reviews_df, create_small_df(spark, [("et",), ("la",), (None,)], "mot string")
    )
    assert_rows_equal(cleaned_df, [("équipe h bienêtre", ""), ("", "")])
