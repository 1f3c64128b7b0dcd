import json

from jobmart.plans.crawls import star_crawl_append
from jobmart.plans.offer_reports import offers_by_city
from jobmart.schemas import STAR_KEYS
from jobmart.sources.zones import Zone
from tests.support import Lake, assert_rows_equal, result_of, stopping_at, utc

REVIEWS = json.dumps(
    {
        "avis_1": {"note_avis": "3,5", "texte_avis": "bof"},
        "avis_2": {"note_avis": "4", "texte_avis": "bien"},
    }
)
PAGES = [
    (
        "LINKEDIN_EMP",
        {
            "libelle_emploi": "Chef",
            "entreprise": "Alpha",
            "ville": "Lyon",
            "niveau_hierarchique": "Élu",
        },
    ),
    ("GLASSDOOR_AVIS", {"nom_entreprise": "Delta", "avis": REVIEWS}),
    ("GLASSDOOR_SOC", {"nom_entreprise": "Alpha", "secteur": "Eau"}),
    ("GLASSDOOR_SOC", {"nom_entreprise": "Delta", "taille": "12", "secteur": "Bois"}),
    (
        "LINKEDIN_EMP",
        {"libelle_emploi": "Aide", "entreprise": "Inconnue", "ville": "Nice"},
    ),
]


def test_crawl_append_reuses_keys_inserts_new_members_and_is_idempotent(
    spark, tmp_path, output
):
    fields = [
        (page_id, page_type, *field)
        for page_id, (page_type, values) in enumerate(PAGES)
        for field in values.items()
    ]
    lake = Lake.of(
        tmp_path,
        metadata_descriptives=[
            (line_no, *field) for line_no, field in enumerate(fields)
        ],
        f_offres=[(70, 8, 9, 1, "Ancien", None, None, utc(2020, 1, 1))],
        d_entreprise=[(8, "3.0", "Alpha", None), (6, None, " Alpha ", None)],
        d_ville=[(9, "Lyon"), (4, "Lyon ")],
        d_secteur=[(3, "Eau")],
        d_note=[(5, 4.0)],
    )
    with stopping_at("-append-"):
        star_crawl_append(spark, lake.folder, output)
    assert_rows_equal(offers_by_city(spark, output), [("Lyon", 1)])

    offers = [("f_offres", 71, 6, 4, 1, None), ("f_offres", 72, None, 10, None, None)]
    expected = [
        *offers,
        ("f_avis", 1, 9, None, None, 6),
        ("f_avis", 2, 9, None, None, 5),
    ]
    for _ in range(2):
        assert_rows_equal(star_crawl_append(spark, lake.folder, output), expected)
    star_zone = Zone(spark, output)
    assert_rows_equal(offers_by_city(spark, output), [("Lyon", 2), ("Nice", 1)])
    assert_rows_equal(
        star_zone.read("d_entreprise"),
        [*lake.rows("d_entreprise"), (9, "43", "Delta", "12")],
    )
    assert_rows_equal(star_zone.read("d_secteur"), [(3, "Eau"), (43, "Bois")])
    assert_rows_equal(
        star_zone.read("f_avis")
        .where("date_ingestion IS NOT NULL")
        .select("contenu_avis"),
        [("bof",), ("bien",)],
    )


@result_of(star_crawl_append)
def test_append_preserves_offer_labels_and_existing_rows(result, lake):
    star_zone = result.zone
    max_offer_id = max((row[0] for row in lake.rows("f_offres")), default=0)
    stored_rows = {
        name: star_zone.read(name).toArrow().to_pylist() for name in STAR_KEYS
    }
    assert all(
        row in stored_rows[name]
        for name in ("d_entreprise", "d_note")
        for row in lake.dicts(name)
    )
    assert len(stored_rows["f_offres"]) + len(stored_rows["f_avis"]) == len(
        lake.rows("f_offres") + lake.rows("f_avis") + result
    )

    def get_min_id_by_label(table_name, label_col):
        rows = sorted(
            stored_rows[table_name], key=lambda row: -row[STAR_KEYS[table_name]]
        )
        return {
            row[label_col].strip(): row[STAR_KEYS[table_name]]
            for row in rows
            if row[label_col]
        }

    labels = {row[:2]: row[2] for row in lake.expected("label_dimensions_build")}
    company_names = {row[0]: row[2] for row in lake.expected("company_dimension_build")}
    company_ids = get_min_id_by_label("d_entreprise", "nom_entreprise")
    city_ids = get_min_id_by_label("d_ville", "ville")
    expected = [
        (
            offer_id + max_offer_id,
            company_ids.get(company_names.get(company_id)),
            city_ids.get(labels.get(("d_ville", city_id))),
        )
        for offer_id, company_id, city_id, *_ in lake.expected("offers_fact_build")
    ]
    assert_rows_equal([row[1:4] for row in result if row.fact == "f_offres"], expected)
