from collections import defaultdict

from jobmart.plans.recrawls import facts_recrawl_merge
from tests.support import Lake, assert_rows_equal, result_of, utc


def merged(table_name, rows, company_id_index, text_index, get_dedupe_key):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[0]
                if None in (row[company_id_index], row[text_index])
                else get_dedupe_key(row)
            )
        ].append(row)
    for group in groups.values():
        survivor_id = min(row[0] for row in group)
        yield from (
            (
                table_name,
                row[0],
                row[company_id_index],
                survivor_id,
                len(group),
                row[0] != survivor_id,
            )
            for row in group
        )


@result_of(facts_recrawl_merge)
def test_recrawl_merge_matches_brute_force(result, lake, tmp_path):
    latest_offers = {
        row[0]: row for row in sorted(lake.rows("f_offres"), key=lambda row: row[-1])
    }
    get_survivor_id = lake.resolution.kept
    cities = {row[0]: row[1:] for row in lake.expected("city_dimension_clean")}
    offers = Lake.of(tmp_path, f_offres=latest_offers.values()).expected("offers_clean")
    facts = {
        "f_offres": [(row[0], get_survivor_id(row[1]), *row[2:]) for row in offers],
        "f_avis": [
            (*row[:7], get_survivor_id(row[7]))
            for row in set(lake.expected("reviews_clean"))
        ],
    }
    expected = [
        *merged(
            "f_offres",
            facts["f_offres"],
            1,
            5,
            lambda row: (row[1], cities.get(row[2]), *row[3:]),
        ),
        *merged("f_avis", facts["f_avis"], 7, 4, lambda row: row[1:]),
    ]
    assert_rows_equal(result, expected)

    removed_to_survivor = {
        (table_name, fact_id): survivor_id
        for table_name, fact_id, _, survivor_id, _, is_removed in expected
        if is_removed
    }
    assert_rows_equal(
        result.zone.read("fact_mapping"),
        [
            (*fact_key, survivor_id)
            for fact_key, survivor_id in removed_to_survivor.items()
        ],
    )
    expected_report = []
    for name, rows in facts.items():
        deduped_rows = [
            row for row in rows if (name, row[0]) not in removed_to_survivor
        ]
        assert_rows_equal(result.zone.read(name), deduped_rows)
        expected_report.append(
            (name, len(rows), len(rows) - len(deduped_rows), len(deduped_rows))
        )
    assert_rows_equal(result.zone.read("merge_report"), expected_report)


def test_merges_spelling_variants_but_not_facts_missing_company_or_text(
    spark, tmp_path
):
    def make_offer(offer_id, company_id=1, city_id=1, text="Texte", year=2021):
        return (
            offer_id,
            company_id,
            city_id,
            None,
            "Titre",
            text,
            "2021-01-01",
            utc(year, 1, 1),
        )

    offers = [
        make_offer(1),
        make_offer(2, company_id=2, city_id=2, text='"Texte"'),
        make_offer(3, text="texte"),
        make_offer(4, city_id=99),
    ]
    offers += [
        make_offer(5, city_id=None),
        make_offer(6),
        make_offer(6, text="Corrigé", year=2022),
        make_offer(1),
    ]
    offers += [
        make_offer(7, company_id=None),
        make_offer(8, company_id=None),
        make_offer(9, text="NULL"),
        make_offer(10, text="NULL"),
    ]
    lake = Lake.of(
        tmp_path,
        f_offres=offers,
        d_entreprise=[(1, None, "Vertelune", None), (2, None, "VERTE-LUNE", None)],
        d_ville=[(1, "Lyon"), (2, "Lyon 03, FR")],
    )
    mapping_df = facts_recrawl_merge(spark, lake.folder).select("fact_id", "kept_id")
    assert_rows_equal(mapping_df, enumerate([1, 1, 3, 4, 4, 6, 7, 8, 9, 10], 1))
