from collections import defaultdict

import pytest

from jobmart.plans.lineage import fact_lineage
from jobmart.plans.publishing import IntegrityError
from jobmart.sources.history import History
from tests.brute_force import pages, star
from tests.support import Lake, assert_rows_equal, result_of, utc

PAGE_TYPES = ["GLASSDOOR_SOC", "LINKEDIN_EMP", "GLASSDOOR_AVIS"]


def compute_expected_lineage(records):
    """Return each fact's source page and position, ordered by fact ID, by building a star schema per page."""
    per_page = [
        (record["key"][0], len(star.parse_nested_reviews(record)), star.build([record]))
        for record in records
    ]
    nested_reviews = [
        (page_id, position + 1)
        for page_id, review_count, _ in per_page
        for position in range(review_count)
    ]
    return {
        "f_offres": [
            (page_id, None) for page_id, _, tables in per_page if tables["f_offres"]
        ],
        "f_avis": nested_reviews
        + [
            (page_id, None)
            for page_id, review_count, tables in per_page
            if len(tables["f_avis"]) > review_count
        ],
    }


@result_of(fact_lineage)
def test_lineage_matches_brute_force(result, lake, tmp_path):
    ledger = defaultdict(dict)
    files = lake.dicts("web_files")
    for landing_id, attribute, value in sorted(lake.rows("metadata_technique")):
        ledger[landing_id][attribute] = value
    paths = {
        landing_id: attributes["fichier_cible"]
        for landing_id, attributes in ledger.items()
        if "fichier_cible" in attributes
    }
    page_types = {
        landing_id: fields[0][0]
        for landing_id, path in paths.items()
        if (fields := pages.extract_page_metadata(path, ""))
    }
    file_names = {file["file_name"] for file in files}
    landed_ids = sorted(
        (key for key in page_types if paths[key].split("/")[-1] in file_names),
        key=lambda key: PAGE_TYPES.index(page_types[key]),
    )
    records = star.records(pages.build_curated_rows(paths.values(), files))
    star_tables = star.build(records)
    companies = [
        (company_id, str(sector or ""), name, size)
        for company_id, sector, name, size in star_tables["d_entreprise"]
    ]
    get_survivor_id = Lake.of(tmp_path, d_entreprise=companies).resolution.kept
    expected = []
    for fact_table, source_positions in compute_expected_lineage(records).items():
        for row, (page_id, position) in zip(
            star_tables[fact_table], source_positions, strict=True
        ):
            landing_id, company_id = (
                landed_ids[page_id - 1],
                row[1 if fact_table == "f_offres" else 6],
            )
            ledger_values = map(
                ledger[landing_id].get,
                ("fichier_cible", "fichier_source", "date_ingestion"),
            )
            is_published = fact_table == "f_offres" or bool((row[3] or "").strip())
            expected.append(
                (
                    fact_table,
                    row[0],
                    page_id,
                    position,
                    landing_id,
                    *ledger_values,
                    is_published,
                    company_id,
                    get_survivor_id(company_id),
                )
            )
    assert_rows_equal(result, expected)

    def get_no_facts_reason(landing_id):
        passed_ids_by_check = {
            "interrupted": paths,
            "unknown_kind": page_types,
            "file_absent": landed_ids,
        }
        default_reason = (
            "company_page"
            if page_types.get(landing_id) == PAGE_TYPES[0]
            else "nothing_extracted"
        )
        return next(
            (
                reason
                for reason, passed_ids in passed_ids_by_check.items()
                if landing_id not in passed_ids
            ),
            default_reason,
        )

    ids_without_facts = ledger.keys() - {row[4] for row in expected}
    assert_rows_equal(
        result.zone.read("landings_without_facts"),
        [(key, paths.get(key), get_no_facts_reason(key)) for key in ids_without_facts],
    )


def test_fact_with_multiple_landings_raises_and_commits_nothing(
    spark, tmp_path, output
):
    file_name = "1-INFO-EMP-LINKEDIN.html"
    lake = Lake.of(
        tmp_path,
        web_files=[
            (file_name, utc(2021, 1, 1), '<h1 class="topcard__title">Chef</h1>')
        ],
        metadata_technique=[
            (7, "fichier_cible", file_name),
            (7, "fichier_source", "a"),
            (7, "fichier_source", "b"),
        ],
    )
    with pytest.raises(IntegrityError, match="row 1 of f_offres has 2 landings"):
        fact_lineage(spark, lake.folder, output)
    assert not History(spark, output).commits()
