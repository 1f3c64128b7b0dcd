from collections import Counter

import pytest
from pyspark.sql.functions import lit

from jobmart.plans import offer_reports, publishing, word_reports
from jobmart.plans.lake import pages_to_warehouse
from jobmart.plans.publishing import (
    IntegrityError,
    production_zone_publish,
    semantic_model_refresh,
)
from jobmart.sources.history import History
from jobmart.sources.landing_zone import LandingZone
from jobmart.sources.zones import Zone
from tests.brute_force import pages, star
from tests.support import (
    Lake,
    assert_rows_equal,
    result_of,
    stopping_at,
    utc,
    write_table,
)


def published(lake):
    """Return the expected rows of the seven production tables built from a raw star schema."""
    resolution = lake.resolution
    get_survivor_id = lake.resolution.kept
    review_texts = {
        review_id: (cons, pros)
        for review_id, pros, cons in lake.expected("reviews_wordcloud_text")
    }
    return {
        "d_ville": lake.expected("city_dimension_clean"),
        "d_secteur": lake.expected("sector_default_member"),
        "d_type_poste": lake.rows("d_type_poste"),
        "d_note": lake.rows("d_note"),
        "d_entreprise": [
            (*row, resolution.names[row[0]], resolution.unknowns[row[0]])
            for row in resolution.survivors()
        ],
        "f_offres": [
            (row[0], get_survivor_id(row[1]), *row[2:])
            for row in lake.expected("offers_clean")
        ],
        "f_avis": [
            (*row[:5], *review_texts[row[0]], get_survivor_id(row[7]))
            for row in lake.expected("reviews_clean")
        ],
    }


def run_company_pipeline(files, folder):
    """Run the reference pipeline on saved pages and yield one summary row per published company."""
    raw_tables = star.build(
        star.records(
            pages.build_curated_rows(
                [path for path, *_ in pages.landings(files)], files
            )
        )
    )
    default_sector_id = (
        len(raw_tables["d_secteur"]) + 1 if len(raw_tables["d_secteur"]) >= 42 else 42
    )
    raw_tables["d_entreprise"] = [
        (company_id, str(sector_id or ""), name, size)
        for company_id, sector_id, name, size in raw_tables["d_entreprise"]
    ]
    facts = {
        name: [(*row, utc(2020, 1, 1)) for row in raw_tables[name]]
        for name in ("f_offres", "f_avis")
    }
    tables = published(Lake.of(folder, **raw_tables | facts))
    sector_labels = dict(raw_tables["d_secteur"]) | {default_sector_id: "sans secteur"}
    sector_by_company = {
        company_id: sector_labels[int(sector_id or default_sector_id)]
        for company_id, sector_id, *_ in raw_tables["d_entreprise"]
    }
    review_counts = Counter(row[7] for row in tables["f_avis"])
    for company_id, _, name, _, category, *_ in tables["d_entreprise"]:
        offer_dates = [row[6] for row in tables["f_offres"] if row[1] == company_id]
        yield company_id, name, category, sector_by_company[company_id], len(
            offer_dates
        ), review_counts[company_id], max(filter(None, offer_dates), default=None)


def company_page(name, sector):
    blocks = "".join(
        f'<div class="infoEntity"><span>{value}</span></div>'
        for value in ["", "Lyon", "9", "", "", sector]
    )
    return f'<h1 class="strong tightAll"><span>{name}</span></h1>{blocks}'


@result_of(production_zone_publish)
def test_production_zone_publish(result, lake):
    tables = published(lake)
    for name, rows in tables.items():
        assert_rows_equal(result.zone.read(name), rows)

    company_id_index = {"d_entreprise": 0, "f_offres": 1, "f_avis": 7}
    cleaned_facts = {
        "f_offres": lake.expected("offers_clean"),
        "f_avis": lake.expected("reviews_clean"),
    }

    def summarize_table(name):
        original_ids = [
            row[company_id_index[name]] for row in cleaned_facts.get(name, [])
        ]
        num_companies = (
            len({row[company_id_index[name]] for row in tables[name]} - {None})
            if name in company_id_index
            else None
        )
        return (
            name,
            len(lake.rows(name)),
            len(tables[name]),
            sum(
                lake.resolution.kept(company_id) != company_id
                for company_id in original_ids
            ),
            num_companies,
        )

    assert_rows_equal(result, map(summarize_table, tables))


def test_reports_run_on_previous_release_after_failed_integrity_check(
    spark, awkward_lake, output, monkeypatch
):
    production_zone_publish(spark, awkward_lake.folder, output)
    monkeypatch.setattr(
        publishing,
        "remap_companies",
        lambda fact_df, _: fact_df.withColumn("replaced", lit(False)),
    )
    with pytest.raises(IntegrityError, match="removed companies"):
        production_zone_publish(spark, awkward_lake.folder, output)

    assert len(History(spark, output).commits()) == 1
    for report in (
        offer_reports.offers_by_city,
        offer_reports.offers_growth_yearly,
        word_reports.top_words,
    ):
        assert_rows_equal(report(spark, output), awkward_lake.expected(report.__name__))
    assert semantic_model_refresh(spark, output).count() == 8


def test_publish_validates_input_schemas_first(spark, tmp_path, output):
    lake = Lake.of(tmp_path / "raw")
    lake.query(
        f"COPY (SELECT 1::BIGINT AS id_ville) TO '{lake.folder}/d_ville.parquet'"
    )
    with pytest.raises(ValueError, match="d_ville.parquet lacks the columns ville"):
        production_zone_publish(spark, lake.folder, output)


def test_semantic_model_includes_ratings_and_is_unchanged_after_duplicate_key_error(
    spark, awkward_lake, tmp_path, output
):
    semantic_model_refresh(spark, awkward_lake.folder, output)
    with pytest.raises(IntegrityError, match="f_offres.id_ville"):
        semantic_model_refresh(
            spark, Lake.of(tmp_path, d_ville=[(1, "Lyon"), (1, "Nice")]).folder, output
        )

    model = Zone(spark, output)
    assert len(model.schemas) == 8
    valid_review_ids = {row[0] for row in awkward_lake.expected("reviews_clean")}
    tables = {name: awkward_lake.rows(name) for name in ("d_entreprise", "d_note")}
    filtered_lake = Lake.of(
        tmp_path / "kept",
        f_avis=[
            row for row in awkward_lake.rows("f_avis") if row[0] in valid_review_ids
        ],
        **tables,
    )
    expected_stars = [
        (row[0], row[-1]) for row in filtered_lake.expected("company_ratings")
    ]
    assert_rows_equal(
        model.read("d_entreprise").select("id_entreprise", "etoiles"), expected_stars
    )
    assert_rows_equal(
        model.read("d_note"), [row[:-1] for row in awkward_lake.expected("note_stars")]
    )


@result_of(pages_to_warehouse)
def test_pages_to_warehouse(result, lake, tmp_path):
    assert_rows_equal(result, run_company_pipeline(lake.dicts("web_files"), tmp_path))


def test_pipeline_resumes_after_interruption_and_ingests_new_pages(
    spark, tmp_path, output
):
    source_dir, files = tmp_path / "source", []
    source_dir.mkdir()

    def write_company_pages(sectors):
        for sector in sectors:
            name = f"{len(files)}-INFO-SOC-GLASSDOOR.html"
            files.append(
                {"file_name": name, "html": company_page(f"{len(files)}" * 3, sector)}
            )
            (source_dir / name).write_text(files[-1]["html"])

    def count_releases():
        return [
            len(History(spark, f"{output}/{zone}").commits())
            for zone in ("curated", "raw_star", "production")
        ]

    write_company_pages(["", "Eau"])
    with stopping_at("production"):
        pages_to_warehouse(spark, str(source_dir), output)
    assert_rows_equal(
        pages_to_warehouse(spark, str(source_dir), output),
        run_company_pipeline(files, tmp_path / "first"),
    )
    assert count_releases() == [1, 1, 1]

    # Add enough sectors that the default sector's usual ID (42) is already taken.
    write_company_pages([f"Secteur {number}" for number in range(45)])
    assert_rows_equal(
        pages_to_warehouse(spark, str(source_dir), output),
        run_company_pipeline(files, tmp_path / "second"),
    )
    assert count_releases() == [2, 2, 2]
    assert LandingZone(spark, output).ledger.counts() == {"landings": 45, "last_id": 47}
    expected_counts = {
        "metadata_descriptives": 47 * 4,
        "page_landings": 47,
        "absent_pages": 0,
        "extraction_errors": 0,
    }
    assert Zone(spark, f"{output}/curated").counts == expected_counts
    assert Zone(spark, f"{output}/raw_star").counts["d_secteur"] == 46
    assert Zone(spark, f"{output}/production").counts["d_secteur"] == 47
    parsed_folders = sorted((tmp_path / "output/curated/parsed_pages").glob("*/v*"))
    assert [spark.read.parquet(str(folder)).count() for folder in parsed_folders] == [
        2 * 4,
        45 * 4,
    ]

    write_table(source_dir / "stop_words.parquet", "stop_words", [("le",)])
    pages_to_warehouse(spark, str(source_dir), output)
    assert count_releases() == [2, 2, 3]
