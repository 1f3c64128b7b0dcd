from pyspark.sql.functions import col, lit

from jobmart.plans import increments
from jobmart.sources.tables import Table
from jobmart.sources.zones import Zone
from tests.support import Lake, assert_rows_equal, result_of, stopping_at, utc


def get_upserted_companies(lake):
    """Return the expected company rows after the upsert, excluding the category column."""
    sector_ids = {
        label: sector_id
        for sector_id, label in sorted(lake.rows("d_secteur"), reverse=True)
    }
    pages = sorted(
        (record for record in lake.records if record["key"][1] == "GLASSDOOR_SOC"),
        key=lambda record: record["key"],
    )
    latest_pages = {
        page["nom_entreprise"]: page for page in pages if page["nom_entreprise"]
    }
    companies, existing_names = [], set()
    for company_id, sector, name, size, _ in lake.expected("company_dimension_clean"):
        existing_names.add((name or "").strip())
        page = latest_pages.get((name or "").strip(), {})
        new_sector = sector_ids.get(page.get("secteur"), sector)
        new_size = page.get("taille") or size
        companies.append(
            (
                company_id,
                new_sector,
                name,
                new_size,
                "unchanged" if (new_sector, new_size) == (sector, size) else "updated",
            )
        )
    new_pages = sorted(
        (page for name, page in latest_pages.items() if name not in existing_names),
        key=lambda page: page["key"],
    )
    for company_id, page in enumerate(
        new_pages, max((row[0] for row in lake.rows("d_entreprise")), default=0) + 1
    ):
        companies.append(
            (
                company_id,
                sector_ids.get(page["secteur"], 42),
                page["nom_entreprise"],
                page["taille"] or "Inconnu",
                "inserted",
            )
        )
    return companies


@result_of(increments.company_dimension_upsert)
def test_companies_are_updated_and_inserted(result, lake, tmp_path):
    expected = get_upserted_companies(lake)
    sizes_lake = Lake.of(
        tmp_path, d_entreprise=[(row[0], None, None, row[3]) for row in expected]
    )
    category_by_id = {
        row[0]: row[4] for row in sizes_lake.expected("company_dimension_clean")
    }
    assert_rows_equal(
        result, [(*row[:4], category_by_id[row[0]], row[4]) for row in expected]
    )


def test_company_upsert_recovers_from_interruption_and_is_idempotent(
    spark, awkward_lake, output
):
    with stopping_at("upsert-"):
        increments.company_dimension_upsert(spark, awkward_lake.folder, output)
    assert_rows_equal(
        Zone(spark, output).read("d_entreprise"),
        awkward_lake.expected("company_dimension_clean"),
    )

    first_run_df = increments.company_dimension_upsert(
        spark, awkward_lake.folder, output
    )
    assert_rows_equal(
        first_run_df.drop("categorie"), get_upserted_companies(awkward_lake)
    )
    second_run_df = increments.company_dimension_upsert(
        spark, awkward_lake.folder, output
    )
    assert_rows_equal(
        second_run_df, first_run_df.withColumn("action", lit("unchanged"))
    )


def test_merge_interrupted_between_dimensions_resumes_without_duplicates(
    spark, awkward_lake, output
):
    expected = awkward_lake.expected("dimension_members_merge")
    with stopping_at("d_secteur.*append-"):
        increments.dimension_members_merge(spark, awkward_lake.folder, output)

    resumed_df = increments.dimension_members_merge(spark, awkward_lake.folder, output)
    assert_rows_equal(
        resumed_df, [(*row[:3], row[3] and row[0] == "d_secteur") for row in expected]
    )
    assert_rows_equal(
        increments.dimension_members_merge(spark, awkward_lake.folder, output),
        [(*row[:3], False) for row in expected],
    )


def test_offer_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_lake, output
):
    offers_df = Zone(spark, awkward_lake.folder).read("f_offres")
    table = Table(spark, output)
    year_filters = {
        year: col("date_ingestion").between(utc(year, 1, 1), utc(year, 12, 31, 23, 59))
        for year in (2020, 2021, 2022)
    }
    ids_by_year = {
        year: {row[0] for row in awkward_lake.rows("f_offres") if row[-1].year == year}
        for year in year_filters
    }

    batch_metrics = [
        increments.upsert_offers(table, offers_df.where(year_filters[year]))
        for year in (2021, 2022, 2020, 2022)
    ]

    assert_rows_equal(table.read(), awkward_lake.expected("offers_upsert_latest"))
    assert [
        (metrics["rows_inserted"], metrics["rows_updated"]) for metrics in batch_metrics
    ] == [
        (len(ids_by_year[2021]), 0),
        (
            len(ids_by_year[2022] - ids_by_year[2021]),
            len(ids_by_year[2022] & ids_by_year[2021]),
        ),
        (len(ids_by_year[2020] - ids_by_year[2021] - ids_by_year[2022]), 0),
        (0, 0),
    ]
