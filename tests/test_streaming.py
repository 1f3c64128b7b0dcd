"""Tests for streaming jobs with out-of-order input split into micro-batches and crashes injected around commits."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random
from shutil import copytree, ignore_patterns

import pytest

from jobmart.sources.landing_zone import LandingZone
from jobmart.sources.tables import MissingTableError
from jobmart.sources.zones import Zone
from jobmart.streaming import offers, reviews
from jobmart.streaming.pages import (
    stream_eav_assemble,
    stream_landing_ingest,
    stream_page_extract,
)
from jobmart.streaming.runner import Pace
from tests.brute_force import pages
from tests.support import assert_rows_equal, result_of, stopping_at, write_table

SOURCE_TABLES = {
    stream_eav_assemble: "metadata_descriptives",
    offers.stream_offers_daily: "f_offres",
    offers.stream_offers_current_by_city: "f_offres",
    reviews.stream_reviews_clean: "f_avis",
    reviews.stream_company_ratings: "f_avis",
}


@pytest.fixture
def run_with_stops(spark, settings, awkward_lake, tmp_path, output):
    settings({"spark.sql.shuffle.partitions": "2"})

    def run(stream, table_name):
        lake_dir = copytree(
            awkward_lake.folder,
            tmp_path / "lake",
            ignore=ignore_patterns(f"{table_name}.parquet"),
        )
        rows = awkward_lake.rows(table_name)
        Random(0).shuffle(rows)

        def write_and_process(*parts):
            for part in parts:
                write_table(
                    lake_dir / f"{table_name}.parquet" / f"{part}.parquet",
                    table_name,
                    rows[part::3],
                )
            return stream(spark, str(lake_dir), output, Pace(files_per_batch=1))

        with stopping_at("/v000001-", after_commit=True):
            write_and_process(0)
        with stopping_at("/v000002-"):
            write_and_process(1)
        return write_and_process(2)

    return run


def build_page_metadata_rows(lake):
    return [
        (name, *row)
        for name, _, html in lake.rows("web_files")
        for row in pages.extract_page_metadata(name, html)
    ]


def assert_all_ingested(ledger_df, lake):
    expected = pages.landings(lake.dicts("web_files"))
    assert_rows_equal(ledger_df.drop("object_id"), expected)
    assert_rows_equal(
        ledger_df.select("object_id"), [(i + 1,) for i in range(len(expected))]
    )


@pytest.mark.parametrize("stream", SOURCE_TABLES, ids=lambda stream: stream.__name__)
def test_result_is_unaffected_by_batch_boundaries_and_crashes(
    run_with_stops, awkward_lake, stream
):
    assert_rows_equal(
        run_with_stops(stream, SOURCE_TABLES[stream]),
        awkward_lake.expected(stream.__name__),
    )


def test_eav_assembly_does_not_use_state_store(spark, awkward_lake, tmp_path):
    stream_eav_assemble(spark, awkward_lake.folder, str(tmp_path))
    assert list(tmp_path.glob("*/_stream/commits")) and not list(
        tmp_path.glob("*/_stream/state")
    )


@result_of(stream_page_extract)
def test_page_extraction_matches_brute_force(result, lake):
    assert_rows_equal(result, build_page_metadata_rows(lake))


def test_page_extraction_recovers_from_crashes(run_with_stops, awkward_lake):
    assert_rows_equal(
        run_with_stops(stream_page_extract, "web_files"),
        build_page_metadata_rows(awkward_lake),
    )


def test_landing_ingestion_records_all_pages(spark, lake):
    assert_all_ingested(stream_landing_ingest(spark, lake.folder), lake)


def test_landing_ingestion_recovers_from_crashes(
    spark, run_with_stops, awkward_lake, output
):
    ledger_df = run_with_stops(stream_landing_ingest, "web_files")
    assert_all_ingested(ledger_df, awkward_lake)
    landing_zone = LandingZone(spark, output)
    html_by_name = {name: html for name, _, html in awkward_lake.rows("web_files")}
    assert landing_zone.ledger.read().count() == 3 * ledger_df.count()
    assert all(
        html_by_name[name] == text
        for name, text in landing_zone.pages()
        .selectExpr("file_name", "string(content)")
        .collect()
    )


def test_empty_source_returns_empty_table(spark, tmp_path):
    (tmp_path / "web_files.parquet").mkdir()
    assert stream_page_extract(spark, str(tmp_path)).isEmpty()
    assert stream_landing_ingest(spark, str(tmp_path)).isEmpty()


def test_rejects_missing_or_versioned_source_table(spark, awkward_lake, output):
    with pytest.raises(MissingTableError):
        stream_page_extract(spark, output)
    Zone(spark, output).table("web_files").replace(
        Zone(spark, awkward_lake.folder).read("web_files")
    )
    with pytest.raises(ValueError, match="plain files"):
        stream_page_extract(spark, output)


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward_lake, output):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            offers.stream_offers_daily,
            spark,
            awkward_lake.folder,
            output,
            Pace(interval="1 second"),
        )
        while not (
            future.done() or any(query.lastProgress for query in spark.streams.active)
        ):
            time.sleep(0.2)
        was_running = not future.done()
        had_written = Zone(spark, output).table("daily_offers").exists()
        for query in spark.streams.active:
            query.stop()
    assert_rows_equal(future.result(), awkward_lake.expected("stream_offers_daily"))
    assert was_running and had_written
