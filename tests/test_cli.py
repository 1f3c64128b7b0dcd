from datetime import date

import pytest

from jobmart import cli
from tests.support import assert_rows_equal


def test_jobs_are_discovered_and_listed_in_help():
    assert {
        "pages_to_warehouse",
        "offers_by_city",
        "stream_offers_daily",
    } <= cli.discover_jobs().keys()
    assert all(
        name in cli.build_parser().format_help()
        for name in ("company_dedupe", "top_words")
    )


@pytest.mark.parametrize(
    ("line", "options"),
    [
        (
            "facts_company_remap lake --in-place --threshold 0.9",
            {"in_place": True, "threshold": 0.9},
        ),
        (
            "offers_page_report lake --sectors Eau Banque --levels",
            {"sectors": ["Eau", "Banque"], "levels": []},
        ),
        ("calendar_dimension lake --start 2020-02-01", {"start": date(2020, 2, 1)}),
        (
            'landing_zone_ingest lake --routes {"*.htm":"A/B"}',
            {"routes": {"*.htm": "A/B"}},
        ),
    ],
)
def test_options_are_parsed_to_job_parameter_types(line, options):
    parsed = vars(cli.build_parser().parse_args(line.split()))
    assert parsed == options | {
        "job": cli.discover_jobs()[line.split()[0]],
        "folder": "lake",
        "save": None,
    }


def test_save_option_writes_result_as_parquet(spark, awkward_lake, output):
    cli.main(
        [
            "stream_offers_daily",
            awkward_lake.folder,
            "--files-per-batch",
            "1",
            "--save",
            output,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output), awkward_lake.expected("stream_offers_daily")
    )
