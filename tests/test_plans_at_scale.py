"""Check the physical plan properties that let the jobs scale to tables far larger than the test data."""

import re

import pytest

from jobmart.operators.resolution import remap_companies
from jobmart.plans import (
    company_reports,
    ingestion,
    offer_reports,
    page_fields,
    quality,
    star_build,
    word_reports,
)
from jobmart.sources.workspace import stage
from jobmart.sources.zones import Zone
from tests.support import Lake, assert_rows_equal, utc


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def lopsided_lake(tmp_path_factory):
    """Build a skewed lake in which one company has half of all offers and one city has a third."""
    offers = [
        (
            n,
            n % 2 and n % 997,
            n % 3 and n % 499,
            1,
            "titre",
            "texte",
            "2021-01-01",
            utc(2022, 1, 1),
        )
        for n in range(40_000)
    ]
    return Lake.of(
        tmp_path_factory.mktemp("lopsided"),
        f_offres=offers,
        d_entreprise=[(n, f"{n % 3}.0", f"nom {n}", None) for n in range(990)],
        d_ville=[(n, f"ville {n}") for n in range(499)],
        d_secteur=enumerate("abc"),
    )


@pytest.fixture
def as_if_large(settings):
    """Scale Spark's size thresholds down to the test data, otherwise leaving skew handling at its defaults."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "40k",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.parametrize(
    "report",
    [
        offer_reports.offers_by_sector,
        offer_reports.offers_by_city,
        offer_reports.offers_by_company,
        quality.star_orphan_keys,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_use_skew_join_when_dimensions_are_too_large_to_broadcast(
    spark, as_if_large, lopsided_lake, report
):
    result_df = report(spark, lopsided_lake.folder)
    assert_rows_equal(result_df.collect(), lopsided_lake.expected(report.__name__))
    assert "skew=true" in get_executed_plan(result_df)


def test_fact_remap_uses_skew_join_for_hot_company(spark, as_if_large, lopsided_lake):
    clusters_df = stage(
        spark.range(500).selectExpr(
            "id AS id_entreprise", "499L AS kept_id", "id < 499 AS removed"
        )
    )
    remapped_df = remap_companies(
        Zone(spark, lopsided_lake.folder).read("f_offres"), clusters_df
    )
    assert min(row.id_entreprise for row in remapped_df.collect()) == 499
    assert "skew=true" in get_executed_plan(remapped_df)


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (offer_reports.offers_slicer_cube, 0),
        (word_reports.top_words_by_company, 0),
        (company_reports.reviews_by_year_and_stars, 0),
        (page_fields.company_page_fields, 1),
        (page_fields.review_page_items, 1),
        (quality.extraction_coverage, 1),
        (star_build.reviews_json_explode, 0),
    ],
)
def test_python_udfs_run_once_and_only_for_html_parsing(
    spark, awkward_lake, query, python_steps
):
    plan = get_executed_plan(query(spark, awkward_lake.folder))
    assert re.findall(r"\w*EvalPython", plan) == ["ArrowEvalPython"] * python_steps
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def get_hash_exchanges(df):
    """Yield the partitioning and output columns of each hash exchange in the initial physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange" and "hashpartitioning" in (
            partitioning := node.outputPartitioning().toString()
        ):
            yield partitioning, list(node.schema().fieldNames())


def test_pages_are_parsed_before_any_join(spark, settings, awkward_lake, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(Zone, "add", lambda zone, name, df: df)
    shuffled_columns = [
        columns
        for _, columns in get_hash_exchanges(
            ingestion.curated_zone_extract(spark, awkward_lake.folder)
        )
    ]
    assert shuffled_columns and not any(
        "html" in columns for columns in shuffled_columns
    )


@pytest.mark.parametrize(
    "build", [star_build.offers_fact_build, star_build.reviews_fact_build]
)
def test_facts_are_not_shuffled_on_job_level_or_rating(
    spark, settings, awkward_lake, build
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    assert not any(
        re.search("type_poste|note", partitioning)
        for partitioning, _ in get_hash_exchanges(build(spark, awkward_lake.folder))
    )


def test_offer_counts_prune_text_column(spark, awkward_lake):
    assert "contenu" not in get_executed_plan(
        offer_reports.offers_growth_monthly_by_sector(spark, awkward_lake.folder)
    )


def test_top_words_by_company_applies_group_limit_before_shuffle(spark, awkward_lake):
    plan = get_executed_plan(
        word_reports.top_words_by_company(spark, awkward_lake.folder)
    )
    assert re.search("WindowGroupLimit .* Partial", plan)
