"""Check that every job and report expressible in plain SQL matches its reference query."""

import pytest

from jobmart.plain_sql import build_statement
from jobmart.plans import (
    cleaning,
    company_reports,
    handoff,
    increments,
    matching,
    measures,
    offer_reports,
    publishing,
    quality,
    report_pages,
    star_build,
    word_reports,
)
from jobmart.streaming import offers, pages, reviews
from tests.support import assert_rows_equal

QUERIES = [
    handoff.eav_csv_export,
    handoff.facts_csv_export,
    star_build.eav_pivot_wide,
    star_build.label_dimensions_build,
    star_build.company_dimension_build,
    star_build.offers_fact_build,
    star_build.company_headquarters,
    star_build.job_type_from_title,
    cleaning.city_country_split,
    cleaning.city_dimension_clean,
    cleaning.sector_default_member,
    cleaning.company_dimension_clean,
    cleaning.company_size_band_numeric,
    cleaning.offers_clean,
    cleaning.reviews_drop_blank,
    cleaning.reviews_clean,
    cleaning.reviews_wordcloud_text,
    cleaning.review_dates_parse,
    matching.company_match_keys,
    increments.dimension_members_merge,
    increments.offers_upsert_latest,
    publishing.semantic_model_refresh,
    quality.landing_ledger_audit,
    quality.star_orphan_keys,
    quality.missing_value_profile,
    offer_reports.offers_by_city,
    offer_reports.offers_by_sector,
    offer_reports.offers_by_level,
    offer_reports.offers_by_company,
    offer_reports.offer_details_drillthrough,
    offer_reports.calendar_dimension,
    offer_reports.offers_by_period_mean_line,
    offer_reports.offers_calendar_drill,
    offer_reports.offers_growth_yearly,
    offer_reports.offers_growth_monthly_by_sector,
    offer_reports.offers_slicer_cube,
    company_reports.headline_totals,
    company_reports.companies_by_category,
    company_reports.company_attractiveness,
    company_reports.note_stars,
    company_reports.company_ratings,
    company_reports.sector_ratings,
    company_reports.reviews_by_year_and_stars,
    word_reports.top_words,
    word_reports.top_words_by_company,
    company_reports.company_profiles,
    measures.market_measures,
    report_pages.slicer_values,
    report_pages.offers_page_report,
    report_pages.company_page_report,
    report_pages.archive_page_report,
    report_pages.report_cross_filter,
    pages.stream_eav_assemble,
    offers.stream_offers_daily,
    offers.stream_offers_current_by_city,
    reviews.stream_reviews_clean,
    reviews.stream_company_ratings,
]


@pytest.mark.parametrize("job", QUERIES, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(result, lake, job):
    expected = lake.database.sql(build_statement(job.__name__))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())
