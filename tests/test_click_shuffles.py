"""Test that cross-filter word clouds for company names are aggregated within the partition holding their reviews."""

import pytest

from jobmart.plans import report_pages
from jobmart.plans.model import StarSchema
from tests import test_word_shuffles
from tests.support import Lake, assert_rows_equal, sum_shuffle_metric, utc

varied_lake = test_word_shuffles.varied_lake


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    monkeypatch.setattr("jobmart.operators.words.REVIEWS_PER_TASK", 160)


def test_shuffles_words_only_for_categories_and_skewed_names(spark, varied_lake):
    result = report_pages.report_cross_filter(spark, varied_lake.folder)
    assert_rows_equal(result.collect(), varied_lake.expected("report_cross_filter"))
    assert (
        0
        < sum_shuffle_metric(result, "shuffleRecordsWritten")
        < 100 * test_word_shuffles.COMPANIES
    )


def test_duplicate_company_row_doubles_word_counts(spark, tmp_path):
    """The company and its review are synthetic test data."""
    ingested_at = utc(2022, 1, 1)
    lake = Lake.of(
        tmp_path,
        f_avis=[(1, 1, None, "avis", None, "cantine", 1, ingested_at)] * 3,
        f_offres=[(1, 1, 1, 1, "titre", "texte", "2021-01-01", ingested_at)],
        d_entreprise=[(1, "1", None, "De 1 à 50 employés")] * 2,
    )
    words_df = report_pages._cross_filter_companies(
        StarSchema(spark, lake.folder)
    ).where("visual = 'avantage'")
    assert_rows_equal(
        words_df.select("click_visual", "label", "n"),
        [("offres", "cantine", 2), ("categorie", "cantine", 2)],
    )
