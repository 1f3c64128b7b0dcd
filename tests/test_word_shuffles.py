"""Tests that a company's top words are computed within a partition unless its reviews exceed one batch."""

from string import ascii_lowercase

import pytest

from jobmart.plans.word_reports import top_words_by_company
from tests.support import Lake, assert_rows_equal, sum_shuffle_metric, utc

COMPANIES, LARGE = 40, 1


@pytest.fixture(scope="module")
def varied_lake(tmp_path_factory):
    """Build a lake of synthetic 60-word reviews: two per company, plus many more for one large company.

    Some reviews are duplicated or lack a company, text or content. Pairs of companies share a name, and two
    companies have a null name.
    """

    def make_text(n):
        return " ".join(
            f"mot{ascii_lowercase[k % 26]}{ascii_lowercase[k // 26]}"
            for k in range(n % 9, n % 9 + 60)
        )

    company_ids = [*range(COMPANIES), *range(COMPANIES), *[LARGE] * 30, None, 999]
    loaded_at = utc(2022, 1, 1)
    reviews = [
        (n, 1, None, "avis", make_text(n), make_text(2 * n), company_id, loaded_at)
        for n, company_id in enumerate(company_ids)
    ]
    edge_case_reviews = [
        (500, 1, None, "avis", None, "", 2, loaded_at),
        (501, 1, None, " ", "seul", "seul", 2, loaded_at),
    ]
    company_sizes = ["De 1 à 50 employés", "De 1 à 50 employés", None]
    return Lake.of(
        tmp_path_factory.mktemp("varied"),
        f_avis=[*reviews, *reviews[::7], *edge_case_reviews],
        f_offres=[
            (n, n, 1, 1, "titre", "texte", "2021-01-01", loaded_at)
            for n in range(0, COMPANIES - 4, 2)
        ],
        d_entreprise=[
            (n, "1", None if n in (4, 5) else f"nom {n // 2}", company_sizes[n % 3])
            for n in range(COMPANIES)
        ],
    )


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    monkeypatch.setattr("jobmart.operators.words.REVIEWS_PER_TASK", 160)


def test_shuffles_words_only_for_large_companies(spark, varied_lake):
    actual_df = top_words_by_company(spark, varied_lake.folder)
    assert_rows_equal(actual_df.collect(), varied_lake.expected("top_words_by_company"))
    assert 0 < sum_shuffle_metric(actual_df, "shuffleRecordsWritten") < 50 * COMPANIES
