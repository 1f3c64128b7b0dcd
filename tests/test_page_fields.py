import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobmart.functions.markup import Page
from jobmart.functions.page_layouts import JOB_PAGE, PAGE_RULES, REVIEW_PAGE
from jobmart.plans import page_fields, quality
from tests import awkward
from tests.brute_force import pages
from tests.support import assert_rows_equal, result_of


def read(page_type, html):
    root = Page(html).root()
    return {field: rule(root) for field, rule in PAGE_RULES[page_type].items()}


def saved(lake, pattern):
    return [
        (file["file_name"], file["html"])
        for file in pages.matching(lake.dicts("web_files"), pattern)
    ]


@result_of(page_fields.job_page_fields)
def test_job_pages(result, lake):
    expected = [
        (name, *pages.job_fields(html).values())
        for name, html in saved(lake, pages.JOB)
    ]
    assert_rows_equal(result, expected)


@result_of(page_fields.company_page_fields)
def test_company_pages(result, lake):
    expected = [
        (name, *pages.company_fields(html).values())
        for name, html in saved(lake, pages.COMPANY)
    ]
    assert_rows_equal(result, [(*row, None in row) for row in expected])


@result_of(page_fields.review_page_fields)
def test_review_pages(result, lake):
    expected = [
        (name, *pages.review_page_fields(html).values())
        for name, html in saved(lake, pages.REVIEW)
    ]
    assert_rows_equal(result, expected)


@result_of(page_fields.review_page_items)
def test_review_page_items(result, lake):
    expected = [
        (name, position, *item.values())
        for name, html in saved(lake, pages.REVIEW)
        for position, item in enumerate(pages.extract_review_items(html), 1)
    ]
    assert_rows_equal(result, expected)


@result_of(page_fields.review_page_json)
def test_review_page_json(result, lake):
    files = saved(lake, pages.REVIEW)
    expected = [
        (
            name,
            len(list(pages.extract_review_items(html))),
            pages.build_review_json(html),
        )
        for name, html in files
    ]
    assert_rows_equal(result, expected)


@result_of(quality.extraction_coverage)
def test_extraction_coverage(result, lake):
    assert_rows_equal(result, pages.compute_field_coverage(lake.dicts("web_files")))


@given(
    st.lists(
        st.sampled_from(awkward.HTML_FRAGMENTS + awkward.PAGE_TEXTS), max_size=60
    ).map("".join)
)
def test_parser_matches_full_tree_parser_on_random_markup(html):
    for pattern, page_type in pages.PAGE_TYPES.items():
        assert read(page_type, html) == {
            field: value
            for _, field, value in pages.extract_page_metadata(pattern, html)
        }


@given(st.text("<>/!-=\"' &#;abp1script"))
def test_parser_does_not_raise_on_malformed_input(html):
    for page_type in PAGE_RULES:
        read(page_type, html)


def test_page_truncated_inside_tag_keeps_preceding_text():
    html = '<h1 class="topcard__title">Chef <b>de</b> rang<a href="x>y'
    assert read(JOB_PAGE, html)["libelle_emploi"] == "Chef de rang"


def test_rating_with_decimal_comma_falls_back_to_next_layout():
    html = '<div class="rating">4,5</div><div class="ratingNum"><b> 3.9 </b></div>'
    assert read(REVIEW_PAGE, html)["note_moy_entreprise"] == "3.9"


def test_lone_surrogate_escape_is_replaced():
    html = '<script type="application/ld+json">{"datePosted": "\\ud800"}</script>'
    assert read(JOB_PAGE, html)["date_posted"] == "\N{REPLACEMENT CHARACTER}"


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<div></span>", "<a ", "<a b='", "<!--", "<script>", "<script ", "<"],
)
def test_pathological_pages_parse_in_linear_time(unit):
    start = time.process_time()
    for page_type in PAGE_RULES:
        read(page_type, unit * 50_000)
    assert time.process_time() - start < 10
