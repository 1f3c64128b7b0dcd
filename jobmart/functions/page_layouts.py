"""Field extraction rules for the three page types. Update this file when a site changes its layout."""

import json
import re
from collections.abc import Callable

from jobmart.functions.markup import Element
from jobmart.functions.page_faults import try_extract
from jobmart.functions.review_json import serialize_reviews
from jobmart.functions.text import WHITE_SPACE

ExtractionRule = Callable[[Element], str | None]

COMPANY_PAGE = "GLASSDOOR_SOC"
JOB_PAGE = "LINKEDIN_EMP"
REVIEW_PAGE = "GLASSDOOR_AVIS"

# Path glob for each page type. The first match wins.
PAGE_PATTERNS = {
    COMPANY_PAGE: "*INFO-SOC-GLASSDOOR*.html",
    REVIEW_PAGE: "*AVIS-SOC-GLASSDOOR*.html",
    JOB_PAGE: "*INFO-EMP-LINKEDIN*.html",
}

_NUMBER = re.compile(r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)")
_ONE_DECIMAL = re.compile(r"\d\.\d")
# JSON escapes can produce lone surrogates, which cannot be encoded as UTF-8.
_SURROGATE = re.compile("[\\ud800-\\udfff]")
_NOT_JSON = object()


def select_by_class(
    tag: str, classes: str = "", nth: int = 1, take: ExtractionRule = Element.text
) -> ExtractionRule:
    """Build a rule that applies ``take`` to the nth matching element (1-based), or returns None if there are fewer."""

    def rule(scope: Element) -> str | None:
        matches = scope.select(tag, classes)
        return take(matches[nth - 1]) if len(matches) >= nth else None

    return rule


def select_by_attribute(
    tag: str, attribute: str, predicate: Callable[[str], bool], take: ExtractionRule
) -> ExtractionRule:
    """Build a rule that applies ``take`` to the first ``tag`` element whose attribute satisfies ``predicate``."""

    def rule(scope: Element) -> str | None:
        element = next(
            (
                candidate
                for candidate in scope.select(tag)
                if predicate(candidate.attribute(attribute) or "")
            ),
            None,
        )
        return element and take(element)

    return rule


def _stripped_text(element: Element) -> str:
    return "".join(segment.strip(WHITE_SPACE) for segment in element.pieces())


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _select_json_ld(take: Callable[[object], str | None]) -> ExtractionRule:
    """Build a rule that applies ``take`` to the parsed value of a page's first JSON-LD script."""

    def parse_script(script: Element) -> str | None:
        try:
            value = json.loads(
                script.code(), parse_constant=_reject_constant, parse_int=float
            )
        except ValueError:
            value = _NOT_JSON
        return take(value)

    return select_by_attribute(
        "script",
        "type",
        lambda mime_type: mime_type == "application/ld+json",
        parse_script,
    )


def _extract_date_posted(value: object) -> str | None:
    date_posted = value.get("datePosted") if isinstance(value, dict) else None
    return (
        _SURROGATE.sub("\N{REPLACEMENT CHARACTER}", date_posted)
        if isinstance(date_posted, str)
        else None
    )


def broken_linked_data(root: Element) -> str | None:
    """Return the reason a page's JSON-LD script cannot be parsed, or None if it is valid or absent."""
    try:
        return _select_json_ld(
            lambda value: "not JSON" if value is _NOT_JSON else None
        )(root)
    except RecursionError:
        return "nested too deeply"


# Selectors for the mean score in successive layouts of the review page.
_MEAN_SCORE_RULES = (
    select_by_class("div", "rating", take=Element.sole_text),
    select_by_attribute(
        "div", "class", lambda classes: "ratingNum" in classes, Element.sole_text
    ),
    select_by_attribute(
        "span", "class", lambda classes: "rating" in classes, Element.sole_text
    ),
)


def _extract_mean_score(root: Element) -> str | None:
    """Extract the mean score from a known layout, falling back to the first score-like text on the page."""
    candidates = ((rule(root) or "").strip(WHITE_SPACE) for rule in _MEAN_SCORE_RULES)
    fallbacks = (
        match[0] for match in map(_ONE_DECIMAL.search, root.page.all_text()) if match
    )
    return next(filter(_NUMBER.fullmatch, candidates), None) or next(fallbacks, None)


_OPINION_BLOCK_CLASSES = "mt-md common__EiReviewTextStyles__allowLineBreaks"
_extract_opinion = select_by_class("p", nth=2, take=_stripped_text)

REVIEW_RULES: dict[str, ExtractionRule] = {
    "date_avis": select_by_class("time", "date subtle small", take=_stripped_text),
    "note_avis": select_by_class(
        "span", "value-title", take=lambda span: span.attribute("title")
    ),
    "auteur": select_by_class("span", "authorJobTitle middle reviewer"),
    "ville_auteur": select_by_class("span", "authorLocation"),
    "texte_avis": select_by_class(
        "p", "mainText mb-0", take=lambda paragraph: paragraph.text().strip(WHITE_SPACE)
    ),
    "avantages": select_by_class(
        "div", _OPINION_BLOCK_CLASSES, nth=1, take=_extract_opinion
    ),
    "inconvenients": select_by_class(
        "div", _OPINION_BLOCK_CLASSES, nth=2, take=_extract_opinion
    ),
}


def page_reviews(root: Element) -> list[dict[str, str | None]]:
    """Extract all reviews from a page. A failing rule nulls only the affected field of that review."""
    return [
        {
            field: try_extract(rule, review, f"{field} of review {position}")
            for field, rule in REVIEW_RULES.items()
        }
        for position, review in enumerate(root.select("li", "empReview"), 1)
    ]


_extract_span_text = select_by_class("span", take=Element.opening_text)

# Field extraction rules per page type, listed in the order in which the curated zone numbers the types.
PAGE_RULES: dict[str, dict[str, ExtractionRule]] = {
    COMPANY_PAGE: {
        "nom_entreprise": select_by_class(
            "h1", "strong tightAll", take=_extract_span_text
        ),
        "ville": select_by_class("div", "infoEntity", nth=2, take=_extract_span_text),
        "taille": select_by_class("div", "infoEntity", nth=3, take=_extract_span_text),
        "secteur": select_by_class("div", "infoEntity", nth=6, take=_extract_span_text),
    },
    JOB_PAGE: {
        "libelle_emploi": select_by_class("h1", "topcard__title"),
        "entreprise": select_by_class("span", "topcard__flavor"),
        "ville": select_by_class("span", "topcard__flavor topcard__flavor--bullet"),
        "texte": select_by_class("div", "description__text description__text--rich"),
        "niveau_hierarchique": select_by_class(
            "span", "job-criteria__text job-criteria__text--criteria"
        ),
        "date_posted": _select_json_ld(_extract_date_posted),
    },
    REVIEW_PAGE: {
        "nom_entreprise": select_by_attribute(
            "span",
            "id",
            lambda name: name == "DivisionsDropdownComponent",
            _stripped_text,
        ),
        "note_moy_entreprise": _extract_mean_score,
        "avis": lambda root: serialize_reviews(page_reviews(root)),
    },
}
