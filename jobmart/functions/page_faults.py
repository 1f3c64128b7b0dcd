"""Per-field error isolation for page extraction.

A retried task processes the same page again, so an uncaught exception would fail the job permanently. Instead, the
affected value is set to null and the error is returned alongside it for the job to store.
"""

import logging
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from jobmart.functions.markup import Element, Page

log = logging.getLogger(__name__)


class ExtractedField(NamedTuple):
    """The extraction result for one field. ``error`` explains why the value, or part of it, is null."""

    name: str
    value: Any
    error: str | None


def try_extract(
    rule: Callable[[Element], Any], scope: Element, context: str = ""
) -> Any:
    """Apply ``rule`` to ``scope``. On failure, record the error on the page under ``context`` and return None."""
    try:
        return rule(scope)
    except Exception as error:
        scope.page.failures.append(_format_error(error, context))
        return None


def read_fields(
    html: str | None, rules: Mapping[str, Callable[[Element], Any]]
) -> list[ExtractedField]:
    """Extract every field from a page without raising. If parsing fails, the error is reported on every field."""
    try:
        page = Page(html or "")
    except Exception as error:
        message = _format_error(error, "page")
        return [ExtractedField(name, None, message) for name in rules]
    fields = []
    for name, rule in rules.items():
        fields.append(
            ExtractedField(
                name, try_extract(rule, page.root()), "; ".join(page.failures) or None
            )
        )
        page.failures.clear()
    return fields


def _format_error(error: Exception, context: str) -> str:
    message = (
        ": ".join(filter(None, (context, type(error).__name__, str(error))))
        .encode(errors="replace")
        .decode()
    )
    log.warning("extraction failed: %s", message)
    return message
