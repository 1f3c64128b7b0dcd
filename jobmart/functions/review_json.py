"""Serialize and parse the JSON value that stores all reviews of a page in the descriptive metadata.

Parsing runs in the JVM. On its own, ``from_json`` would produce spurious reviews from malformed values: it ignores
trailing text, returns partial results, and does not distinguish a string from a number or an object. So every string is
first prefixed with "_", and an unprefixed end sentinel is appended that the parser reaches only after valid JSON.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from jobmart.functions.text import NULL_SENTINEL

# Maps each review field to its JSON keys. The first key is used for writing; the rest are legacy aliases.
REVIEW_KEYS = {
    "date_avis": ("date_avis", "date"),
    "note_avis": ("note_avis", "note"),
    "texte_avis": ("texte_avis", "texte"),
    "avantage": ("avantages", "avantage"),
    "inconvenient": ("inconvenients", "inconvenient", "inconvienet"),
}

_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_HIGH, _LOW = (rf"\\u(?i:d[{digits}]\p{{XDigit}}{{2}})" for digits in ("89ab", "cdef"))
# Matches up to and including the next escaped lone surrogate, which UTF-8 cannot encode.
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_HIGH}{_LOW}|(?!{_HIGH}|{_LOW})\\.)*+)(?:{_HIGH}|{_LOW})"
)
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxNumLen', '{2**31 - 1}',
    'columnNameOfCorruptRecord', 'broken')"""


def serialize_reviews(reviews: Iterable[Mapping[str, str | None]]) -> str:
    """Serialize reviews to a single JSON object with the keys avis_1, avis_2 and so on."""

    def serialize_value(value: str | None) -> str:
        return NULL_SENTINEL if value is None else value.replace('"', "")

    members = {
        f"avis_{position}": {
            keys[0]: serialize_value(review[keys[0]]) for keys in REVIEW_KEYS.values()
        }
        for position, review in enumerate(reviews, 1)
    }
    return json.dumps(members, ensure_ascii=False)


def parse_reviews(column: str) -> Column:
    """Parse the object-valued members of a JSON object into an array of structs, in source order.

    A duplicate key keeps its first position and its last value. Each field is read from the first of its keys that
    holds a non-empty string. Anything but a valid object, nested at most about 1,000 deep, yields an empty array.
    """
    schema = ", ".join(
        f"_{key} string" for keys in REVIEW_KEYS.values() for key in keys
    )
    fields = ", ".join(
        f"{_first_text_sql(keys)} AS {name}" for name, keys in REVIEW_KEYS.items()
    )
    objects = f"filter({_deduplicate_keys(_members(column))}, member -> startswith(member.value, '{{'))"
    parsed = f"transform({objects}, o -> struct(o.key AS key, from_json(o.value, '{schema}', {_STRICT_JSON_OPTIONS}) AS value))"
    reviews = f"transform({parsed}, review -> struct(substr(review.key, 2) AS avis_key, {fields}))"
    return expr(f"coalesce({reviews}, array())")


def _members(column: str) -> str:
    """Build SQL for the prefixed ``key`` and ``value`` of each member, in order; null unless the text is one object."""
    sanitized = f"regexp_replace(`{column}`, r'{_UP_TO_LONE_SURROGATE}', '$1\N{REPLACEMENT CHARACTER}')"
    sanitized = rf"if(contains(`{column}`, r'\u'), {sanitized}, `{column}`)"
    wrapped = f"""'{{"items": [' || regexp_replace({sanitized}, r'{_STRING}', '"_$1') || ', {{"end": ""}}]}}'"""
    parsed = f"from_json({wrapped}, 'items array<map<string, string>>, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = "parsed.broken IS NULL AND map_contains_key(get(parsed.items, 1), 'end')"
    return _bind_variable(
        "parsed", parsed, f"if({is_valid}, map_entries(parsed.items[0]), NULL)"
    )


def _deduplicate_keys(members: str) -> str:
    def boundary_sql(offset: int) -> str:
        return f"filter(by_key, (entry, i) -> entry.key IS DISTINCT FROM get(by_key, i + {offset}).key).place"

    by_key = "sort_array(transform(members, (member, i) -> struct(member.key AS key, i AS place)))"
    positions = f"sort_array(zip_with({boundary_sql(-1)}, {boundary_sql(1)}, (earliest, latest) -> array(earliest, latest)))"
    deduplicated = _bind_variable(
        "by_key", by_key, f"transform({positions}, places -> members[places[1]])"
    )
    return _bind_variable(
        "members",
        members,
        f"if(size(array_distinct(members.key)) < size(members), {deduplicated}, members)",
    )


def _first_text_sql(keys: Iterable[str]) -> str:
    values = (f"review.value._{key}" for key in keys)
    cases = (
        f"WHEN {value} = '_{NULL_SENTINEL}' THEN NULL WHEN startswith({value}, '_') AND {value} != '_' THEN {value}"
        for value in values
    )
    return f"substr(CASE {' '.join(cases)} END, 2)"


def _bind_variable(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated once however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"
