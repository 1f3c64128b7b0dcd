"""Generate and rank candidate dates from a string of date tokens.

Every grammar pattern is matched across the whole string. A candidate starts with its pattern's base score, which is
higher for more complete dates. It is penalized for skipped tokens and for each number that looks like a quantity, and
gets a bonus for starting a range. Ties go to the earliest match.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    instr,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Score adjustment for each tagged token that a candidate uses.
MARKER_SCORES = {"[NY]": -25, "!": -6, "[+]": 60}
POINTS_PER_SKIP, MOST_COUNTED_SKIPS = -2, 5
MIN_SCORE = 10


class DatePattern(NamedTuple):
    """A grammar rule. ``parts`` maps capture groups to year, month and day, followed by those of a range's end date.

    A pattern with no ``precision`` is relative to the load date: its parts are a count and a unit, or a weekday.
    """

    method: str
    points: int
    pattern: str
    precision: str
    parts: str


_DAY = r"(?<!/ )([noN]\d+!?) (?!/)"
_NUMBER = r"([nN]\d+!?) "
_MONTH = r"(m\d+) "
_YEAR = r"([yY]\d+\+?) "
_LEADING_YEAR = r"([yY]\d+) "
_SHORT_YEAR = r"([nsN]\d\d!?) (?![/m])"
_COUNT, _UNIT = r"([nNc]\d+) ", r"(u\d) "
_STROKE, _TO = "[-/] ", "[_ ]*+[-~] [_ ]*+"
# Tokens allowed between date parts: filler words only; anything but a number, month or year; unrelated numbers too.
_LINKS = "[-_ ]*+"
_WORDS = "[^nomys]*"
_STRAYS = "[^my]*"
_END_YEAR = f"(?:{_STRAYS}{_YEAR}|{_LINKS}{_SHORT_YEAR})?"
_NUMERIC_END = rf"{_NUMBER}/ {_NUMBER}/ ([nyNY]\d+)"
_DATE_START = r"(?<![-/] )(?<![nom]\d{1,2} )"

# Methods whose first two numbers are parsed as month then day, unless that order is invalid.
MONTH_FIRST_PATTERNS = ("numbers", "numbers_range")

DATE_PATTERNS = (
    DatePattern(
        "numbers_range",
        110,
        f"{_DATE_START}{_NUMBER}/ {_NUMBER}{_TO}{_NUMERIC_END}",
        "day",
        ",$1,$2,$5,$3,$4",
    ),
    DatePattern(
        "range", 100, f"{_DATE_START}{_DAY}{_TO}{_NUMERIC_END}", "day", ",,$1,$4,$3,$2"
    ),
    DatePattern(
        "range",
        95,
        f"{_DATE_START}{_DAY}{_TO}{_DAY}{_LINKS}{_MONTH}{_END_YEAR}",
        "day",
        ",,$1,$4$5,$3,$2",
    ),
    DatePattern(
        "range",
        95,
        f"{_DAY}{_LINKS}{_MONTH}{_TO}{_DAY}{_LINKS}{_MONTH}{_END_YEAR}",
        "day",
        ",$2,$1,$5$6,$4,$3",
    ),
    DatePattern(
        "range",
        95,
        f"{_MONTH}{_LINKS}{_DAY}{_TO}{_MONTH}{_LINKS}{_DAY}{_END_YEAR}",
        "day",
        ",$1,$2,$5$6,$3,$4",
    ),
    DatePattern(
        "range",
        94,
        f"{_DATE_START}{_MONTH}{_DAY}{_TO}{_DAY}(?!m){_END_YEAR}",
        "day",
        "$4$5,$1,$2",
    ),
    DatePattern(
        "range", 75, f"{_MONTH}{_TO}{_MONTH}{_LINKS}{_YEAR}", "month", ",$1,1,$3,$2,1"
    ),
    DatePattern(
        "year_first",
        90,
        f"{_LEADING_YEAR}{_STROKE}{_NUMBER}{_STROKE}{_NUMBER}",
        "day",
        "$1,$2,$3",
    ),
    DatePattern(
        "numbers", 90, f"{_NUMBER}{_STROKE}{_NUMBER}{_STROKE}{_YEAR}", "day", "$3,$1,$2"
    ),
    DatePattern(
        "numbers", 69, rf"{_NUMBER}([-/]) {_NUMBER}\2 {_SHORT_YEAR}", "day", "$4,$1,$3"
    ),
    DatePattern(
        "numbers",
        56,
        f"{_NUMBER}(?:{_STROKE})?{_NUMBER}(?:{_YEAR}|{_SHORT_YEAR})",
        "day",
        "$3$4,$1,$2",
    ),
    DatePattern(
        "month_day", 80, f"{_MONTH}{_WORDS}{_DAY}{_STRAYS}{_YEAR}", "day", "$3,$1,$2"
    ),
    DatePattern(
        "day_month", 80, f"{_DAY}{_WORDS}{_MONTH}{_STRAYS}{_YEAR}", "day", "$3,$2,$1"
    ),
    DatePattern(
        "year_month_day",
        69,
        f"{_LEADING_YEAR}{_WORDS}{_MONTH}{_WORDS}{_DAY}",
        "day",
        "$1,$2,$3",
    ),
    DatePattern(
        "year_day_month",
        69,
        f"{_LEADING_YEAR}{_WORDS}{_DAY}{_WORDS}{_MONTH}",
        "day",
        "$1,$3,$2",
    ),
    DatePattern(
        "day_month_short_year",
        62,
        f"{_DAY}{_WORDS}{_MONTH}{_LINKS}{_SHORT_YEAR}",
        "day",
        "$3,$2,$1",
    ),
    DatePattern(
        "month_day_short_year",
        62,
        f"{_MONTH}{_WORDS}{_DAY}{_LINKS}{_SHORT_YEAR}",
        "day",
        "$3,$1,$2",
    ),
    DatePattern(
        "ago", 61, f"< [xq_ ]*+{_COUNT}{_UNIT}|{_COUNT}{_UNIT}>", "", "$1$3,$2$4"
    ),
    DatePattern("named_day", 61, r"(d\d) ", "", "$1,3"),
    DatePattern("last_weekday", 49, r"(w\d) ", "", ",,$1"),
    DatePattern(
        "month",
        60,
        rf"{_MONTH}(?:{_STRAYS}{_YEAR}|{_WORDS}(s\d+))",
        "month",
        "$2$3,$1,1",
    ),
    DatePattern("month_number", 55, f"{_NUMBER}{_STROKE}{_YEAR}", "month", "$2,$1,1"),
    DatePattern(
        "year_month_number",
        54,
        f"{_LEADING_YEAR}{_STROKE}(n(?:0?[1-9]|1[0-2])) ",
        "month",
        "$1,$2,1",
    ),
    DatePattern("day_month_no_year", 50, f"{_DAY}{_WORDS}{_MONTH}", "day", ",$2,$1"),
    DatePattern("month_day_no_year", 50, f"{_MONTH}{_WORDS}{_DAY}", "day", ",$1,$2"),
    DatePattern(
        "year_month", 49, f"{_LEADING_YEAR}{_WORDS}{_MONTH}", "month", "$1,$2,1"
    ),
    DatePattern("year", 30, _YEAR, "year", "$1,1,1"),
    DatePattern("month_no_year", 28, _MONTH, "month", ",$1,1"),
)


def rank_date_candidates(tokens: Column) -> Column:
    """Return an array of candidates, best first, with ``points``, ``method``, ``precision`` and integer ``parts``."""

    def score_candidate(candidate: Column) -> Column:
        points, method, precision, parts, matched = (
            candidate[index] for index in range(5)
        )
        skip_count = least(
            _count_matches(matched, "[a-zNY]") - _count_matches(parts, "[a-zNY]"),
            lit(MOST_COUNTED_SKIPS),
        )
        marker_score = when(precision == "", 0).otherwise(
            sum(
                _count_matches(parts, m) * weight for m, weight in MARKER_SCORES.items()
            )
        )
        return struct(
            (points.cast("int") + marker_score + POINTS_PER_SKIP * skip_count).alias(
                "points"
            ),
            (-instr(tokens, matched)).alias("earliness"),
            method.alias("method"),
            precision.alias("precision"),
            transform(
                split(regexp_replace(parts, "[^0-9,]", ""), ","), _parse_int
            ).alias("parts"),
        )

    # Each pattern rewrites its matches as bracketed candidates. Unmatched tokens remain, but never contain brackets.
    rewritten = (
        regexp_replace(
            tokens,
            rule.pattern,
            f"[{rule.points};{rule.method};{rule.precision};{rule.parts};$0]",
        )
        for rule in DATE_PATTERNS
    )
    raw_candidates = regexp_extract_all(concat(*rewritten), lit(r"\[([^\]]*+)"))
    candidates = transform(
        transform(raw_candidates, lambda candidate: split(candidate, ";")),
        score_candidate,
    )
    return sort_array(
        F.filter(candidates, lambda candidate: candidate.points >= MIN_SCORE), asc=False
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _parse_int(digits: Column) -> Column:
    return when(digits != "", digits).cast("int")
