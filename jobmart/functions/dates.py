"""Date parsing and formatting. Results are independent of the run date and the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    get,
    lit,
    replace,
    reverse,
    rtrim,
    split,
    substring,
    unix_seconds,
    weekday,
    when,
)

from jobmart.functions.literals import collection_literal, map_lookup
from jobmart.functions.numbers import extract_and_cast
from jobmart.functions.text import Text, extract_or_null

# Reporting calendar bounds: start inclusive, end exclusive.
CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2099, 12, 31)

FRENCH_WEEKDAYS = "lundi mardi mercredi jeudi vendredi samedi dimanche".split()
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
FRENCH_SHORT_MONTHS = "janv févr mars avr mai juin juil août sept oct nov déc".split()
ENGLISH_MONTHS = "january february march april may june july august september october november december".split()
ENGLISH_SHORT_MONTHS = [name[:3] for name in ENGLISH_MONTHS]

YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_REVIEW_DATE_PATTERNS = {
    "english": rf"[a-z]{{3}} [0-9]{{1,2}} {YEAR_PATTERN}",
    "french": rf"[0-9]{{1,2}} \p{{L}}+\.? {YEAR_PATTERN}",
    "numeric": rf"[0-9]{{1,2}}/[0-9]{{1,2}}/{YEAR_PATTERN}",
    "iso": rf"{_ISO_DATE_PATTERN}(?:[t ].*)?",
}


def build_month_lookup(*month_name_lists: list[str]) -> dict[str, int]:
    """Map month names to month numbers, given lists of twelve names each."""
    return {
        name: number
        for names in month_name_lists
        for number, name in enumerate(names, 1)
    }


def month_name(month: Column) -> Column:
    return get(collection_literal(FRENCH_MONTHS, "array<string>"), month - 1)


def weekday_name(date_col: Column) -> Column:
    return get(collection_literal(FRENCH_WEEKDAYS, "array<string>"), weekday(date_col))


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def null_if_outside_calendar(date_col: Column) -> Column:
    """Return the date if it falls within the reporting calendar, otherwise null."""
    return when((date_col >= CALENDAR_START) & (date_col < CALENDAR_END), date_col)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from numeric or string parts. Return null if any part is null or the date is invalid."""
    dash = lit("-")
    return concat(
        year.cast("string"), dash, month.cast("string"), dash, day.cast("string")
    ).try_cast("date")


def make_month_first_date(first: Column, second: Column, year: Column) -> Column:
    """Build a date in month/day order, falling back to day/month if ``first`` is greater than 12."""
    return when(
        first.try_cast("int") > 12, try_make_date(year, second, first)
    ).otherwise(try_make_date(year, first, second))


def parse_offer_date(date_posted: Text) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring the time and UTC offset."""
    return extract_and_cast(
        date_posted, rf"(?U)^\s*+({_ISO_DATE_PATTERN})(?:[T ]|\s*+\z)", "date"
    )


def parse_utc_timestamp(text: Text) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp."""
    return extract_and_cast(
        concat(text, lit("Z")),
        rf"^({_ISO_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z)\z",
        "timestamp",
    )


def parse_french_day(text: Text) -> Column:
    """Parse a strict ``dd/MM/yyyy`` string as a date."""
    parts = split(
        extract_or_null(text, rf"^([0-9]{{2}}/[0-9]{{2}}/{YEAR_PATTERN})\z"), "/"
    )
    return array_join(reverse(parts), "-").try_cast("date")


def format_french_date(date_col: Column | str) -> Column:
    return date_format(date_col, "dd/MM/yyyy")


def detect_review_date_format(normalized_text: Column) -> Column:
    """Return the format name of a cleaned, lowercase date string, or null if the format is unsupported."""
    return coalesce(
        *(
            when(normalized_text.rlike(rf"^{pattern}\z"), name)
            for name, pattern in _REVIEW_DATE_PATTERNS.items()
        )
    )


def split_review_date(normalized_text: Column) -> Column:
    return split(replace(normalized_text, lit("/"), lit(" ")), " ")


def parse_review_date(format_name: Column, parts: Column) -> Column:
    """Parse ``split_review_date`` output in the given format. Return null for an unknown month or invalid date."""
    first, second, year = parts[0], parts[1], parts[2]
    english_month = map_lookup(first, build_month_lookup(ENGLISH_SHORT_MONTHS), "int")
    french_month = map_lookup(
        rtrim(second, lit(".")),
        build_month_lookup(FRENCH_MONTHS, FRENCH_SHORT_MONTHS),
        "int",
    )
    return (
        when(format_name == "english", try_make_date(year, english_month, second))
        .when(format_name == "french", try_make_date(year, french_month, first))
        .when(format_name == "numeric", make_month_first_date(first, second, year))
        .when(format_name == "iso", substring(first, 1, 10).try_cast("date"))
    )
