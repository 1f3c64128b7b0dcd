"""Number parsing and formatting. Non-numeric text parses to null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    greatest,
    lit,
    repeat,
    try_divide,
    when,
)

from jobmart.functions.text import Text, extract_or_null, replace_literals, trim

STAR = "⭐"


def extract_and_cast(text: Text, pattern: str, data_type: str) -> Column:
    """Extract the first capture group and cast it to ``data_type``. Return null if there is no match."""
    return extract_or_null(text, pattern).try_cast(data_type)


def parse_id(text: Text) -> Column:
    """Parse a string of only ASCII digits (1 to 18) as a bigint."""
    return extract_and_cast(text, r"^([0-9]{1,18})\z", "bigint")


def parse_score(text: Text) -> Column:
    """Parse a scraped score, allowing surrounding whitespace, a sign and a decimal point or comma."""
    return extract_and_cast(
        replace_literals(trim(text), [","], "."),
        r"^([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))\z",
        "double",
    )


def round_rating(rating: Column) -> Column:
    """Round a mean score half away from zero. Rounding to 9 decimals first absorbs floating-point summation error."""
    return F.round(F.round(rating, 9))


def rating_stars(rounded_rating: Column) -> Column:
    """Format a company rating as one to five stars, or an empty string if it is null or out of range."""
    return when(
        rounded_rating.between(1, 5), repeat(lit(STAR), rounded_rating.try_cast("int"))
    ).otherwise("")


def score_stars(rounded_score: Column) -> Column:
    """Format a single score as one to five stars. Zero shows as one star; out-of-range scores return null."""
    return when(
        rounded_score.between(0, 5),
        repeat(lit(STAR), greatest(rounded_score.try_cast("int"), lit(1))),
    )


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change, or null if ``previous`` is null or zero."""
    return try_divide(current - previous, previous)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio of counts as a whole percentage like '-12 %'. Integer arithmetic rounds exact halves correctly."""
    abs_percent = call_function(
        "div", F.abs(numerator) * 200 + denominator, denominator * 2
    )
    return concat(
        when(numerator < 0, -abs_percent).otherwise(abs_percent).cast("string"),
        lit(" %"),
    )
