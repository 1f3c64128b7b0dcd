"""Best-effort parsing of free-text dates, for reviews whose date matches none of the supported formats.

Times of day, extra numbers and unknown words are ignored, however many there are. Ambiguous numbers are parsed month
first, falling back to day first. The run date is never used: relative dates and missing years are resolved backwards
from the review's ingestion time, and a text with only a month or a year resolves to the first day of that period. A
range resolves to its start, with missing components inferred from its end. An invalid calendar date yields null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_sub,
    dayofmonth,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from jobmart.functions import dates
from jobmart.functions.date_readings import MONTH_FIRST_PATTERNS, rank_date_candidates
from jobmart.functions.date_tokens import UNITS, tokenize_date_text
from jobmart.functions.literals import collection_literal, map_lookup, evaluate_once
from jobmart.operators.cleaning import read_review_dates
from jobmart.operators.frames import repartition_across_cores
from jobmart.sources.workspace import stage

_SECONDS_PER_UNIT = {
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86_400,
    "week": 604_800,
}
_MONTHS_PER_UNIT = {"month": 1, "year": 12}


def infer_review_dates(reviews: DataFrame) -> DataFrame:
    """Add the inferred date ``jour``, its parsing ``method`` and its ``precision`` (day, week, month or year).

    The method is a supported format, a free-text pattern, 'missing' or 'unreadable'. Date strings are highly
    repetitive, so each distinct one is parsed once. Only logic that depends on the ingestion time runs per row.
    """
    best = col("_best")
    ingestion_date = dates.to_utc_date("date_ingestion")
    parts = [get(best.parts, index) for index in range(6)]
    is_day_first = best.method.isin(*MONTH_FIRST_PATTERNS) & (
        greatest(parts[1], parts[4]) > 12
    )

    def order_parts(year: Column, month: Column, day: Column) -> Column:
        return when(is_day_first, array(year, day, month)).otherwise(
            array(year, month, day)
        )

    ingestion_parts = array(
        F.year(ingestion_date), F.month(ingestion_date), dayofmonth(ingestion_date)
    )
    end = when(isnull(parts[5]), ingestion_parts).otherwise(
        evaluate_once(_complete_partial_date, order_parts(*parts[3:]), ingestion_parts)
    )
    absolute_date = evaluate_once(
        lambda start: dates.try_make_date(*_first_three_elements(start)),
        evaluate_once(_complete_partial_date, order_parts(*parts[:3]), end),
    )
    unit = get(collection_literal(list(UNITS), "array<string>"), parts[1])
    inferred_date = when(
        best.precision == "", _resolve_relative_date(parts[0], unit, parts[2])
    ).when(best.isNotNull(), absolute_date)
    precision = (
        when(best.precision != "", best.precision)
        .when(unit.isin("week", *_MONTHS_PER_UNIT), unit)
        .otherwise("day")
    )
    return (
        reviews.join(
            _parse_best_dates(reviews.select("date_publication").distinct()),
            "date_publication",
            "left",
        )
        .withColumn("jour", coalesce("jour", inferred_date))
        .withColumn(
            "method",
            coalesce(when(isnotnull("jour"), best.method), "form", lit("missing")),
        )
        .withColumn("precision", when(isnotnull("jour"), precision))
        .drop("form", "_best")
    )


def _parse_best_dates(date_strings: DataFrame) -> DataFrame:
    """Apply ``read_review_dates`` and, where it finds no date, add the top-ranked candidate as ``_best``."""
    parsed_df = read_review_dates(repartition_across_cores(date_strings))
    parsed_df = parsed_df.withColumn(
        "_tokens", tokenize_date_text(when(isnull("jour"), col("date_texte")))
    )
    return stage(
        parsed_df.withColumn(
            "_best", get(rank_date_candidates(col("_tokens")), 0)
        ).drop("_tokens")
    )


def _first_three_elements(values: Column) -> list[Column]:
    return [values[index] for index in range(3)]


def _complete_partial_date(said: Column, limit: Column) -> Column:
    """Return [year, month, day], filling a missing month, year or century with the latest one not after ``limit``."""
    (year, month, day), (limit_year, limit_month, limit_day) = _first_three_elements(
        said
    ), _first_three_elements(limit)
    month = coalesce(
        month, pmod(limit_month - 1 - (day > limit_day).cast("int"), lit(12)) + 1
    )
    latest_year = limit_year - (month * 100 + day > limit_month * 100 + limit_day).cast(
        "int"
    )
    full_year = (
        when(year < 100, limit_year - pmod(limit_year - year, lit(100)))
        .when(isnotnull(year), year)
        .when((month == 2) & (day == 29), latest_year - latest_year % 4)
        .otherwise(latest_year)
    )
    return array(full_year, month, day)


def _resolve_relative_date(count: Column, unit: Column, weekday: Column) -> Column:
    """Return the date ``count`` units before ingestion, falling back to the last ``weekday`` before ingestion."""
    ingestion_date = dates.to_utc_date("date_ingestion")
    timestamp = timestamp_seconds(
        unix_seconds("date_ingestion")
        - count * map_lookup(unit, _SECONDS_PER_UNIT, "bigint")
    )
    return coalesce(
        dates.to_utc_date(timestamp),
        add_months(ingestion_date, -count * map_lookup(unit, _MONTHS_PER_UNIT, "int")),
        date_sub(
            ingestion_date, pmod(F.weekday(ingestion_date) - weekday - 1, lit(7)) + 1
        ),
    )
