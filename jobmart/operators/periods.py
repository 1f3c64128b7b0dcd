"""The calendar dimension and year-on-year comparisons."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_format,
    dayofmonth,
    format_string,
    lit,
    substring,
    weekday,
)

from jobmart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    month_name,
    weekday_name,
)
from jobmart.functions.numbers import growth_rate


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` (exclusive), with French names and weeks starting on Monday."""
    day = col("date_jour")
    year = F.year(day)
    quarter = F.quarter(day)
    month = F.month(day)
    days = spark.range(max((end - start).days, 0)).select(
        date_add(lit(start), col("id").cast("int"))
    )
    return days.toDF("date_jour").withColumns(
        {
            "annee": year,
            "trimestre": quarter,
            "mois_nombre": month,
            "jour": dayofmonth(day),
            "date_nombre": date_format(day, "yyyyMMdd").cast("int"),
            "mois_nom": month_name(month),
            "mois_calendrier": concat_ws(" ", substring(month_name(month), 1, 3), year),
            "trimestre_calendrier": format_string("T%d %d", quarter, year),
            "jour_semaine": weekday(day),
            "nom_jour_semaine": weekday_name(day),
            "fin_semaine": date_add(day, 6 - weekday(day)),
        }
    )


def with_year_on_year_growth(
    counts: DataFrame, alongside: Sequence[str] = ()
) -> DataFrame:
    """Add the prior-year count and growth rate to ``nb_offres``, grouped by ``annee`` and the ``alongside`` columns.

    Each count is also emitted for the following year instead of using ``lag``, which would pick up an older year
    when one is missing and would produce no row for the year in which offers drop to zero.
    """
    stack_expr = "stack(2, annee, nb_offres, NULL, annee + 1, 0L, nb_offres) AS (annee, now, before)"
    return (
        counts.selectExpr(*alongside, stack_expr)
        .where(col("annee") <= CALENDAR_END.year)
        .groupBy(*alongside, "annee")
        .agg(F.sum("now").alias("nb_offres"), F.sum("before").alias("nb_offres_prec"))
        .withColumn("croissance", growth_rate(col("nb_offres"), col("nb_offres_prec")))
    )
