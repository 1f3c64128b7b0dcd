"""Filters for slicer and click selections, shared by all reports so that nulls are handled consistently."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit


def among(column: str, values: Sequence) -> Column:
    """Build a null-aware IN predicate. None in ``values`` matches nulls, and an empty ``values`` matches all rows."""
    if not values:
        return lit(True)
    is_selected = col(column).isin([value for value in values if value is not None])
    return is_selected | isnull(column) if None in values else is_selected


def not_in_keeping_nulls(column: str, values: Sequence[str]) -> Column:
    """Build a predicate that excludes ``values`` but, unlike SQL's NOT IN, keeps nulls."""
    return isnull(column) | ~col(column).isin(*values)


def apply_selection(df: DataFrame, selection: Mapping[str, Sequence]) -> DataFrame:
    """Filter to rows that match the selected values in every column of ``selection``, using ``among``."""
    for column, values in selection.items():
        df = df.where(among(column, values))
    return df
