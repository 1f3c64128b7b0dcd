"""Exact distinct counts for many grouping sets at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, struct, when

from jobmart.functions.literals import collection_literal

GroupingSets = Mapping[str, Sequence[str]]


def _distinct_attributes(grouping_sets: GroupingSets) -> list[str]:
    return list(
        dict.fromkeys(
            attribute
            for attributes in grouping_sets.values()
            for attribute in attributes
        )
    )


def expand_grouping_sets(
    df: DataFrame,
    grouping_sets: GroupingSets,
    label_column: str,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Replicate each row per grouping set, with the set's name in ``label_column`` and attributes outside it null."""

    def mask_attribute(attribute: str) -> Column:
        set_names = [
            name
            for name, attributes in grouping_sets.items()
            if attribute in attributes
        ]
        return when(col(label_column).isin(set_names), col(attribute)).alias(attribute)

    expanded_df = df.withColumn(
        label_column, explode(collection_literal(list(grouping_sets), "array<string>"))
    )
    return expanded_df.select(
        label_column,
        *map(mask_attribute, _distinct_attributes(grouping_sets)),
        *keep_columns
    )


def count_distinct_by_sets(
    df: DataFrame,
    value_column: str,
    grouping_sets: GroupingSets,
    label_column: str,
    count_column: str,
) -> DataFrame:
    """Count the distinct non-null values of ``value_column`` per group of each grouping set, as ``count_column``.

    A plain cube shuffles every row once per set. Here, values whose rows all have the same attributes (true of nearly
    every offer) are pre-aggregated and their counts rolled up. Only the rest are expanded and deduplicated per set.
    """
    attributes = _distinct_attributes(grouping_sets)
    df = df.select(value_column, *attributes).where(isnotnull(value_column))
    group_key = struct(*attributes)
    bounds_df = df.groupBy(value_column).agg(
        F.min(group_key).alias("_lowest"), F.max(group_key).alias("_highest")
    )

    single_group_df = (
        bounds_df.where("_lowest = _highest")
        .select("_lowest.*")
        .groupBy(*attributes)
        .agg(count("*").alias(count_column))
    )
    multi_group_df = df.join(
        bounds_df.where("_lowest != _highest"), value_column, "left_semi"
    )
    multi_group_df = (
        expand_grouping_sets(
            multi_group_df, grouping_sets, label_column, [value_column]
        )
        .distinct()
        .select(label_column, *attributes, lit(1))
    )
    partial_counts_df = expand_grouping_sets(
        single_group_df, grouping_sets, label_column, [count_column]
    ).union(multi_group_df)
    return partial_counts_df.groupBy(label_column, *attributes).agg(
        F.sum(count_column).alias(count_column)
    )
