"""Diff two snapshots of a set of tables by row id."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    sha2,
    sort_array,
    to_json,
    unhex,
    when,
)

from jobmart.operators.frames import union_all
from jobmart.operators.joins import filter_by_keys
from jobmart.sources.workspace import stage

_ROW_KEY = ["table_name", "row_id"]


def diff_tables(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    id_columns: Mapping[str, str],
) -> DataFrame:
    """Return one row per ``table_name`` and ``row_id`` whose rows differ between the snapshots.

    The comparison is null-safe, counts duplicates and ignores row order. ``n_before`` and ``n_after`` are the id's row
    counts, and ``change`` is 'added', 'removed' or 'changed'. For changed ids, ``changed_columns`` lists the columns
    whose distinct values differ; it is empty if only duplicate counts or value combinations differ. A table missing
    from ``before`` is treated as empty, and a column missing from one side is treated as null.

    Rows are compared by SHA-256 digest, so few values other than those of changed ids are shuffled, and only tables
    with changed ids are scanned a second time. Every step uses counts, regardless of how many rows an id has.
    """
    diffs = []
    if added_tables := {
        name: after[name].select(id_columns[name])
        for name in id_columns
        if name not in before
    }:
        diffs.append(_diff_added_tables(added_tables))
    if existing_tables := {
        name: _stack_row_versions(name, id_columns[name], before[name], after[name])
        for name in id_columns
        if name in before
    }:
        diffs.append(_diff_existing_tables(existing_tables))
    return union_all(diffs).select(
        *_ROW_KEY, "change", "n_before", "n_after", "changed_columns"
    )


def _diff_added_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Diff new tables by id only. They share one aggregation, as Spark would run separate ones in the same tasks."""
    ids_df = union_all(
        df.select(lit(name), df[0].cast("bigint")).toDF(*_ROW_KEY)
        for name, df in tables.items()
    )
    counts_df = ids_df.groupBy(_ROW_KEY).agg(count("*").alias("n_after"))
    constant_columns = {"change": lit("added"), "n_before": lit(0).cast("bigint")}
    return counts_df.withColumns(
        constant_columns | {"changed_columns": lit(None).cast("string")}
    )


def _diff_existing_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    digest_counts_df = (
        union_all(tables.values())
        .groupBy(*_ROW_KEY, "digest")
        .agg(*_before_after_counts())
    )
    agg_exprs = [
        "sum(n_before) AS n_before",
        "sum(n_after) AS n_after",
        "bool_or(n_before != n_after) AS differs",
    ]
    change_type = (
        when(col("n_before") == 0, "added")
        .when(col("n_after") == 0, "removed")
        .otherwise("changed")
    )
    diff_df = (
        digest_counts_df.groupBy(_ROW_KEY)
        .agg(*map(expr, agg_exprs))
        .where("differs")
        .withColumn("change", change_type)
    )
    observation = Observation()
    is_changed = col("change") == "changed"
    diff_df = stage(
        diff_df.drop("differs").observe(
            observation, collect_set(when(is_changed, col("table_name")))
        )
    )
    (changed_tables,) = observation.get.values()

    added_or_removed_df = diff_df.where(~is_changed).withColumn(
        "changed_columns", lit(None).cast("string")
    )
    if not changed_tables:
        return added_or_removed_df
    versions_df = union_all(df for name, df in tables.items() if name in changed_tables)
    # Stage the changed ids: they are reused several times and are usually few compared with the added ids.
    return union_all(
        [
            _with_changed_columns(stage(diff_df.where(is_changed)), versions_df),
            added_or_removed_df,
        ]
    )


def _with_changed_columns(changed_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    values_df = filter_by_keys(versions_df, changed_df.select(_ROW_KEY)).select(
        *_ROW_KEY, "is_after", explode("values")
    )
    unmatched_df = (
        values_df.groupBy(*_ROW_KEY, "key", "value")
        .agg(*_before_after_counts())
        .where("n_before = 0 OR n_after = 0")
    )
    return (
        union_all([changed_df, unmatched_df.select(*_ROW_KEY, "key")])
        .groupBy(_ROW_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("change", "n_before", "n_after")),
            array_join(sort_array(collect_set("key")), ",").alias("changed_columns"),
        )
    )


def _before_after_counts() -> list[Column]:
    return [
        count_if(~col("is_after")).alias("n_before"),
        count_if("is_after").alias("n_after"),
    ]


def _stack_row_versions(
    table_name: str, id_column: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    stacked_df = union_all(
        df.withColumn("_is_after", lit(is_after))
        for is_after, df in {False: before, True: after}.items()
    )
    columns = [column for column in stacked_df.columns if column != "_is_after"]
    values = map_from_arrays(
        lit(columns), array(*(stacked_df[column].cast("string") for column in columns))
    )
    row_id = stacked_df[id_column].cast("bigint")
    digest = unhex(sha2(to_json(values), 256))
    return stacked_df.select(lit(table_name), row_id, "_is_after", values, digest).toDF(
        *_ROW_KEY, "is_after", "values", "digest"
    )
