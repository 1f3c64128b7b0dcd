"""Test helpers for writing small tables, querying them with DuckDB, and comparing results regardless of row order."""

import math
import re
from collections import namedtuple
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from jobmart.plain_sql import build_statement
from jobmart.schemas import SCHEMAS, column_types
from jobmart.sources.history import History
from tests.brute_force import star
from tests.brute_force.matching import EntityResolution

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def write_table(path, table_name, rows):
    """Write tuples to a Parquet file using the declared schema of ``table_name``."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in column_types(table_name).items()
        }
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path, row_group_size=2000)


def table_to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def result_of(job):
    """Return a pytest marker that selects the job whose output the ``result`` fixture provides."""
    return pytest.mark.result_of(job=job)


class JobResult(list):
    """The rows returned by a job, along with the ``zone`` it wrote to."""

    def __init__(self, table, zone):
        self.columns, self.zone = table.column_names, zone
        super().__init__(
            map(namedtuple("Row", self.columns)._make, table_to_tuples(table))
        )


class Lake:
    """A test data lake: a folder containing all input tables, each exposed as a DuckDB view."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            self.database.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )

    @classmethod
    def of(cls, folder, **tables):
        """Create a lake from the given rows per table. Omitted tables are written empty."""
        for table_name in SCHEMAS:
            write_table(
                f"{folder}/{table_name}.parquet", table_name, tables.get(table_name, [])
            )
        return cls(folder)

    def query(self, sql):
        return self.database.execute(sql).fetchall()

    def expected(self, query_name):
        return self.query(build_statement(query_name))

    def rows(self, table_name):
        return table_to_tuples(pq.read_table(f"{self.folder}/{table_name}.parquet"))

    def dicts(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    @cached_property
    def records(self):
        return star.records(
            row[1:] for row in sorted(self.rows("metadata_descriptives"))
        )

    @cached_property
    def resolution(self):
        return EntityResolution(self)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def sort_rows(rows):
    rows = table_to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else rows

    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_match(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted


def assert_rows_equal(found, wanted):
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    found = sort_rows(found)
    wanted = sort_rows(wanted)
    for actual_row, expected_row in zip(found, wanted):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def sum_shuffle_metric(df, metric):
    """Sum a metric over all shuffle exchanges in the executed plan. The DataFrame must already have been collected."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
    return total


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(place, after_commit=False):
    """Inject a crash at the first write whose folder matches the regex ``place``, and expect the block to raise.
    The crash occurs with the data on disk, just before the commit makes it visible (just after, if ``after_commit``).
    """
    original_finish = History.finish

    def finish_or_crash(commit_log, commit, **metadata):
        should_crash = re.search(place, commit.folder)
        if after_commit or not should_crash:
            original_finish(commit_log, commit, **metadata)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(History, "finish", finish_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
