"""Helpers for comparing a DataFrame with the result of reference SQL run in DuckDB."""

import math
import re

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.tables import SCHEMAS

FORBIDDEN_PLAN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def run_in_duckdb(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``statement`` against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert ``result`` matches the SQL output in any row order, with no forbidden operators."""
    columns, expected = run_in_duckdb(statement, data_dir)
    assert result.columns == columns, f"{result.columns} != {columns}"
    assert not FORBIDDEN_PLAN_OPERATORS.search(physical_plan(result))
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan of ``result``, or its final adaptive plan once collected."""
    return result._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
