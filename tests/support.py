"""Helpers for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from stakeline.sources.schemas import RAW_TABLES


def run_sql(data_dir: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    selected = df.select(*columns) if columns else df
    return sorted(
        (tuple(row) for row in selected.collect()),
        key=lambda row: _sort_key(_normalize_value(row)),
    )


def index_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by one column or a tuple of columns. Keys must be unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[name] for name in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Run the query and return the nodes of its final physical plan."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        nodes.append(node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the number of shuffle records written."""
    return _sum_metric(df, "Exchange", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows output by its Parquet scans."""
    return _sum_metric(df, "Scan parquet", "numOutputRows")


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sum_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    nodes = [
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith(node_prefix)
    ]
    return sum(node.metrics().apply(metric).value() for node in nodes)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if value is None:
        return (0,)
    return 1, round(value, 6) if isinstance(value, float) else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
