"""Test helpers to compare results, run DuckDB SQL, override Spark config and simulate crashes."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shortlist.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def to_tuples(result) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float) and math.isnan(value):
        return 2, 0
    return (0, 0) if value is None else (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def session_settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def crash_before_commit(path_fragment: str):
    """Crash a job after it writes data, before it commits to a path containing ``path_fragment``."""
    original_write = files.write_bytes

    def write_or_crash(spark, path, content):
        if "/_commits/" in path and path_fragment in path:
            raise SimulatedCrash
        original_write(spark, path, content)

    return mock.patch.object(files, "write_bytes", write_or_crash)


def crash_after_commit():
    """Crash a job immediately after its first commit."""
    original_write = files.write_bytes

    def write_then_crash(spark, path, content):
        original_write(spark, path, content)
        if "/_commits/" in path:
            raise SimulatedCrash

    return mock.patch.object(files, "write_bytes", write_then_crash)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each planned shuffle, excluding those inside cached plans."""
    with session_settings(df.sparkSession, {"spark.sql.exchange.reuse": "false"}):
        nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [
        list(node.schema().fieldNames())
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def sum_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute ``df`` and sum a metric, such as ``numOutputRows``, across its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.toArrow()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply(metric_name).value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )
