"""Helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courtline import jobs
from courtline.expected import load_expected_sql
from courtline.operators.series import MIN_SLICE_ROWS_SETTING

# Force the large-data code paths on small tables: series are sliced and automatic broadcast joins are disabled.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def override_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(func: Callable, cases: Iterable) -> dict[Hashable, Future]:
    """Run cases concurrently, since one small job leaves most cores idle. Return a completed future per case."""
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(func, case) for case in cases}


def submit_jobs(
    spark: SparkSession, data_dir: str, job_names: Iterable[str]
) -> dict[str, Future]:
    return run_in_parallel(
        lambda name: getattr(jobs, name)(spark, data_dir).toArrow(), job_names
    )


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def expected_frame(data_dir: str, name: str) -> pd.DataFrame:
    return run_duckdb(data_dir, load_expected_sql(name)).to_pandas()


def expected_records(data_dir: str, name: str) -> list[dict]:
    return run_duckdb(data_dir, load_expected_sql(name)).to_pylist()


def as_tuples(rows: DataFrame | pd.DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match as multisets. Floats may differ within the tolerance; other values must be equal."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual, expected = (
        sorted(as_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    actual = df.toArrow()
    expected = run_duckdb(data_dir, load_expected_sql(name))
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame, directory: str) -> int:
    """Run a query and count the rows its Parquet scans read from a directory after data skipping."""
    with override_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    matching_scans = [
        scan
        for scan in scans
        if directory in scan.relation().location().rootPaths().toString()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def snapshot_data_files(directory: str | Path) -> dict[Path, bytes]:
    """Snapshot the data files under a directory so tests can later verify they are unchanged."""
    return {path: path.read_bytes() for path in Path(directory).rglob("part-*")}
