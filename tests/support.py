"""Helpers for building small test inputs and comparing job results with reference SQL."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cardwright.plain_sql import get_job_sql
from cardwright.sources.catalog import (
    COMPANY_LINES,
    FEEDS,
    PAYMENT_LINES,
    STORED_TABLES,
)

SPECS = {
    spec.name: spec for spec in (*STORED_TABLES, *FEEDS, COMPANY_LINES, PAYMENT_LINES)
}

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
TEXT_PARSERS = {"decimal(10,2)": Decimal, "timestamp_ntz": datetime.fromisoformat}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(table_name: str, rows: Sequence[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the catalog schema. Missing columns are null; decimals and timestamps may be strings."""
    columns = {}
    for column in SPECS[table_name].columns:
        values = [row.get(column.name) for row in rows]
        if column.type in TEXT_PARSERS:
            values = [
                None if value is None else TEXT_PARSERS[column.type](str(value))
                for value in values
            ]
        columns[column.name] = pa.array(values, ARROW_TYPES[column.type])
    return pa.table(columns)


def write_inputs(input_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SPECS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            input_dir / f"{table_name}.parquet",
        )
    return str(input_dir)


def run_sql(input_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in SPECS and path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_values(df: DataFrame, column: str) -> list[Any]:
    """Collect a column's values, sorted with nulls first."""
    return [value for (value,) in sort_rows(collect_rows(df, column))]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job: Any, input_dir: str) -> None:
    expected_columns, expected_rows = run_sql(input_dir, get_job_sql(job))
    assert result_df.columns == expected_columns
    assert_same_rows(collect_rows(result_df), expected_rows)


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value: Any) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def _same_value(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
