"""Shared test helpers for building DataFrames and directory trees and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lakeferry import schemas
from lakeferry.functions import status
from lakeferry.sources.datasets import create_local_df


def get_sample_inventory_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    def get_non_float_key(row: dict) -> str:
        return repr(
            [row[field.name] for field in table.schema if field.type != pa.float64()]
        )

    return sorted(
        table.to_pylist(), key=lambda row: (get_non_float_key(row), repr(row))
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-10)
    return ours == theirs


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected_table = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert result_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _to_sorted_rows(result_df.toArrow())
    expected_rows = _to_sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :]
    )[0]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def create_df(spark, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame with a flat schema, filling missing trailing columns with nulls."""
    column_names = schemas.column_names(schema)
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def timestamp_at_minute(minutes: float) -> datetime:
    return datetime(2024, 3, 31) + timedelta(minutes=minutes)


def record(name: str | tuple, status_code: int, minutes: float, **overrides) -> dict:
    """Build a log or outcome record for ``db.table``, logged ``minutes`` after a fixed base time."""
    database, table = name.split(".") if isinstance(name, str) else name
    return {
        "db_name": database,
        "table_name": table,
        "status": status.NAMES.get(status_code, "unknown"),
        "status_code": status_code,
        "logged_at": timestamp_at_minute(minutes),
        **overrides,
    }


def make_describe_rows(
    name: str, columns=("id",), partitioned_by=(), **details
) -> list[dict]:
    """Build the rows of a table's ``DESCRIBE EXTENDED`` output."""
    lines = [(column, "string") for column in columns]
    if partitioned_by:
        lines += [("# Partition Information", ""), ("# col_name", "data_type")]
        lines += [(column, "string") for column in partitioned_by]
    if details:
        lines += [("", ""), ("# Detailed Table Information", ""), *details.items()]
    column_names = schemas.column_names(schemas.DESCRIBE_ROWS)
    rows = (
        (*name.split("."), line_number, *line) for line_number, line in enumerate(lines)
    )
    return [dict(zip(column_names, row)) for row in rows]


def make_tree(root: Path, entries: dict[str, bytes | None]) -> str:
    """Write a path-to-content mapping under ``root``; ``None`` creates an empty directory."""
    root.mkdir(parents=True, exist_ok=True)
    for relative_path, content in entries.items():
        path = root / relative_path.lstrip("/")
        (path if content is None else path.parent).mkdir(parents=True, exist_ok=True)
        if content is not None:
            path.write_bytes(content)
    return str(root)


def read_tree(root: Path | str) -> dict[str, bytes | None]:
    """Return the files and empty directories under ``root`` in the format :func:`make_tree` accepts."""
    return {
        "/"
        + path.relative_to(root).as_posix(): (
            path.read_bytes() if path.is_file() else None
        )
        for path in Path(root).rglob("*")
        if path.is_file() or not any(path.iterdir())
    }
