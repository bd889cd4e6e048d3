"""Test helpers for running the reference SQL queries and comparing results."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from marketloom import catalog, schemas

day = datetime.date.fromisoformat
parse_timestamp = datetime.datetime.fromisoformat


def to_decimal(value: float | str | None) -> Decimal | None:
    """Convert a price or macro value to a Decimal with the stored scale of six digits."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.000001"))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUTS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in schemas.INPUTS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return pa.table(connection.sql(catalog.plain_sql(query_name)))


def run_sql_as_pandas(query_name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame."""
    return run_sql(query_name, data_dir).to_pandas()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, ordered by `sort_rows`."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ by rounding error."""
    return sorted(
        rows, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
    )


def same_row(row: tuple, other: tuple, rel=1e-9, absolute=1e-10) -> bool:
    """Return whether two rows are equal, comparing floats within the given tolerances."""
    return row == other or all(
        (
            math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected, **tolerance) -> None:
    """Assert that `actual` and `expected` contain the same rows, ignoring order."""
    actual_rows = rows_of(actual)
    expected_rows = sort_rows(map(tuple, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert same_row(
            row, expected_row, **tolerance
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the named reference SQL query's result."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(query_name, data_dir)
    assert actual_table.schema.names == expected.schema.names, actual_table.schema.names
    assert actual_table.schema.types == expected.schema.types, (
        actual_table.schema,
        expected.schema,
    )
    assert_rows_equal(actual_table, rows_of(expected))
