"""Helpers for comparing results against DuckDB, Python reference values and job output files."""

from __future__ import annotations

import csv
import gzip
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    got = _sorted_rows(actual)
    wanted = _sorted_rows(expected)
    for got_row, wanted_row in zip(got, wanted):
        assert all(
            map(_values_match, got_row, wanted_row)
        ), f"{got_row} != {wanted_row} ({len(got)}, {len(wanted)} rows)"
    assert len(got) == len(
        wanted
    ), f"first unpaired row: {(got[len(wanted) :] + wanted[len(got) :])[0]}"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def table_rows(table: pa.Table, *columns: str) -> list[tuple]:
    """Return the rows of an Arrow table, such as a collected job result, as sorted tuples with nulls first."""
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_nulls_first_key,
    )


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files, concatenated in file name order."""
    parts = sorted(directory.glob("part-*"))
    content = b"".join(
        (
            gzip.decompress(part.read_bytes())
            if part.suffix == ".gz"
            else part.read_bytes()
        )
        for part in parts
    )
    return content.decode().split("\n")[:-1]


def read_delimited_rows(directory: Path, separator: str = "\t") -> list[dict[str, str]]:
    """Read the rows of a delimited report in file order."""
    records = []
    for part in sorted(directory.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file, delimiter=separator))
    return records


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in non_float_indices
        ],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return got == wanted and type(got) is type(wanted)
