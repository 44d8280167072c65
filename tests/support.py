"""Helpers for writing small source tables and comparing results."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offerlens.sources.schemas import SCHEMAS
from offerlens.sources.tables import create_local_table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame; ``schema`` has the form ``"name type, name type"``."""
    return create_local_table(
        spark, rows, dict(field.split() for field in schema.split(", "))
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def fail_on_read(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that fails any task that reads a row."""
    return df.filter(f"raise_error(concat('lost at ', {df.columns[0]})) IS NULL")


def add_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence], age_days: int = 0
) -> Path:
    """Add a Parquet file to a source table's directory, with its modification time set to ``age_days`` days ago."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table_name].items()]
    )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    mtime = time.time() - age_days * 86_400
    pq.write_table(arrow_table, path)
    os.utime(path, (mtime, mtime))
    return path


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Sequence]], n_files: int = 1
) -> str:
    """Write every source table round-robin across ``n_files`` files; those missing from ``tables`` are empty."""
    for name in SCHEMAS:
        for i in range(n_files):
            add_parquet_file(data_dir, name, tables.get(name, [])[i::n_files])
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order and floating-point error."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [round(value, 9) for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
