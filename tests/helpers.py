"""Helpers for building small test inputs and comparing results against DuckDB or plain Python."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts.sources.tables import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale such as ``sf0.01``. Skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "planar_points"
) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the given rows as Parquet input tables and return their directory."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        [_to_naive_utc(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(
        zip(*values, strict=True),
        key=lambda row: [(value is None, value) for value in row],
    )


def _to_naive_utc(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def assert_matches_sql(
    result: pa.Table, sql: str, data_dir: str, approx_columns: Iterable[str] = ()
) -> None:
    """Assert that the columns and rows match the DuckDB query, with a float tolerance for ``approx_columns`` only."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert result.column_names == expected.column_names
    actual_rows = collect_sorted(result)
    expected_rows = collect_sorted(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, actual_value, expected_value in zip(
            expected.column_names, actual_row, expected_row, strict=True
        ):
            if name in approx_columns and None not in (actual_value, expected_value):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def is_within_sampling_error(observed: int, expected: float) -> bool:
    """Return whether an observed count is within about five standard deviations of its expected value."""
    return abs(observed - expected) <= 5 * math.sqrt(expected) + 3
