"""Test helpers for locating sample tables and comparing results with their reference SQL queries."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from termweave.session import get_session
from termweave.sources.tables import SCHEMAS


def get_local_session():
    spark = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by their non-float values."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: repr(_mask_floats(row)),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_rows = to_sorted_rows(actual)
    if isinstance(expected, list):
        expected_rows = sorted(expected, key=lambda row: repr(_mask_floats(row)))
    else:
        expected_rows = to_sorted_rows(expected)
    mismatch = next(
        ((a, b) for a, b in zip(actual_rows, expected_rows) if not _is_close(a, b)),
        None,
    )
    assert mismatch is None, f"got {mismatch[0]!r:.500}, expected {mismatch[1]!r:.500}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def _describe_field(field: pa.Field) -> str:
    if pa.types.is_list(field.type):
        return f"{field.name} list of {field.type.value_type}"
    return f"{field.name} {'timestamp' if pa.types.is_timestamp(field.type) else field.type}"


def _mask_floats(value):
    if isinstance(value, list | tuple):
        return [_mask_floats(item) for item in value]
    return None if isinstance(value, float) else value


def _is_close(a, b) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b
