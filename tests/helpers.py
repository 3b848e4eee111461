"""Helpers for building test inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakeprep.operators.frames import literal_table

create_df = literal_table

METRE_TOLERANCE = 1e-6


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def utc(text: str) -> datetime:
    return at(text).replace(tzinfo=UTC)


def write_files(root: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def read_source_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_tuples(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to tuples, with timezone-aware datetimes in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_to_utc, row)) for row in result]


def _to_utc(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return (
        non_floats,
        [math.inf if math.isnan(value) else value for value in floats],
        repr(row),
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=1e-10, abs_tol=METRE_TOLERANCE
        )
    return left == right


def assert_rows_equal(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows match, including duplicates, with a float tolerance of one micrometre."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def evaluate_expression(spark, expression, values, data_type: str = "string") -> list:
    """Evaluate an expression with ``values`` as column ``v`` and return the results in input order."""
    df = create_df(
        spark, list(enumerate(values)), f"position int, v {data_type}"
    ).repartition(2)
    results = to_tuples(df.select("position", expression))
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
