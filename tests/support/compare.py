"""Compare Spark results with expected rows, in any order and with a tolerance for doubles."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.awkward import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries sorted by ``sort_cols``, which must not contain nulls."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def _normalise_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, exact: bool = False
) -> None:
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    for got, wanted in zip(_normalise_rows(actual), _normalise_rows(expected)):
        assert got == wanted or not exact and all(map(_is_close, got, wanted)), (
            got,
            wanted,
        )
