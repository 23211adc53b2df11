"""Helpers for comparing results regardless of row order and for inspecting query execution."""

import io
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count the occurrences of each row as a tuple. Timestamps keep their time zone."""
    if isinstance(rows, DataFrame):
        rows = zip(*[column.to_pylist() for column in rows.toArrow().columns])
    return Counter(map(tuple, rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` has the same schema and rows as DuckDB returns for ``query``.

    Floating-point columns are compared with a tolerance because the two engines sum values in different orders.
    """
    actual = _sort_for_comparison(result.toArrow())
    expected = _sort_for_comparison(
        connect_duckdb(data_dir).sql(query).to_arrow_table()
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema} instead of {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{actual.take([row_idx]).to_pylist()} instead of {expected.take([row_idx]).to_pylist()}"
            )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC and sort by all columns, with floating-point columns as the last sort keys."""
    utc_timestamp = pa.timestamp("us", "UTC")
    fields = [
        pa.field(f.name, utc_timestamp if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    partition_sizes = Counter(
        df.select(F.spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text: the final adaptive plan if ``df`` has been collected, else the initial plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]
