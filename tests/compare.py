"""Compare Spark results with equivalent DuckDB queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-memory DuckDB database with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and allowing for floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    dtypes = {field.name: field.type for field in actual.schema}
    assert dtypes == {field.name: field.type for field in expected.schema}
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (name, "ascending")
        for name in sorted(dtypes, key=lambda name: pa.types.is_floating(dtypes[name]))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in dtypes.items():
        if pa.types.is_floating(dtype):
            assert pc.is_null(actual[name]).equals(
                pc.is_null(expected[name])
            ), f"Nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"Values differ in {name}"
