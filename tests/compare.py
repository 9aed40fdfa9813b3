"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalise_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort rows so that floating-point error does not affect the order."""
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    table = table.cast(pa.schema(fields))
    exact_columns = {
        field.name: table[field.name]
        for field in fields
        if not pa.types.is_floating(field.type)
    }
    float32_columns = {
        name: table[name].cast(pa.float32(), safe=False)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | float32_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floating-point values with a tolerance."""
    actual, expected = (
        _normalise_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        matches = pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if pa.types.is_floating(actual_col.type):
            matches = matches & np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches = (
                matches & pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
            )
        first_mismatch = int(np.argmin(matches)) if len(matches) else 0
        mismatched_rows = [
            table.slice(first_mismatch, 1).to_pylist() for table in (actual, expected)
        ]
        assert (
            matches.all()
        ), f"{name} differs: {mismatched_rows[0]} != {mismatched_rows[1]}"
