"""Helpers for comparing Spark results with their SQL definitions."""

import duckdb
import numpy as np
import pyarrow as pa

from skyledger.schemas import INPUT_TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run an in-process DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order; doubles may differ by 1e-9."""
    actual = _canonicalise_table(result)
    expected = _canonicalise_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-12,
                1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )


def _canonicalise_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
