"""Helpers for comparing results regardless of row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from barcast.schemas import TABLE_SCHEMAS


def run_sql(sql: str, table_dir: str) -> pa.Table:
    """Run DuckDB SQL against the standard tables in ``table_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{table_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas with Arrow dtypes to keep integers exact and distinguish null from NaN."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas(types_mapper=pd.ArrowDtype)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.dtypes.items()) == list(expected.dtypes.items())
    assert len(actual) == len(expected)
    float_cols = [name for name, dtype in actual.dtypes.items() if dtype.kind == "f"]
    exact_cols = [name for name in actual.columns if name not in float_cols]
    for name in float_cols:
        assert actual[name].isna().sum() == expected[name].isna().sum(), name
    actual, expected = (
        pdf.astype(dict.fromkeys(float_cols, float)).sort_values(
            exact_cols + float_cols, ignore_index=True
        )
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual[exact_cols], expected[exact_cols], check_exact=True
    )
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-8, 1e-9, err_msg=name
        )
