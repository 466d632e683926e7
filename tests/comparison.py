"""Helpers for inspecting Spark results and comparing them with reference SQL queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cardloom.plain_sql import load_sql


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in query:
                # Load through Arrow because DuckDB mishandles NaN when it relies on Parquet statistics.
                connection.from_arrow(pq.read_table(table_path)).create(table_path.stem)
        return connection.sql(query).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query."""
    return run_sql(load_sql(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that column names, types and rows match, ignoring order. Null and NaN are treated as distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    dtypes = {field.name: field.type for field in expected.schema}
    assert {field.name: field.type for field in actual.schema} == dtypes
    assert actual.num_rows == expected.num_rows

    sort_keys = [
        (name, "ascending")
        for name in sorted(dtypes, key=lambda name: pa.types.is_floating(dtypes[name]))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in dtypes.items():
        if pa.types.is_floating(dtype):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            raise AssertionError(
                f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
            )


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def compute_roc_auc(is_positive: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC: the probability that a positive row outscores a negative one, with ties counted as half."""
    is_positive = np.asarray(is_positive, dtype=bool)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2
    )
