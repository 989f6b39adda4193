"""Helpers for comparing query results regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dustjacket.sources.tables import SCHEMAS


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[tuple], expected, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with ``tolerance`` for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = sorted(map(_split, actual)), sorted(map(_split, expected))
    assert [exact for exact, _ in actual] == [exact for exact, _ in expected]
    np.testing.assert_allclose(
        [value for _, floats in actual for value in floats],
        [value for _, floats in expected for value in floats],
        rtol=tolerance,
        atol=tolerance,
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _split(row) -> tuple[str, list[float]]:
    """Return the row's repr with floats replaced by 0.0, along with the extracted floats."""
    floats = []

    def mask_floats(value):
        if isinstance(value, (np.ndarray, np.generic)):
            value = value.tolist()
        if isinstance(value, (list, tuple)):
            return [mask_floats(element) for element in value]
        if isinstance(value, float):
            floats.append(value)
            return 0.0
        return value

    return repr(mask_floats(row)), floats
