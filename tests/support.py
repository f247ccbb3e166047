"""Test helpers for running DuckDB SQL on a data directory and comparing tables in any row order."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corvane import settings
from corvane.plans.prices_sql import BARS_WITH_TREND

# Low thresholds so that small test data exercises the code paths for large and skewed inputs.
LOW_LIMIT_CONF = {
    settings.TASK_ROWS: 6,
    settings.BLOCK_LINES: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


class Bar(NamedTuple):
    arrival_id: int
    delivery_no: int
    ticker: str | None
    bar_date: str | None
    open_price: float
    close_price: float
    trend: int

    @property
    def point(self) -> tuple[float, float, int]:
        return self.open_price, self.close_price, self.trend


def load_valid_bars(data_dir: str, condition: str = "true") -> list[Bar]:
    """Return the bars that have finite prices and match `condition`, ordered by arrival ID."""
    query = f"""
        SELECT {", ".join(Bar._fields)} FROM ({BARS_WITH_TREND})
        WHERE isfinite(open_price) AND isfinite(close_price) AND {condition} ORDER BY arrival_id
    """
    return [Bar(**bar) for bar in run_sql(query, data_dir).to_pylist()]


def get_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values and then by rounded float values."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple[str, list[float]]:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        floats = [value for value in row if isinstance(value, float)]
        return repr(exact_values), [
            (math.isnan(x), 0 if math.isnan(x) else round(x, 7)) for x in floats
        ]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.schema.names == expected.schema.names, (
            actual.schema,
            expected.schema,
        )
    actual_rows = get_sorted_rows(actual)
    expected_rows = get_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert rows_match, f"{row} differs from the expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


@contextmanager
def configured(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_materialized_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of fully written tables in the session's checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    return {marker.parent for marker in checkpoint_dir.glob("*/_SUCCESS")}


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}
