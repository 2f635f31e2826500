"""Helpers for comparing results and inspecting query plans."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from songlab.plans.shared_sql import COMPLETE_TRACKS, GENRES
from songlab.session import BROADCAST_BYTES, HOT_KEY_ROWS, REWRITE_BYTES
from songlab.sources.tables import CATALOG_TABLES

# Disables broadcast joins for all lookup tables.
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Forces the large-catalogue code paths on a few hundred rows: no broadcast joins, hot key
# splitting, many partitions, and incremental writes to versioned tables.
LARGE_DATA_SETTINGS = {
    **NO_BROADCAST_SETTINGS,
    HOT_KEY_ROWS.key: 10,
    REWRITE_BYTES.key: 0,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(data_dir: Path | str, name: str) -> pa.Table:
    """Read a Parquet table with PyArrow, bypassing Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the catalogue tables in a data directory."""
    with duckdb.connect() as conn:
        for name in CATALOG_TABLES:
            conn.from_arrow(stored(data_dir, name)).create(name)
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return to_sorted_rows(run_sql(data_dir, sql))


def get_most_common_genres(data_dir: str) -> dict[str, list[str]]:
    """Return each artist's most common genres among their complete tracks, including ties."""
    top_genres_sql = f"""
    SELECT artist_id, genre FROM {COMPLETE_TRACKS} JOIN {GENRES} USING (track_id)
    GROUP BY artist_id, genre
    QUALIFY rank() OVER (PARTITION BY artist_id ORDER BY count(*) DESC) = 1
    """
    return dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT artist_id, list(genre) FROM ({top_genres_sql}) GROUP BY 1",
        )
    )


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as plain tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=_row_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. NaN equals NaN, and doubles may differ by the tolerance."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names
        expected = to_sorted_rows(expected)
    actual = to_sorted_rows(actual)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _row_sort_key(row: tuple) -> list:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [
        [_value_sort_key(value) for value in part] for part in (non_float_values, row)
    ]


def _value_sort_key(value) -> str:
    if isinstance(value, list):
        return repr([_value_sort_key(item) for item in value])
    if hasattr(value, "timestamp"):
        return repr(value.timestamp())
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()), tolerance)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    return type(a) is type(b) and a == b
