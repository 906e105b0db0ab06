"""Helpers for writing test feeds and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from innstar.plain_sql import with_shared_views
from innstar.session import MIN_SLICE_ROWS, SMALL_INPUT_BYTES
from innstar.specs import Table, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

# Force the large-table code paths, even for inputs of a few hundred rows.
LARGE_INPUT_CONFIG = {
    SMALL_INPUT_BYTES.name: "-1",
    MIN_SLICE_ROWS.name: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def day(number: float) -> datetime:
    """Convert a day number to a timestamp, where day 1 is midnight on 2024-01-01."""
    return datetime(2023, 12, 31) + timedelta(days=number)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, schema: Table | Mapping[str, str], rows: Iterable
) -> DataFrame:
    """Create a DataFrame from rows, using a table spec or a column-to-type mapping as schema."""
    schema = schema.schema if isinstance(schema, Table) else schema
    return spark.createDataFrame(arrow_table(schema, rows), to_ddl(schema))


def write_feed_file(
    feed_dir: Path | str, table: Table, rows: Iterable[Sequence] = ()
) -> Path:
    """Atomically add a Parquet file containing the rows to a table in the feed directory."""
    target_path = (
        Path(feed_dir) / f"{table.name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    )
    target_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target_path.with_name(f"_{target_path.name}")
    pq.write_table(arrow_table(table.schema, rows), temp_path)
    return temp_path.rename(target_path)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return a multiset for unordered comparison, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(feed_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the feed directory."""
    connection = duckdb.connect()
    for path in Path(feed_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(feed_dir: Path | str, statement: str) -> list[tuple]:
    """Run a DuckDB statement, which may reference the shared views, and return its rows."""
    with connect_duckdb(feed_dir) as connection:
        return connection.execute(with_shared_views(statement)).fetchall()


def assert_matches_sql(
    result_df: DataFrame, feed_dir: Path | str, statement: str
) -> None:
    with connect_duckdb(feed_dir) as connection:
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


def assert_result_schema(result_df: DataFrame, query: Callable) -> None:
    """Dashboards rely on the names and types that ``result_columns.txt`` lists for each query."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    assert f"{query.__name__}: {', '.join(map(' '.join, result_df.dtypes))}" in lines


def make_skewed_df(spark: SparkSession, num_rows: int = 30_000) -> DataFrame:
    """Create a DataFrame of ``id``, ``key`` and timestamp ``at``; every third key is 'hot'."""
    return spark.range(num_rows, numPartitions=32).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id div 2)) AS key",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS at",
    )


def max_task_share(spark: SparkSession, build_df: Callable[[], DataFrame]) -> float:
    """Return the fraction of output rows in the largest partition, using 32 shuffle partitions."""
    with settings(spark, {"spark.sql.shuffle.partitions": "32", **NO_COALESCE_CONFIG}):
        rows = build_df().selectExpr("*", "spark_partition_id()").collect()
    return max(Counter(row[-1] for row in rows).values()) / len(rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
