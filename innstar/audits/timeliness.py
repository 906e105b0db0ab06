"""Reports on load freshness, backlog and the impact of late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from innstar import hotel
from innstar.functions.clock import TimeRange, timestamp_ntz_literal, micros_between
from innstar.operators import run_log
from innstar.operators.bitemporal import find_early_arriving_facts
from innstar.operators.frames import labels, union_all
from innstar.sources.feeds import FeedFolder
from innstar.specs import Dimension, Feed

MICROS_PER_HOUR = 3_600_000_000


def load_log_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per run in an exported load log, with its outcome and duration."""
    return run_log.runs(FeedFolder(spark, source_dir).read(hotel.LOAD_LOGS))


def load_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each table's load watermark and the number of runs since it last advanced."""
    return run_log.count_runs_since_watermark(
        FeedFolder(spark, source_dir).read(hotel.LOAD_LOGS)
    )


def stage_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count valid rows delivered since each table's warehouse watermark in an exported log.

    For dimensions, ``max_versions`` is the maximum number of pending rows for a single key.
    """
    feeds = FeedFolder(spark, source_dir)
    table_names = [table.name for table in hotel.FEEDS]
    watermarks = run_log.collect_watermarks(
        feeds.read(hotel.LOAD_LOGS), "dwh", table_names
    )

    def read_pending_rows(table: Feed) -> DataFrame:
        key = table.key if isinstance(table, Dimension) else "NULL"
        return feeds.valid(
            table, TimeRange(table.delivered_at, watermarks[table.name])
        ).selectExpr(
            f"'{table.name}' AS table_name", f"string({key}) AS key", table.delivered_at
        )

    backlog_by_key = (
        union_all(map(read_pending_rows, hotel.FEEDS))
        .groupBy("table_name", "key")
        .agg(expr("count(*) AS waiting"), expr("min(load_dttm) AS oldest"))
    )
    name_col = col("table_name")
    watermark = coalesce(
        *(
            when(name_col == name, timestamp_ntz_literal(ts))
            for name, ts in watermarks.items()
        )
    )
    is_dimension = name_col.isin([dimension.name for dimension in hotel.DIMENSIONS])
    return (
        union_all([backlog_by_key, labels(spark, "table_name", table_names)])
        .groupBy("table_name")
        .agg(
            watermark.alias("watermark"),
            expr("nvl(sum(waiting), 0) AS pending_rows"),
            expr("min(oldest) AS oldest_load_dttm"),
            when(is_dimension, expr("nvl(max(waiting), 0)")).alias("max_versions"),
        )
    )


def late_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late-arriving rows an extract by change time would miss, per table and load month.

    An hourly extract misses rows delivered an hour or more after their change. An extract with a
    one-day lag still misses rows delayed by 25 hours or more.
    """
    feeds = FeedFolder(spark, source_dir)
    timestamps = union_all(
        feeds.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.changed_at} AS changed",
            f"{table.delivered_at} AS delivered",
        )
        for table in hotel.FEEDS
    )
    return (
        timestamps.withColumn("delay", micros_between("changed", "delivered"))
        .groupBy("table_name", expr("trunc(date(delivered), 'month') AS load_month"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(delay IS NULL) AS undated_rows"),
            expr("count_if(delay < 0) AS early_rows"),
            expr(f"count_if(delay >= {MICROS_PER_HOUR}) AS missed_rows"),
            expr(f"count_if(delay >= {25 * MICROS_PER_HOUR}) AS missed_with_day_lag"),
            expr("max(delay) AS max_delay_micros"),
        )
    )


def late_dimension_rekey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bookings delivered before the guest version they should reference.

    A load at delivery time matched these early-arriving facts to a stale version, or to none.
    """
    feeds = FeedFolder(spark, source_dir)
    output_cols = ["booking_id", "guest_id", "created_at", "load_dttm"]
    bookings = feeds.valid(hotel.BOOKINGS).select(*output_cols)
    return find_early_arriving_facts(
        bookings, hotel.BOOKINGS, feeds.valid(hotel.GUESTS), hotel.GUESTS
    )
