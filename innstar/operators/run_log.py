"""Queries over load log events, from either ``LoadLog.events`` or an exported table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from innstar.functions.clock import micros_between
from innstar.operators.skew import lookup_join

TABLE_KEY_COLUMNS = ["layer", "table_name"]


def runs(events: DataFrame) -> DataFrame:
    """Return one row per run with its outcome, and its duration if it succeeded.

    Failure takes precedence over success. A run with neither event has the status 'started'.
    """
    outcome_fields = "status, end_time, records_processed, error_message"
    outcome_struct = f"struct(status = 'failed' AS failed, {outcome_fields})"
    outcomes = events.groupBy(*TABLE_KEY_COLUMNS, "start_time").agg(
        expr(
            f"max(if(status IN ('success', 'failed'), {outcome_struct}, NULL)) AS outcome"
        )
    )
    duration = micros_between(
        "start_time", "if(outcome.failed, NULL, outcome.end_time)"
    )
    return outcomes.select(
        *TABLE_KEY_COLUMNS,
        "start_time",
        expr("coalesce(outcome.status, 'started') AS status"),
        "outcome.end_time",
        "outcome.records_processed",
        duration.alias("load_micros"),
        "outcome.error_message",
    )


def get_watermarks(events: DataFrame) -> DataFrame:
    """Return each table's ``watermark``: the start of its last successful run, or null if none.

    Uses the start time, not the end, because rows that changed during the run may have been missed.
    """
    return events.groupBy(*TABLE_KEY_COLUMNS).agg(
        expr("max(if(status = 'success', start_time, NULL)) AS watermark")
    )


def collect_watermarks(
    events: DataFrame, layer: str, table_names: Sequence[str]
) -> dict[str, datetime | None]:
    """Collect the given tables' watermarks to the driver to enable predicate pushdown."""
    table_events = events.filter(
        (col("layer") == layer) & col("table_name").isin(*table_names)
    )
    watermarks = (
        get_watermarks(table_events).select("table_name", "watermark").collect()
    )
    return dict.fromkeys(table_names) | dict(watermarks)


def count_runs_since_watermark(events: DataFrame) -> DataFrame:
    """Return each table's watermark with the total and failed run counts since then."""
    after_watermark = "(watermark IS NULL OR start_time > watermark)"
    runs_df = events.groupBy(*TABLE_KEY_COLUMNS, "start_time").agg(
        expr("any(status = 'failed') AS failed")
    )
    return (
        lookup_join(runs_df, get_watermarks(events), TABLE_KEY_COLUMNS, probe=events)
        .groupBy(*TABLE_KEY_COLUMNS, "watermark")
        .agg(
            expr(f"count_if({after_watermark}) AS runs_since"),
            expr(f"count_if({after_watermark} AND failed) AS failed_since"),
        )
    )
