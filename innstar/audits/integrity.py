"""Integrity checks on loaded tables, for monitoring and for verifying manual repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from innstar import hotel
from innstar.operators.frames import union_all
from innstar.operators.scd2 import VALIDITY_COLUMNS
from innstar.operators.skew import lookup_join
from innstar.operators.timeline import Timeline, max_before
from innstar.plans.queries import build_warehouse
from innstar.plans.stage import Stage
from innstar.plans.warehouse import Warehouse
from innstar.sources.feeds import FeedFolder
from innstar.sources.scratch import create_scratch_folder
from innstar.sources.tables import BatchTable
from innstar.specs import Fact, Feed, HistoryDimension


def warehouse_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse in two runs and check its integrity. No violations are expected."""
    return check_integrity(
        build_warehouse(spark, source_dir, hotel.FEEDS, hotel.MID_YEAR)
    )


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all feeds and count quarantined rows by table and rejection reason."""
    stage = Stage(spark, create_scratch_folder(spark))
    stage.load(
        FeedFolder(spark, source_dir), hotel.FEEDS, hotel.RUN_TIME, by_delivery=True
    )
    return count_quarantine_reasons([stage.table(table) for table in hotel.FEEDS])


def count_quarantine_reasons(tables: list[BatchTable]) -> DataFrame:
    """Count quarantined rows by table and rejection reason.

    ``only_fault`` counts rows rejected for that reason alone, which a source fix would recover.
    """
    reasons = union_all(
        table.quarantine().selectExpr(f"'{table.name}' AS table_name", "reason")
        for table in tables
    )
    return (
        reasons.selectExpr("*", "explode(split(reason, ',')) AS fault")
        .groupBy("table_name", "fault")
        .agg(
            expr("count(*) AS faulty_rows"),
            expr("count_if(reason = fault) AS only_fault"),
        )
    )


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and check, with ``checked_rows`` and ``violations`` counts.

    Each table is read at its latest snapshot because streams number their runs independently.
    """
    return union_all(
        counts_df.selectExpr(
            f"'{table.name}' AS table_name", f"'{check_name}' AS check_name", "*"
        )
        for table in warehouse.tables.values()
        for check_name, counts_df in _checks(warehouse, table).items()
    )


def _checks(warehouse: Warehouse, table: Feed) -> dict[str, DataFrame]:
    """Build a table's integrity checks, keyed by check name.

    Facts are read before their dimensions so a concurrent load cannot cause false violations.
    """
    df = warehouse.read(table)
    if isinstance(table, Fact):
        checks = (
            {f"{table.row_id}:unique": _count_duplicate_keys(df, table.row_id)}
            if table.row_id
            else {}
        )
        for dimension in table.dimensions:
            key = dimension.surrogate_key
            versions = warehouse.read(dimension)
            checks[f"{key}:known"] = _count_orphan_facts(df, versions, key)
            if warehouse.is_restated(table):
                checks[f"{key}:valid"] = _count_facts_outside_validity(
                    df, versions, key, table.changed_at
                )
        return checks
    if isinstance(table, HistoryDimension):
        return {
            f"{table.surrogate_key}:unique": _count_duplicate_keys(
                df, table.surrogate_key
            ),
            "versions:in_order": _count_overlapping_versions(df, table.key),
        }
    return {f"{table.key}:unique": _count_duplicate_keys(df, table.key)}


def _count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.selectExpr(
        "count(*) AS checked_rows", f"count(*) - count(DISTINCT {key}) AS violations"
    )


def _count_orphan_facts(facts: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    dimension_keys = versions.select(key).distinct().selectExpr(key, "true AS known")
    key_counts = (
        facts.groupBy(key).agg(expr("count(*) AS n")).join(dimension_keys, key, "left")
    )
    return key_counts.selectExpr(
        "nvl(sum(n), 0) AS checked_rows", "nvl(sum(if(known, 0, n)), 0) AS violations"
    )


def _count_facts_outside_validity(
    facts: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Count facts created outside the validity interval of the dimension version they reference."""
    joined_df = lookup_join(
        facts.select(key, time_col), versions.select(key, *VALIDITY_COLUMNS), [key]
    )
    return joined_df.selectExpr(
        "count(*) AS checked_rows",
        f"count_if({time_col} < valid_from OR (NOT is_active AND {time_col} >= valid_to)) AS violations",
    )


def _count_overlapping_versions(versions: DataFrame, key: str) -> DataFrame:
    """Count versions whose validity interval is empty, inverted, or overlaps an earlier one."""
    intervals = versions.select(key, "valid_from", "valid_to")
    scanned_df = Timeline(intervals, [key], ["valid_from"]).scan(
        intervals, taken=max_before("valid_to")
    )
    return scanned_df.selectExpr(
        "count(*) AS checked_rows",
        "count_if(valid_to <= valid_from OR valid_from < taken) AS violations",
    )
