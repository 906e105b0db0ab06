"""Predefined load pipelines over a folder of source feeds.

Each pipeline starts from empty tables in a scratch folder, runs the regular stage and warehouse
jobs, and returns the stored results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from innstar import hotel
from innstar.functions.clock import TimeRange, timestamp_ntz_literal
from innstar.operators.frames import union_all
from innstar.operators.run_log import collect_watermarks
from innstar.operators.scd2 import build_history, classify_changes, format_versions
from innstar.operators.skew import lookup_join, shared_sample
from innstar.operators.validation import IS_ORPHAN
from innstar.plans.backfill import backfill
from innstar.plans.drills import load_while_staging, load_with_crashes
from innstar.plans.stage import VirtualStage, Stage
from innstar.plans.warehouse import Warehouse
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import Load
from innstar.sources.scratch import create_scratch_folder
from innstar.specs import Fact, Feed, HistoryDimension

# A dimension outside the hotel model that tracks each website user's latest event type.
USER_ACTIVITY = HistoryDimension(
    name="events",
    columns={
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
    non_negative=("value",),
    changed_at="ts",
    delivered_at=None,
    key="user_id",
    attributes=("event_type",),
    surrogate_key="user_activity_sk",
)

# The alias for each dimension's valid_from column when it is joined to a fact.
_VALID_FROM_COLUMNS = {
    hotel.GUESTS: "guest_valid_from",
    hotel.ROOMS: "room_valid_from",
    hotel.MAINTENANCE_TYPES: "type_valid_from",
}


def stage_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all feeds by change time in three runs, each limited to rows delivered by its cutoff.

    Returns the staged and quarantined row counts per run and table, alongside the count in the
    load log.
    """
    stage = _stage_by_change_time(spark, source_dir)
    batches_df = union_all(
        stage.table(t)
        .batches()
        .selectExpr("run_number", f"'{t.name}' AS table_name", "reason")
        for t in hotel.FEEDS
    )
    counts_df = batches_df.groupBy("run_number", "table_name").agg(
        expr(f"count_if({IS_ORPHAN}) AS orphan_rows"),
        expr(f"count_if(NOT {IS_ORPHAN}) AS rejected_rows"),
        expr("count_if(reason IS NULL) AS staged_rows"),
    )
    log_df = stage.log.events().filter("status = 'success'")
    joined_df = log_df.join(counts_df, ["run_number", "table_name"], "left")
    return joined_df.select(*counts_df.columns, "records_processed").fillna(0)


def backfill_missed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill rows missed by three change-time runs, and orphans whose parents have arrived.

    Returns per-table counts of missed rows, recovered rows and released orphans, plus the final
    staged and quarantined row counts.
    """
    stage = _stage_by_change_time(spark, source_dir)
    loads = backfill(stage, FeedFolder(spark, source_dir), hotel.FEEDS, hotel.RUN_TIME)

    def get_logged_counts(load: Load) -> DataFrame:
        return spark.range(1, numPartitions=1).selectExpr(
            f"'{load.table_name}' AS table_name",
            *(
                f"{load.counts[n]}L AS {n}_rows"
                for n in ("missed", "recovered", "released")
            ),
            f"{load.total_rows}L AS staged_rows",
            "0L AS quarantined_rows",
        )

    # Staged rows are counted on write and never removed. Quarantined rows can be released.
    def get_quarantine_counts(table: Feed) -> DataFrame:
        quarantined_df = stage.table(table).held().filter("quarantined")
        return quarantined_df.selectExpr(
            f"'{table.name}' AS table_name", "1L AS quarantined_rows"
        )

    df = union_all(
        [*map(get_logged_counts, loads), *map(get_quarantine_counts, hotel.FEEDS)]
    )
    return df.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in df.columns[1:])
    )


def stage_booking_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage bookings that pass the null checks and have a matching guest and room category."""
    stage = Stage(spark, create_scratch_folder(spark))
    stage.load(FeedFolder(spark, source_dir), [hotel.BOOKINGS], hotel.RUN_TIME)
    return stage.read(hotel.BOOKINGS).drop("run_number")


def incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract postings since the stage watermark in an exported log to catch up after an outage."""
    feeds = FeedFolder(spark, source_dir)
    table = hotel.REVENUE
    watermark = collect_watermarks(feeds.read(hotel.LOAD_LOGS), "stage", [table.name])[
        table.name
    ]
    postings = feeds.read(table, TimeRange(table.changed_at, watermark, hotel.RUN_TIME))
    return postings.select(
        *table.columns, timestamp_ntz_literal(hotel.RUN_TIME).alias("run_time")
    )


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all feeds into the warehouse in two runs; return the logged count of each load."""
    warehouse = build_warehouse(spark, source_dir, hotel.FEEDS, hotel.NEW_YEAR)
    log_df = warehouse.log.events().filter("status = 'success'")
    return log_df.select("run_number", "table_name", "records_processed")


def warehouse_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load rooms and revenue in two runs, killing and restarting the second after each write.

    Returns every room version with its aggregated revenue. The result must match that of an
    uninterrupted load.
    """
    root = create_scratch_folder(spark)
    tables = [hotel.ROOMS, hotel.REVENUE]
    stage = VirtualStage(FeedFolder(spark, source_dir), (hotel.NEW_YEAR, None))
    warehouse = Warehouse(spark, root, tables)
    warehouse.load(stage, until_run=1)
    load_with_crashes(spark, root, tables, stage)
    revenue_totals_df = (
        warehouse.read(hotel.REVENUE)
        .groupBy("room_category_sk")
        .agg(expr("count(*) AS fact_rows"), expr("sum(amount) AS amount"))
    )
    return (
        warehouse.read(hotel.ROOMS)
        .join(revenue_totals_df, "room_category_sk", "left")
        .select("room_category_id", "valid_from", "is_active", "fact_rows", "amount")
        .fillna(0)
    )


def concurrent_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the last three hourly deliveries while the warehouse loads the earlier batches.

    Returns one row per stage run and table, with the warehouse run that consumed it. Every batch
    is consumed, and a stage run's facts and dimensions are loaded by the same warehouse run.
    """
    root = create_scratch_folder(spark)
    feeds = FeedFolder(spark, source_dir)
    stage = Stage(spark, root)
    warehouse = Warehouse(spark, root, hotel.FEEDS)
    delivery_times = (
        feeds.read(table).select(table.delivered_at) for table in hotel.FEEDS
    )
    latest_time = (
        union_all(delivery_times).agg({"load_dttm": "max"}).first()[0] or hotel.RUN_TIME
    )
    first_cutoff, *hourly_cutoffs = (
        latest_time - timedelta(hours=h) for h in (3, 2, 1, 0)
    )
    backlog = replace(feeds, delivered_by=first_cutoff)
    stage.load(
        backlog,
        hotel.FEEDS,
        run_time=first_cutoff,
        until=first_cutoff,
        by_delivery=True,
    )
    load_while_staging(feeds, stage, warehouse, hourly_cutoffs)

    stage_log_df = stage.log.events().filter("status = 'success'")
    dwh_log_df = warehouse.log.events().filter("status = 'success'")
    first_run_sql = (
        "lag(source_run, 1, 0) OVER (PARTITION BY table_name ORDER BY run_number) + 1"
    )
    consumed_df = dwh_log_df.selectExpr("*", f"{first_run_sql} AS first_run").filter(
        "first_run <= source_run"
    )
    return stage_log_df.selectExpr(
        "run_number AS stage_run",
        "table_name",
        f"TIMESTAMP_NTZ '{first_cutoff}' + INTERVAL 1 HOUR * (run_number - 1) AS delivered_by",
        "counts['accepted'] AS staged_rows",
        "counts['quarantined'] AS quarantined_rows",
    ).join(
        consumed_df.selectExpr(
            "explode(sequence(first_run, source_run)) AS stage_run",
            "table_name",
            "run_number AS warehouse_run",
            "records_processed AS warehouse_run_records",
        ),
        ["stage_run", "table_name"],
        "left",
    )


def load_from_table_spec(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage a new table and build its SCD2 history using only its table spec."""
    root = create_scratch_folder(spark)
    tables = [USER_ACTIVITY]
    stage = Stage(spark, root)
    warehouse = Warehouse(spark, root, tables)
    stage.load(FeedFolder(spark, source_dir), tables, hotel.RUN_TIME)
    warehouse.load(stage)
    return format_versions(warehouse.read(USER_ACTIVITY), USER_ACTIVITY)


def load_booking_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load booking states in two runs; return each booking with its second-run merge action."""
    table = hotel.BOOKING_STATES
    states = build_warehouse(spark, source_dir, [table], hotel.MID_YEAR).read(table)
    action_sql = "if(run_number = 2, action, 'unchanged') AS action"
    return states.selectExpr(table.key, *table.attributes, action_sql)


def load_guests_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the guest history: one row per version, with its surrogate key."""
    return _load_history(spark, source_dir, hotel.GUESTS)


def load_room_category_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the history of room category names and prices."""
    return _load_history(spark, source_dir, hotel.ROOMS)


def load_maintenance_type_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the history of maintenance type names, prices and notes."""
    return _load_history(spark, source_dir, hotel.MAINTENANCE_TYPES)


def scd2_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the guest history in two runs; return each version with its second-run merge action."""
    table = hotel.GUESTS
    versions = build_warehouse(spark, source_dir, [table], hotel.MID_YEAR).read(table)
    actions_df = versions.selectExpr(
        "*", "if(run_number = 2, action, 'kept') AS merge_action"
    )
    return format_versions(actions_df, table, after=["merge_action"])


def scd2_set_aside_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the guest history in two runs; return the changes quarantined by the second run."""
    warehouse = build_warehouse(spark, source_dir, [hotel.GUESTS], hotel.MID_YEAR)
    return warehouse.table(hotel.GUESTS).quarantine().drop("run_number")


def scd2_row_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each guest's changes with their sequence number, SCD2 action and changed columns."""
    actions_df = classify_changes(
        FeedFolder(spark, source_dir).valid(hotel.GUESTS), hotel.GUESTS
    )
    return actions_df.replace("ended", "ignored", "action")


def scd2_reopen_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the guest history, allowing deleted guests to be reopened after a validity gap."""
    guests = replace(hotel.GUESTS, reopen=True)
    return format_versions(
        build_history(FeedFolder(spark, source_dir).valid(guests), guests), guests
    )


def load_booking_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bookings, joined to the guest and room category versions as of creation time."""
    return _load_facts(
        spark, source_dir, hotel.BOOKINGS, ["booking_id", "visit_purpose"]
    )


def load_revenue_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load revenue postings, joined to the room category version as of creation time."""
    return _load_facts(spark, source_dir, hotel.REVENUE, ["amount"])


def load_maintenance_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load expenses, joined to the room category and maintenance type versions as of event time."""
    return _load_facts(spark, source_dir, hotel.EXPENSES, ["amount", "is_unscheduled"])


def text_feed_to_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the text and typed revenue feeds, and load both into one fact table."""
    root = create_scratch_folder(spark)
    tables = [hotel.ROOMS, hotel.REVENUE_WITH_TEXT]
    stage = Stage(spark, root)
    warehouse = Warehouse(spark, root, tables)
    stage.load(FeedFolder(spark, source_dir), tables, hotel.RUN_TIME, by_delivery=True)
    warehouse.load(stage)
    postings = _join_dimension_versions(
        warehouse, hotel.REVENUE, warehouse.read(hotel.REVENUE)
    )
    return postings.select(
        "line_id",
        "amount",
        "date_id",
        "room_category_id",
        "category_name",
        "room_valid_from",
    )


def rekey_restated_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load without late-arriving dimension rows, then restate history with them and rekey facts.

    A row is late if it was delivered an hour or more after its change time. Returns each fact that
    matched its dimension versions before or after rekeying, with the correction action applied.
    """
    feeds = FeedFolder(spark, source_dir)
    facts = [hotel.BOOKINGS, hotel.REVENUE, hotel.EXPENSES]
    dimensions = [replace(dimension, restate=True) for dimension in _VALID_FROM_COLUMNS]
    warehouse = Warehouse(spark, create_scratch_folder(spark), [*dimensions, *facts])
    is_late = "(load_dttm - last_update >= INTERVAL 1 HOUR) IS TRUE"

    def merge(tables: Sequence[Feed], predicate: str, run: int) -> None:
        run_concurrently(
            spark,
            lambda t: warehouse.merge(t, feeds.valid(t).filter(predicate), run),
            tables,
        )

    def read_rekeyed_facts(fact: Fact) -> DataFrame:
        df = (
            warehouse.table(fact)
            .corrected()
            .filter("reason IS NULL OR action = 'withdrawn'")
        )
        keys = (dimension.surrogate_key for dimension in fact.dimensions)
        df = df.withColumns(
            {key: expr(f"if(reason IS NULL, {key}, NULL)") for key in keys}
        )
        return _join_dimension_versions(warehouse, fact, df).withColumn(
            "table_name", lit(fact.name)
        )

    merge(dimensions, f"NOT {is_late}", run=1)
    merge(facts, "true", run=1)
    merge(dimensions, is_late, run=2)
    run_concurrently(spark, warehouse.rekey, facts)
    return union_all(run_concurrently(spark, read_rekeyed_facts, facts)).selectExpr(
        "table_name",
        "created_at",
        "room_category_id",
        "guest_id",
        "maintenance_type_id",
        "room_valid_from",
        "guest_valid_from",
        "type_valid_from",
        "current_price AS room_price",
        "action",
    )


def load_stay_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append stays in two runs, assigning each a stable, unique ID."""
    warehouse = build_warehouse(spark, source_dir, [hotel.STAYS], hotel.MID_YEAR)
    return warehouse.read(hotel.STAYS).drop("run_number")


def retry_unmatched_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recover from a stalled guest feed without losing bookings delivered during the delay.

    The first run has all bookings but only the guests delivered by the middle of 2025. The second
    loads the remaining guests and retries the quarantined bookings. Returns the number of loaded
    and still-quarantined bookings for each run.
    """
    feeds = FeedFolder(spark, source_dir)
    bookings = replace(hotel.BOOKINGS, retry_unmatched=True)
    warehouse = Warehouse(
        spark, create_scratch_folder(spark), [*bookings.dimensions, bookings]
    )
    guest_stage = VirtualStage(feeds, (hotel.MID_YEAR, None))
    booking_stage = VirtualStage(feeds)
    warehouse.merge(hotel.ROOMS, feeds.valid(hotel.ROOMS), run_number=1)
    for run in (1, 2):
        warehouse.merge(hotel.GUESTS, guest_stage.read(hotel.GUESTS, run - 1, run), run)
        warehouse.merge(bookings, booking_stage.read(bookings, run - 1, 1), run)
    log_df = warehouse.log.events().filter(
        f"status = 'success' AND table_name = '{bookings.name}'"
    )
    return log_df.selectExpr(
        "run_number",
        "records_processed AS loaded_rows",
        "counts['quarantined'] AS waiting_rows",
    )


def build_warehouse(
    spark: SparkSession, source_dir: str, tables: Sequence[Feed], *cutoffs: datetime
) -> Warehouse:
    """Build a new warehouse with one run per cutoff and a final run for the remaining rows."""
    stage = VirtualStage(FeedFolder(spark, source_dir), (*cutoffs, None))
    warehouse = Warehouse(spark, create_scratch_folder(spark), tables)
    for run in range(len(stage.cutoffs)):
        warehouse.load(stage, until_run=run + 1)
    return warehouse


def _load_history(
    spark: SparkSession, source_dir: str, table: HistoryDimension
) -> DataFrame:
    versions = build_warehouse(spark, source_dir, [table]).read(table)
    return format_versions(versions, table, before=[table.surrogate_key])


def _load_facts(
    spark: SparkSession, source_dir: str, fact: Fact, measures: Sequence[str]
) -> DataFrame:
    """Load and return facts with the business key and ``valid_from`` of each referenced version."""
    warehouse = build_warehouse(spark, source_dir, [*fact.dimensions, fact])
    output_columns = [*measures, *(f"{date_column}_id" for date_column in fact.dates)]
    for dimension in fact.dimensions:
        output_columns += [
            dimension.surrogate_key,
            dimension.key,
            _VALID_FROM_COLUMNS[dimension],
        ]
    return _join_dimension_versions(warehouse, fact, warehouse.read(fact)).select(
        *output_columns
    )


def _join_dimension_versions(
    warehouse: Warehouse, fact: Fact, df: DataFrame
) -> DataFrame:
    """Add the business key and ``valid_from`` of each referenced version, plus room attributes."""
    join_keys = [dimension.surrogate_key for dimension in fact.dimensions]
    with shared_sample(df.select(*join_keys)) as sample:
        for key, dimension in zip(join_keys, fact.dimensions):
            versions = warehouse.read(dimension).selectExpr(
                key,
                *{dimension.key}.difference(df.columns),
                *(dimension.attributes if dimension is hotel.ROOMS else ()),
                f"valid_from AS {_VALID_FROM_COLUMNS[dimension]}",
            )
            df = lookup_join(df, versions, [key], "left", sample)
    return df


def _stage_by_change_time(spark: SparkSession, source_dir: str) -> Stage:
    stage = Stage(spark, create_scratch_folder(spark))
    for cutoff in (hotel.NEW_YEAR, hotel.MID_YEAR, None):
        feeds = FeedFolder(spark, source_dir, delivered_by=cutoff)
        stage.load(feeds, hotel.FEEDS, cutoff or hotel.RUN_TIME, until=cutoff)
    return stage
