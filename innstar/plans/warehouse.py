"""Warehouse layer: dimension and fact tables, merged incrementally from the stage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from innstar.functions.calendar import Calendar
from innstar.operators import scd2
from innstar.operators.facts import fact_columns, add_fact_keys
from innstar.operators.point_in_time import VersionIndex
from innstar.operators.scd1 import compute_upserts
from innstar.operators.skew import shared_sample
from innstar.plans.corrections import CorrectedFacts
from innstar.plans.stage import BatchSource
from innstar.session import run_concurrently
from innstar.sources.load_log import Load, LoadLog, listed_once
from innstar.sources.tables import AppendTable, UpsertTable, TableSet
from innstar.specs import Fact, Feed, HistoryDimension, Scd1Dimension, parents_of

LAYER = "dwh"
CALENDAR_TABLE = "date_dim"
# Facts load last so that they can join to dimension versions added in the same run.
LOAD_ORDER = (Scd1Dimension, HistoryDimension, Fact)


class Warehouse:
    """The warehouse tables stored under ``root``, with their quarantine and load log."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Sequence[Feed],
        log: LoadLog | None = None,
    ):
        self.spark = spark
        self.tables = {table.name: table for table in tables}
        if (
            missing := {p.name for t in tables for p in parents_of(t)}
            - self.tables.keys()
        ):
            raise ValueError(f"the facts need the dimensions {sorted(missing)}")
        for fact in filter(self.is_restated, tables):
            if not all(
                self.tables[dimension.name].restate for dimension in fact.dimensions
            ):
                raise ValueError(
                    f"either all dimensions of {fact.name} are restated, or none"
                )
            # Corrections require a row ID for each fact and already retry unmatched facts.
            row_id = fact.row_id or "fact_id"
            self.tables[fact.name] = replace(fact, row_id=row_id, retry_unmatched=False)
        self.log = log or LoadLog(spark, root, LAYER)
        self._calendar = TableSet(spark, root, CALENDAR_TABLE, LAYER)

    @listed_once()
    def load(self, stage: BatchSource, until_run: int | None = None) -> list[Load]:
        """Load the stage runs that no successful load has consumed, as one warehouse run.

        All tables stop at the same stage run, which is fixed at the start: the latest complete
        one, or ``until_run``. Concurrent stage commits are deferred to the next load, so no batch
        is skipped and no fact is loaded ahead of its dimensions.

        If some tables are missing the last run, because it failed or they are new, this call
        completes that run for them, up to the same stage run.
        """
        last_loads = [self.log.last_success(name) for name in self.tables]
        latest = max(last_loads, key=lambda load: load.run_number)
        if any(load.run_number < latest.run_number for load in last_loads):
            run_number, end_run = latest.run_number, latest.source_run
        else:
            run_number, end_run = latest.run_number + 1, stage.last_run(
                list(self.tables.values())
            )
            end_run = end_run if until_run is None else min(until_run, end_run)
        last_source_runs = {load.table_name: load.source_run for load in last_loads}

        def load_table(table: Feed) -> Load:
            with self.log.opening(table.name, run_number):
                df = stage.read(table, last_source_runs[table.name], end_run)
            return self.merge(table, df, run_number, end_run)

        loads = []
        for table_type in LOAD_ORDER:
            tables = [
                table for table in self.tables.values() if isinstance(table, table_type)
            ]
            loads += run_concurrently(self.spark, load_table, tables)
        return loads

    @listed_once()
    def catch_up(self, stage: BatchSource) -> list[Load]:
        """Complete any interrupted run, then execute a new run."""
        is_interrupted = len(set(self.log.last_runs(self.tables))) > 1
        return (self.load(stage) if is_interrupted else []) + self.load(stage)

    @listed_once()
    def merge(
        self, table: Feed, df: DataFrame, run_number: int, source_run: int = 0
    ) -> Load:
        """Merge one batch of valid rows into a table. Idempotent for a given run."""
        table = self.tables[table.name]
        if self.is_restated(table):
            self.rekey(table)

        def merge_batch(load: Load) -> int:
            load.source_run = max(load.source_run, source_run)
            if isinstance(table, Fact):
                return self._append_facts(
                    table, df.select(*table.schema, *table.lineage), load
                )
            batch = df.select(*table.schema)
            if isinstance(table, HistoryDimension):
                return self._merge_history(table, batch, load)
            return self._overwrite(table, batch, load)

        return self.log.run(table.name, run_number, merge_batch)

    @listed_once()
    def rekey(self, fact: Fact) -> Load:
        """Update the surrogate keys of stored facts to match their restated dimensions.

        Facts that no longer match a version are quarantined, and newly matched facts are released.
        This runs before each fact merge and is a no-op without a new dimension run.
        """
        fact, target = self.tables[fact.name], self.table(fact)
        if not self.is_restated(fact):
            raise ValueError(f"the dimensions of {fact.name} are not restated")
        dimension_names = [dimension.name for dimension in fact.dimensions]
        latest_runs = dict(zip(dimension_names, self.log.last_runs(dimension_names)))

        def apply_corrections(load: Load) -> int:
            previous_runs, load.dimension_runs = load.dimension_runs, latest_runs
            if not self.log.last_run([fact.name]):
                return 0
            restatements = {}
            for dimension in fact.dimensions:
                dim_table = self.table(dimension)
                name = dimension.name
                attempts = dim_table.attempts(
                    previous_runs.get(name, 0), latest_runs[name]
                )
                restatements[dimension.key] = dim_table.batches(attempts)
            return target.correct(load, restatements, lambda df: self._keyed(fact, df))

        return self.log.run(
            target.corrections.name, sum(latest_runs.values()), apply_corrections
        )

    def is_restated(self, table: Feed) -> bool:
        """Return whether this is a fact table whose dimensions can be restated by late changes."""
        return any(self.tables[parent.name].restate for parent in parents_of(table))

    def read(self, table: Feed, until_run: int | None = None) -> DataFrame:
        """Read a table, optionally as of ``until_run``. SCD2 tables have one row per version."""
        return self._shown(table, self.table(table).read(until_run=until_run))

    def unmatched(self, fact: Fact) -> DataFrame:
        """Return the quarantined facts that no later run has loaded."""
        retry_run = self.log.last_success(fact.name).retry_run
        return self.table(fact).quarantine().filter(f"run_number >= {retry_run}")

    def last_run(self) -> int:
        """Return the latest run completed for all tables."""
        return self.log.last_run(self.tables)

    def create_calendar(self, dates: Calendar) -> None:
        """Create the calendar dimension if it does not exist."""
        if not self._calendar.is_published():
            self.extend_calendar(dates)

    def extend_calendar(self, dates: Calendar) -> None:
        """Extend the calendar to cover ``dates`` without gaps, leaving existing rows unchanged."""
        existing = self.calendar_days()
        if existing:
            dates = Calendar(
                min(dates.first, existing.first), max(dates.last, existing.last)
            )
        if dates != existing:
            df = dates.table(self.spark)
            missing_df = df.filter(~existing.covers("full_date")) if existing else df
            self._calendar.publish({CALENDAR_TABLE: missing_df})

    def calendar(self) -> DataFrame:
        """Read the calendar dimension referenced by the facts' date keys."""
        return self._calendar.read_appended(CALENDAR_TABLE)

    def calendar_days(self) -> Calendar | None:
        """Return the stored calendar's contiguous date range, or None if there is no calendar."""
        dates_df = self._calendar.read_appended(CALENDAR_TABLE, "full_date date")
        min_date, max_date = dates_df.selectExpr(
            "min(full_date)", "max(full_date)"
        ).first()
        return min_date and Calendar(min_date, max_date)

    def table(self, table: Feed) -> AppendTable | UpsertTable:
        """Return the storage table for a spec. Dimension rows record their last ``action``."""
        table = self.tables[table.name]
        if self.is_restated(table):
            return CorrectedFacts(self.log, table)
        if isinstance(table, Fact):
            quarantine_columns = table.schema | table.lineage
            return AppendTable(
                self.log, table.name, fact_columns(table), quarantine_columns
            )
        data_cols = table.types(table.key, *table.attributes)
        audit_cols = {"action": "string"}
        if isinstance(table, Scd1Dimension):
            return UpsertTable(
                self.log, table.name, data_cols | audit_cols, [table.key]
            )
        if table.restate:
            data_cols = table.schema
            audit_cols = audit_cols | {"differs_from": "timestamp_ntz"}
        sk = table.surrogate_key
        columns = {sk: "bigint"} | data_cols | scd2.VALIDITY_COLUMNS
        return UpsertTable(
            self.log, table.name, columns | audit_cols, [sk], table.schema
        )

    def _shown(self, table: Feed, df: DataFrame) -> DataFrame:
        """Filter out change records in a restated history that do not start a version."""
        table = self.tables[table.name]
        is_restated = isinstance(table, HistoryDimension) and table.restate
        return (
            df.filter(scd2.STARTS_VERSION).drop("differs_from") if is_restated else df
        )

    def _overwrite(self, dimension: Scd1Dimension, batch: DataFrame, load: Load) -> int:
        """Upsert an SCD1 batch and return the number of keys inserted or updated."""
        target = self.table(dimension)
        changes = compute_upserts(
            target.read_for(batch, dimension.key), batch, dimension
        )
        return target.write(load, changes)["accepted"]

    def _merge_history(
        self, dimension: HistoryDimension, batch: DataFrame, load: Load
    ) -> int:
        """Merge an SCD2 batch; count versions opened plus closed, or rows written if restated."""
        target = self.table(dimension)
        with shared_sample(batch.select(dimension.key, dimension.changed_at)) as sample:
            existing_df = target.read_for(batch, dimension.key, sample)
            if dimension.restate:
                changes = scd2.restate_changes(
                    existing_df, batch, dimension, load.last_key
                )
                count_sql = "count(*)"
            else:
                changes = scd2.merge_changes(
                    existing_df, batch, dimension, load.last_key, sample
                )
                count_sql = "count_if(action = 'added') + count_if(reason IS NULL AND NOT is_active)"
        metrics = target.write(
            load, changes, processed=count_sql, top=f"max({dimension.surrogate_key})"
        )
        load.last_key = max(load.last_key, metrics["top"] or 0)
        return metrics["processed"]

    def _append_facts(self, fact: Fact, batch: DataFrame, load: Load) -> int:
        """Append facts and return the number that matched their dimension versions."""
        if fact.retry_unmatched:
            batch = batch.union(self.unmatched(fact).select(*batch.columns))
            load.retry_run = load.run_number
        keyed_df = self._keyed(fact, batch, load.last_key)
        metrics = self.table(fact).write(load, keyed_df, top=f"max({fact.row_id or 0})")
        load.last_key = max(load.last_key, metrics["top"] or 0)
        return metrics["accepted"]

    def _keyed(self, fact: Fact, events: DataFrame, last_key: int = 0) -> DataFrame:
        """Add fact keys, sampling once to estimate row count and hot keys for all dimensions."""

        def build_version_index(
            dimension: HistoryDimension,
        ) -> tuple[str, VersionIndex]:
            stored_df = self.table(dimension).read_for(events, dimension.key, sample)
            df = (
                self.read(dimension)
                if stored_df is None
                else self._shown(dimension, stored_df)
            )
            return dimension.name, VersionIndex(df, dimension.key)

        join_keys = [dimension.key for dimension in fact.dimensions]
        with shared_sample(events.select(*join_keys, fact.changed_at)) as sample:
            indexes = dict(
                run_concurrently(self.spark, build_version_index, fact.dimensions)
            )
            return add_fact_keys(events, fact, indexes, last_key, sample)
