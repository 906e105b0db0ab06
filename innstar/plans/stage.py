"""Staging layer: an append-only copy of validated source rows, written in numbered runs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from innstar.functions.clock import TimeRange, timestamp_ntz_literal
from innstar.functions.text import parse_strictly
from innstar.operators.frames import union_all
from innstar.operators.validation import IS_ORPHAN, with_reason
from innstar.plans import watermarks
from innstar.session import SMALL_BATCH_ROWS, run_concurrently
from innstar.sources.feeds import FeedFolder, Source
from innstar.sources.load_log import Load, LoadLog, listed_once
from innstar.sources.scratch import materialize, short_lived_tables
from innstar.sources.sizes import is_from_files, is_small, ensure_repeatable
from innstar.sources.tables import AppendTable
from innstar.specs import Fact, Feed, parents_of, text_feed_of


class BatchSource(Protocol):
    """A source of validated rows for warehouse loads, grouped into numbered runs."""

    def last_run(self, tables: Sequence[Feed]) -> int:
        """Return the latest run completed for all the given tables."""

    def read(self, table: Feed, after_run: int, until_run: int) -> DataFrame:
        """Read a table's rows from a range of runs."""


@dataclass(frozen=True)
class Extract:
    """One table's source extract for a run, with its watermark and retry settings."""

    rows: Callable[[], DataFrame]
    # The watermark column.
    column: str | None = None
    # Maps the latest non-future timestamp read to the time up to which the source is complete.
    final: Callable[[datetime | None], datetime | None] = watermarks.trailing
    # Whether the rows include all quarantined orphans for revalidation.
    retries_orphans: bool = False
    # Whether the rows are filtered from a large source, even if materialized as a small copy.
    from_large_source: bool = False
    # Additional SQL aggregates to log.
    counts: Mapping[str, str] = field(default_factory=dict)


class StageTable(AppendTable):
    """A staging table of feed columns plus ``run_time``. Rejected lines retain their raw text."""

    def __init__(self, log: LoadLog, feed: Feed):
        self.feed = feed
        self.text_feed = text_feed_of(feed)
        columns = feed.schema | {"run_time": "timestamp_ntz"}
        text_columns = {}
        if self.text_feed:
            columns |= feed.lineage | {"from_text": "boolean"}
            text_columns = {f"{name}_text": "string" for name in feed.columns}
        super().__init__(log, feed.name, columns, quarantined=columns | text_columns)

    @property
    def is_typed(self) -> str:
        """The SQL predicate for rows that did not come from the text feed."""
        return "from_text IS NULL" if self.text_feed else "true"

    @property
    def text_checks(self) -> dict[str, str]:
        """The validation checks that distinguish malformed text from null values."""
        checks = {}
        for name in self.feed.columns if self.text_feed else ():
            checks[f"{name}:null"] = f"{name} IS NOT NULL OR {name}_text IS NOT NULL"
            checks[f"{name}:malformed"] = f"{name} IS NOT NULL OR {name}_text IS NULL"
        return checks

    def held(self, runs: Iterable[int] | None = None) -> DataFrame:
        """Return the staged and quarantined rows of the given runs (all runs by default)."""
        attempts = self.log.successes(self.name)
        selected_attempts = (
            attempts if runs is None else {run: attempts[run] for run in runs}
        )
        return self.batches(selected_attempts).filter(self._is_current())

    def quarantine(self) -> DataFrame:
        return super().quarantine().filter(self._is_current())

    def has_small_batches(self) -> bool:
        """Return whether the last run was a small incremental load."""
        last = self.log.last_success(self.name)
        return last.run_number > 1 and last.records_processed < SMALL_BATCH_ROWS.of(
            self.log.spark
        )

    def stamped(self, df: DataFrame, run_time: datetime) -> DataFrame:
        """Add ``run_time``, also using it as the delivery time if the source has no such column."""
        missing_columns = (
            name for name in self.feed.delivery if name not in df.columns
        )
        return df.withColumns(
            dict.fromkeys(
                ["run_time", *missing_columns], timestamp_ntz_literal(run_time)
            )
        )

    def new_lines(self, source: Source, run_time: datetime) -> list[DataFrame]:
        """Parse and timestamp any text feed lines that no earlier run has ingested."""
        if not self.text_feed:
            return []
        feed, line_id = self.feed, self.text_feed.line_id
        seen_ids = (
            self.batches().filter("from_text").select(col(line_id).alias("_taken"))
        )
        lines = source.read(self.text_feed).join(
            seen_ids, expr(f"{line_id} <=> _taken"), "anti"
        )
        parsed_df = lines.select(
            line_id,
            lit(True).alias("from_text"),
            *(col(name).alias(f"{name}_text") for name in feed.columns),
            *(
                parse_strictly(name, data_type, name in feed.non_negative).alias(name)
                for name, data_type in feed.columns.items()
            ),
        )
        return [self.stamped(parsed_df, run_time)]

    def _is_current(self) -> str:
        """Return a SQL predicate that excludes orphans revalidated by a later run."""
        retry_run = self.log.last_success(self.name).retry_run
        return f"reason IS NULL OR run_number >= {retry_run} OR NOT {IS_ORPHAN}"


class Stage:
    """The staging tables under ``root``, with their quarantine and load log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = LoadLog(spark, root, "stage")

    def load(
        self,
        source: Source,
        tables: Sequence[Feed],
        run_time: datetime,
        until: datetime | None = None,
        by_delivery: bool = False,
    ) -> list[Load]:
        """Stage new rows after each table's watermark, up to and including ``until``, as one run.

        Rows are filtered by change time, which misses late-arriving rows that are already behind
        the watermark; ``backfill`` recovers those. ``by_delivery`` filters by delivery time
        instead and picks them up immediately.

        The watermark never exceeds ``run_time``. A change-time watermark advances to ``until``, if
        given. Otherwise it trails the latest row; see ``watermarks``.
        """

        def create_extract(table: Feed) -> Extract:
            watermark_column = (by_delivery and table.delivered_at) or table.changed_at
            last = self.log.last_success(table.name)
            target = self.table(table)
            if last.watermark_column not in (None, watermark_column):
                raise ValueError(
                    f"{table.name} has been staged by {last.watermark_column} so far"
                )
            time_range = TimeRange(watermark_column, last.watermark, until)
            df = source.read(table, time_range)
            text_dfs = target.new_lines(source, run_time)

            def get_new_rows() -> DataFrame:
                unstaged_df = df
                if last.open_runs:
                    staged_df = target.held(last.open_runs).filter(target.is_typed)
                    unstaged_df = watermarks.without_staged(
                        df, staged_df, time_range, last
                    )
                return union_all([target.stamped(unstaged_df, run_time), *text_dfs])

            extract = Extract(
                get_new_rows, watermark_column, from_large_source=not is_small(df)
            )
            if until and watermark_column == table.changed_at:
                return replace(extract, final=lambda _: min(until, run_time))
            return extract

        return self.run(source, tables, run_time, create_extract)

    @listed_once()
    @short_lived_tables()
    def run(
        self,
        source: Source,
        tables: Sequence[Feed],
        run_time: datetime,
        create_extract: Callable[[Feed], Extract],
    ) -> list[Load]:
        """Validate and append an extract of each table as one new run.

        Dimensions load first and a failure stops the run, so no fact is staged ahead of its
        dimensions. The next run resumes each table from its last successful load.
        """
        run_number = max(self.log.last_runs(self.log.table_names()), default=0) + 1
        facts = [table for table in tables if isinstance(table, Fact)]
        dimensions = [table for table in tables if table not in facts]
        # Creating an extract snapshots the table's file listing. Facts are listed first, so that
        # any dimension rows delivered before them are also included in this run.
        extracts, parent_keys = {}, {}
        for table in (*facts, *dimensions):
            with self.log.opening(table.name, run_number):
                extracts[table] = create_extract(table)

        def load_table(table: Feed) -> Load:
            return self._append(
                table, extracts[table], parent_keys, run_number, run_time
            )

        loads = run_concurrently(self.spark, load_table, dimensions)
        if facts:
            with self.log.opening(facts[0].name, run_number):
                parent_keys |= self._parent_keys(source, facts)
        return loads + run_concurrently(self.spark, load_table, facts)

    @short_lived_tables()
    def append(
        self,
        table: Feed,
        df: DataFrame,
        parent_source: Source,
        run_number: int,
        run_time: datetime,
    ) -> Load:
        """Validate and append one streaming micro-batch without advancing the watermark."""
        extract = Extract(lambda: self.table(table).stamped(df, run_time))
        with self.log.opening(table.name, run_number):
            parent_keys = self._parent_keys(parent_source, [table])
        return self._append(table, extract, parent_keys, run_number, run_time)

    def table(self, table: Feed) -> StageTable:
        return StageTable(self.log, table)

    def read(
        self, table: Feed, after_run: int = 0, until_run: int | None = None
    ) -> DataFrame:
        """Read the staged rows from a range of runs."""
        return self.table(table).read(after_run, until_run)

    def last_run(self, tables: Sequence[Feed]) -> int:
        """Return the latest run completed for all the given tables."""
        return self.log.last_run(table.name for table in tables)

    def _parent_keys(
        self, source: Source, tables: Sequence[Feed]
    ) -> dict[Feed, DataFrame]:
        """Return parent keys. Database parents and large shared parents are read only once."""
        ref_counts = Counter(parent for table in tables for parent in parents_of(table))

        def read_keys(parent: Feed) -> DataFrame:
            keys_df = source.read(parent).select(parent.key)
            is_cheap = is_small(keys_df) or (
                ref_counts[parent] == 1 and is_from_files(keys_df)
            )
            return keys_df if is_cheap else materialize(keys_df.distinct())

        return dict(
            zip(ref_counts, run_concurrently(self.spark, read_keys, ref_counts))
        )

    def _append(
        self,
        table: Feed,
        extract: Extract,
        parent_keys: Mapping[Feed, DataFrame],
        run_number: int,
        run_time: datetime,
    ) -> Load:
        """Append an extract, quarantining orphans and invalid rows. Log the non-orphan count."""
        target = self.table(table)
        key_lookups = {p.key: parent_keys[p] for p in parents_of(table)}
        # Treat a null timestamp as the earliest possible time.
        ts_sql = (
            f"nvl({extract.column or table.changed_at}, TIMESTAMP_NTZ '{datetime.min}')"
        )
        ts_sql = f"if({target.is_typed}, {ts_sql}, NULL)"
        count_exprs = {"orphans": f"count_if({IS_ORPHAN})", **extract.counts}

        def write_batch(load: Load) -> int:
            # The foreign key check scans its input several times; query a database only once.
            df = ensure_repeatable(extract.rows()) if key_lookups else extract.rows()
            checked_df = with_reason(df, table, key_lookups, target.text_checks)
            # Rebalance to avoid small files: each task of a large scan would write its own.
            is_large_scan = extract.from_large_source or not is_small(df)
            needs_rebalance = target.has_small_batches() and is_large_scan
            metrics = target.write(
                load,
                checked_df.hint("rebalance") if needs_rebalance else checked_df,
                newest=f"max({ts_sql})",
                newest_past=f"max(if({ts_sql} <= TIMESTAMP_NTZ '{run_time}', {ts_sql}, NULL))",
                **count_exprs,
            )
            if extract.column:
                complete_until = extract.final(metrics["newest_past"])
                watermarks.advance(
                    load, extract.column, complete_until, metrics["newest"]
                )
            if extract.retries_orphans:
                load.retry_run = load.run_number
            load.counts |= {name: metrics[name] for name in count_exprs}
            return metrics["accepted"] + metrics["quarantined"] - metrics["orphans"]

        return self.log.run(table.name, run_number, write_batch)


@dataclass(frozen=True)
class VirtualStage:
    """A stage view over feeds that retain every delivered row, with no data copied.

    Run n contains the valid rows delivered by the n-th cutoff that are not in an earlier run. The
    last cutoff may be None to include all remaining rows.
    """

    feeds: FeedFolder
    cutoffs: Sequence[datetime | None] = (None,)

    def last_run(self, tables: Sequence[Feed]) -> int:
        return len(self.cutoffs)

    def read(self, table: Feed, after_run: int, until_run: int) -> DataFrame:
        if after_run >= until_run:
            return self.feeds.read(table).filter("false")
        column = table.delivered_at or table.changed_at
        bounds = (None, *self.cutoffs)
        return self.feeds.valid(
            table, TimeRange(column, bounds[after_run], bounds[until_run])
        )
