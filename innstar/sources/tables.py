"""Parquet tables that are written in one batch per run and read through the load log.

Files are immutable and never deleted, so readers keep a consistent view during concurrent
loads, and a table can be read as of any earlier run.
"""

from __future__ import annotations

import queue
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from innstar.operators.frames import labels, union_all
from innstar.operators.key_filter import prefilter_by_keys
from innstar.operators.ranking import max_row_per_key
from innstar.operators.skew import Probe
from innstar.session import MAX_CHANGE_BATCHES, run_concurrently
from innstar.sources.files import compressed_writer
from innstar.sources.load_log import Load, LoadLog
from innstar.specs import to_ddl

# Maps each table name to a DataFrame or to a function that builds one.
MemberFrames = Mapping[str, DataFrame | Callable[[], DataFrame]]

COUNTS_TIMEOUT_SECONDS = 600


def _batch_path(table_path: str, run_number: int, attempt: str) -> str:
    return f"{table_path}/run_number={run_number}/attempt={attempt}"


def _await_observed_counts(observation: Observation) -> dict:
    """Wait for the observed metrics of a completed write and return them.

    They arrive in a listener event that an overloaded application may drop, hence the timeout.
    """
    result_queue: queue.SimpleQueue[dict] = queue.SimpleQueue()
    threading.Thread(
        target=lambda: result_queue.put(dict(observation.get)), daemon=True
    ).start()
    try:
        return result_queue.get(timeout=COUNTS_TIMEOUT_SECONDS)
    except queue.Empty:
        raise TimeoutError(
            "Spark did not report the counts of a finished write"
        ) from None


class BatchTable:
    """A table with one batch per run, each partitioned into accepted and quarantined rows."""

    def __init__(
        self,
        log: LoadLog,
        name: str,
        columns: Mapping[str, str],
        quarantined: Mapping[str, str] | None = None,
    ):
        self.log = log
        self.name = name
        self.path = f"{log.data_path}/{name}"
        self.columns = dict(columns)
        self._quarantined = {**(quarantined or {}), "reason": "string"}

    def store(self, run_number: int, rows: Callable[[], DataFrame]) -> Load:
        """Compute and write a run's rows and log the row count. Skip runs that have succeeded."""

        def write_batch(load: Load) -> int:
            return self.write(load, rows())["accepted"]

        return self.log.run(self.name, run_number, write_batch)

    def write(self, load: Load, rows: DataFrame, **counts: str) -> dict:
        """Write the attempt's batch in one pass; rows that have a ``reason`` are quarantined.

        Returns the SQL aggregates in ``counts`` along with the ``accepted`` and
        ``quarantined`` row counts, all observed during the write.
        """
        if "reason" not in rows.columns:
            rows = rows.selectExpr("*", "string(NULL) AS reason")
        counts |= {
            "accepted": "count_if(reason IS NULL)",
            "quarantined": "count(reason)",
        }
        observation = Observation()
        rows = rows.observe(
            observation, *(expr(f"{sql} AS {n}") for n, sql in counts.items())
        )
        quarantine_columns = [
            name for name in self._quarantined if name not in self.columns
        ]
        batch_df = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            ),
            *(
                f"if(reason IS NULL, NULL, `{name}`) AS `{name}`"
                for name in quarantine_columns
            ),
            "reason IS NOT NULL AS quarantined",
        )
        path = _batch_path(self.path, load.run_number, load.attempt)
        compressed_writer(batch_df).partitionBy("quarantined").parquet(path)
        metrics = _await_observed_counts(observation)
        load.counts = {name: metrics[name] for name in ("accepted", "quarantined")}
        load.total_rows += metrics["accepted"]
        return metrics

    def batches(self, attempts: Mapping[int, str] | None = None) -> DataFrame:
        """Read both accepted and quarantined rows, by default from all successful runs."""
        if attempts is None:
            attempts = self.log.successes(self.name)
        partitions = {
            "run_number": "int",
            "attempt": "string",
            "quarantined": "boolean",
        }
        reader = self.log.spark.read.schema(
            to_ddl(self._quarantined | self.columns | partitions)
        )
        if attempts:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(_batch_path(self.path, *batch) for batch in attempts.items())
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their ``reason`` and ``run_number``."""
        return (
            self.batches()
            .filter("quarantined")
            .select(*self._quarantined, "run_number")
        )

    def attempts(
        self, after_run: int = 0, until_run: int | None = None
    ) -> dict[int, str]:
        """Return the successful attempts in a range of runs, keyed by run number."""
        attempts = self.log.successes(self.name, until_run)
        return {run: attempts[run] for run in attempts if run > after_run}

    def _accepted(self, attempts: Mapping[int, str]) -> DataFrame:
        accepted_df = self.batches(attempts).filter("NOT quarantined")
        return accepted_df.select(*self.columns, "run_number")


class AppendTable(BatchTable):
    """An append-only table."""

    def read(self, after_run: int = 0, until_run: int | None = None) -> DataFrame:
        """Read the accepted rows from a range of runs, each with its ``run_number``."""
        return self._accepted(self.attempts(after_run, until_run))


class UpsertTable(BatchTable):
    """A merge-on-read table in which a written row replaces the stored row with the same key.

    Each run writes only the changed rows, which readers merge with the existing ones. A run
    periodically also snapshots the existing state to limit the number of batches to merge.
    """

    def __init__(
        self,
        log: LoadLog,
        name: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        quarantined: Mapping[str, str] | None = None,
    ):
        super().__init__(log, name, columns, quarantined)
        self.key = list(key)

    def write(self, load: Load, rows: DataFrame, **counts: str) -> dict:
        """Upsert changed rows. The input must have at most one row per key."""
        metrics = super().write(load, rows, **counts)
        if metrics["accepted"]:
            if len(load.change_runs) >= MAX_CHANGE_BATCHES.of(self.log.spark):
                compressed_writer(self.read()).parquet(
                    self._snapshot_path(load.run_number, load.attempt)
                )
                load.snapshot_run, load.change_runs = load.run_number, []
            load.change_runs = [*load.change_runs, load.run_number]
        return metrics

    def read(self, until_run: int | None = None) -> DataFrame:
        """Return the latest row for each key, with the ``run_number`` that last changed it."""
        return self._overlaid(
            *self._layers(self.log.last_success(self.name, until_run))
        )

    def read_for(
        self, batch_df: DataFrame, join_key: str, probe: Probe | None = None
    ) -> DataFrame | None:
        """Return a superset of the rows that match the batch on ``join_key``.

        The join key must be immutable. If the table is much larger than the batch, it is scanned
        once and only the matching rows are shuffled. Returns None if the table is empty.
        """
        last_load = self.log.last_success(self.name)
        if not last_load.change_runs:
            return None
        base_df, deltas = self._layers(last_load)
        versions_df = base_df.union(self._accepted(deltas)) if deltas else base_df
        matched_df = prefilter_by_keys(
            versions_df, batch_df, [join_key], last_load.total_rows, probe
        )
        if matched_df is versions_df:
            return self._overlaid(base_df, deltas)
        return (
            max_row_per_key(matched_df, self.key, ["run_number"])
            if deltas
            else matched_df
        )

    def added_up(
        self, increments_df: DataFrame, agg_funcs: Mapping[str, str]
    ) -> DataFrame:
        """Return the updated running totals for the keys in ``increments_df``.

        ``agg_funcs`` maps each column to the SQL aggregate that combines it with its stored value.
        """
        stored_df = self.read().selectExpr(*self.key, *agg_funcs, "false AS _touched")
        return (
            increments_df.selectExpr(*self.key, *agg_funcs, "true AS _touched")
            .union(stored_df)
            .groupBy(*self.key)
            .agg(
                expr("any(_touched) AS _touched"),
                *(
                    expr(f"{func}({name}) AS {name}")
                    for name, func in agg_funcs.items()
                ),
            )
            .filter("_touched")
        )

    def _overlaid(self, base_df: DataFrame, deltas: Mapping[int, str]) -> DataFrame:
        if not deltas:
            return base_df
        changes_df = self._accepted(deltas)
        unchanged_df = base_df.join(changes_df.select(*self.key), self.key, "left_anti")
        if len(deltas) > 1:
            changes_df = max_row_per_key(changes_df, self.key, ["run_number"])
        return changes_df.unionByName(unchanged_df)

    def _layers(self, last_load: Load) -> tuple[DataFrame, dict[int, str]]:
        """Return the base (latest snapshot, else first batch) and the attempts to merge into it."""
        attempts = self.log.successes(self.name, last_load.run_number)
        deltas = [(run, attempts[run]) for run in last_load.change_runs]
        if not last_load.snapshot_run:
            return self._accepted(dict(deltas[:1])), dict(deltas[1:])
        path = self._snapshot_path(
            last_load.snapshot_run, attempts[last_load.snapshot_run]
        )
        schema = to_ddl(self.columns | {"run_number": "int"})
        return self.log.spark.read.schema(schema).parquet(path), dict(deltas)

    def _snapshot_path(self, run_number: int, attempt: str) -> str:
        return f"{self.path}/snapshots/{run_number}-{attempt}"


class TableSet:
    """A group of tables that are written together and published atomically."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, layer: str = "published"
    ):
        self.log = LoadLog(spark, root, layer)
        self.name = name
        self.path = f"{self.log.data_path}/{name}"

    def publish(self, tables: MemberFrames, run_number: int | None = None) -> Load:
        """Write a release of the tables. Passing ``run_number`` makes the call idempotent."""
        return self.release(lambda load: self.write(load, tables), run_number)

    def release(
        self, job: Callable[[Load], int], run_number: int | None = None
    ) -> Load:
        """Run and log a job that ends by calling ``write``."""
        return self.log.run(
            self.name, run_number or self.log.last_run([self.name]) + 1, job
        )

    def write(self, load: Load, tables: MemberFrames) -> int:
        """Write the attempt's tables concurrently and return the total row count."""

        def write_table(name: str) -> int:
            df = tables[name] if isinstance(tables[name], DataFrame) else tables[name]()
            observation = Observation()
            observed_df = df.observe(observation, expr("count(*) AS written"))
            compressed_writer(observed_df).parquet(self.location(name, load))
            return _await_observed_counts(observation)["written"]

        load.counts = dict(
            zip(tables, run_concurrently(self.log.spark, write_table, tables))
        )
        return sum(load.counts.values())

    def location(self, member: str, load: Load | None = None) -> str:
        """Return a member table's path for the given attempt, or else in the latest release."""
        if load is None:
            return f"{self._releases()[-1]}/member={member}"
        return (
            f"{_batch_path(self.path, load.run_number, load.attempt)}/member={member}"
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.log.spark.read.parquet(self.location(table))

    def read_together(self, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables from the same release, even if another is published concurrently."""
        spark = self.log.spark
        release = self._releases()[-1]
        paths = [f"{release}/member={table}" for table in tables]
        return dict(
            zip(
                tables,
                run_concurrently(spark, lambda path: spark.read.parquet(path), paths),
            )
        )

    def read_appended(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table across all releases. If ``schema`` is given, no release has to exist yet."""
        reader = self.log.spark.read.schema(schema) if schema else self.log.spark.read
        releases = self._releases() if self.is_published() or not schema else []
        return reader.parquet(*(f"{release}/member={table}" for release in releases))

    def is_published(self) -> bool:
        return bool(self.log.successes(self.name))

    def row_counts(self) -> DataFrame:
        """Return each ``member`` of the latest release with the ``row_count`` of its files."""
        spark = self.log.spark
        release = self._releases()[-1]
        rows_df = (
            spark.read.schema("member string")
            .parquet(release)
            .selectExpr("member", "1 AS n")
        )
        names_df = labels(spark, "member", self.log.last_success(self.name).counts)
        return (
            union_all([rows_df, names_df])
            .groupBy("member")
            .agg(expr("count(n) AS row_count"))
        )

    def _releases(self) -> list[str]:
        attempts = self.log.successes(self.name)
        if not attempts:
            raise LookupError(f"nothing has been published in {self.path}")
        return [_batch_path(self.path, *release) for release in attempts.items()]


def replace_table(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``rows`` as a full replacement of the table and read the result back."""
    table_set = TableSet(rows.sparkSession, root, name)
    table_set.publish({name: rows})
    return table_set.read(name)
