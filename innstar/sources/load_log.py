"""The load log, which tracks load history, watermarks and committed files.

Each load attempt writes to its own folder and commits by logging a success entry last. Readers
open only committed folders, so a failed or killed attempt is invisible and can be retried without
cleanup. Each layer supports a single writer at a time; readers may run concurrently.

Each entry is a separate single-line JSON file. ``LoadLog.events`` reads them as a DataFrame.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from innstar.sources.files import Folder
from innstar.sources.scratch import short_lived_tables

logger = logging.getLogger(__name__)

EVENT_SCHEMA = """
    layer string, table_name string, run_number int, attempt string, status string,
    start_time timestamp_ntz, end_time timestamp_ntz, load_micros bigint,
    records_processed bigint, counts map<string,bigint>, error_message string,
    watermark timestamp_ntz, source_run int
"""


@dataclass
class Load:
    """Metadata for a single attempt to load a table in a given run."""

    layer: str
    table_name: str
    run_number: int = 0
    attempt: str = ""
    status: str = "started"
    start_time: datetime | None = None
    end_time: datetime | None = None
    load_micros: int | None = None
    records_processed: int | None = None
    counts: dict[str, int] = field(default_factory=dict)
    error_message: str | None = None

    # The fields below are carried over from the table's last successful load.
    # Source high-water mark: a timestamp for staging, a run number for downstream layers.
    watermark: datetime | None = None
    watermark_column: str | None = None
    source_run: int = 0
    # Staging runs with rows past the watermark, mapped to their latest timestamp.
    open_runs: dict[int, datetime] = field(default_factory=dict)
    # Last processed run of each restated dimension, used for fact corrections.
    dimension_runs: dict[str, int] = field(default_factory=dict)
    # Cumulative count of accepted rows across all runs.
    total_rows: int = 0
    # Last run that retried the quarantined rows.
    retry_run: int = 0
    # Highest surrogate key or row ID assigned.
    last_key: int = 0
    # For keyed tables: the run that wrote the last snapshot, and the runs that changed it since.
    snapshot_run: int = 0
    change_runs: list[int] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=datetime.isoformat)

    @classmethod
    def from_json(cls, text: str) -> Load:
        values = json.loads(text)
        for name in ("start_time", "end_time", "watermark"):
            values[name] = values[name] and datetime.fromisoformat(values[name])
        times = values.get("open_runs", {})
        values["open_runs"] = {
            int(run): datetime.fromisoformat(times[run]) for run in times
        }
        return cls(**values)


# Cache of successful attempts, keyed by each table's log path. Active within ``listed_once``.
_listings: ContextVar[dict[str, dict[int, str]]] = ContextVar("listings")


@contextmanager
def listed_once() -> Iterator[None]:
    """Cache each table's log listing within the block. Only the block's own runs update it."""
    token = _listings.set(_listings.get({}))
    try:
        yield
    finally:
        _listings.reset(token)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class LoadLog:
    """Load log for one layer. Tables are stored in ``<root>/<layer>``, logs in ``<root>/log``."""

    def __init__(self, spark: SparkSession, root: str, layer: str):
        self.spark = spark
        self.layer = layer
        self.data_path = f"{root}/{layer}"
        self._folder = Folder(spark, f"{root}/log/{layer}")

    @listed_once()
    def run(
        self, table_name: str, run_number: int, load_fn: Callable[[Load], int]
    ) -> Load:
        """Call ``load_fn``, logging its start and then its record count or error.

        Idempotent: a run that has already succeeded is skipped. Errors are re-raised after logging.
        """
        previous = self.last_success(table_name)
        if run_number <= previous.run_number:
            committed = self.last_success(table_name, run_number)
            if committed.run_number != run_number:
                raise ValueError(f"{table_name} is already beyond run {run_number}")
            return committed
        load = self._start(previous, run_number)
        initial_state = replace(load)
        try:
            with short_lived_tables():
                load.records_processed = load_fn(load)
            if max(self._list_successes(table_name), default=0) != previous.run_number:
                raise RuntimeError(f"another job loaded {table_name} in the meantime")
        except Exception as error:
            self._fail(initial_state, error)
            raise
        load.status, load.end_time = "success", utc_now()
        load.load_micros = (load.end_time - load.start_time) // timedelta(
            microseconds=1
        )
        self.record(load)
        return load

    @contextmanager
    def opening(self, table_name: str, run_number: int) -> Iterator[None]:
        """Log a failed attempt and re-raise if an error occurs while opening a load's input."""
        try:
            yield
        except Exception as error:
            self._fail(self._start(self.last_success(table_name), run_number), error)
            raise

    def record(self, load: Load) -> None:
        """Append a log entry. A success entry commits the attempt, making its files visible."""
        name = self._entry(load.table_name, load.status, load.run_number, load.attempt)
        self._folder.create_text(name, load.to_json())
        cache = _listings.get({})
        log_path = f"{self._folder.path}/{load.table_name}"
        if load.status == "success" and log_path in cache:
            cache[log_path] = cache[log_path] | {load.run_number: load.attempt}
        logger.info(
            "%s %s run %d: %s",
            self.layer,
            load.table_name,
            load.run_number,
            load.status,
        )

    def successes(
        self, table_name: str, until_run: int | None = None
    ) -> Mapping[int, str]:
        """Map run numbers to their successful attempt IDs, in ascending run order."""
        cache = _listings.get({})
        log_path = f"{self._folder.path}/{table_name}"
        if log_path not in cache:
            cache[log_path] = self._list_successes(table_name)
        attempts = cache[log_path]
        if until_run is None or until_run >= next(reversed(attempts), 0):
            return attempts
        return {run: attempt for run, attempt in attempts.items() if run <= until_run}

    def last_success(self, table_name: str, until_run: int | None = None) -> Load:
        """Return the latest successful load, or an empty entry with run number 0 if none exists."""
        successes = self.successes(table_name, until_run)
        if not successes:
            return Load(self.layer, table_name)
        name = self._entry(table_name, "success", *next(reversed(successes.items())))
        return Load.from_json(self._folder.read_text(name))

    def table_names(self) -> list[str]:
        """Return the names of the tables that have log entries."""
        return self._folder.names()

    def last_runs(self, table_names: Iterable[str]) -> list[int]:
        """Return each table's latest successful run number, or 0 if it has none."""
        return [next(reversed(self.successes(name)), 0) for name in table_names]

    def last_run(self, table_names: Iterable[str]) -> int:
        """Return the latest run number that all of the given tables have reached."""
        return min(self.last_runs(table_names))

    def events(self) -> DataFrame:
        """Read all log entries for the layer, including failed and unfinished attempts."""
        if not self.table_names():
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        reader = self.spark.read.schema(EVENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json(self._folder.path)

    def _list_successes(self, table_name: str) -> dict[int, str]:
        names = self._folder.names(f"{table_name}/success")
        entries = (name.removesuffix(".json").split("-") for name in names)
        return {int(run): attempt for run, attempt in entries}

    def _start(self, previous: Load, run_number: int) -> Load:
        load = replace(
            previous,
            run_number=run_number,
            attempt=uuid.uuid4().hex,
            status="started",
            start_time=utc_now(),
            end_time=None,
            load_micros=None,
            records_processed=None,
            counts={},
        )
        self.record(load)
        return load

    def _fail(self, load: Load, error: Exception) -> None:
        failed_load = replace(
            load, status="failed", end_time=utc_now(), records_processed=0
        )
        failed_load.error_message = f"{type(error).__name__}: {error}"
        self.record(failed_load)

    @staticmethod
    def _entry(table_name: str, status: str, run_number: int, attempt: str) -> str:
        return f"{table_name}/{status}/{run_number:010d}-{attempt}.json"
