"""Streaming stage and warehouse loads. Files may arrive in any order."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from innstar import hotel
from innstar.functions.calendar import date_key
from innstar.operators.scd1 import get_newer_rows
from innstar.operators.scd2 import format_versions
from innstar.plans.stage import Stage
from innstar.plans.star import StoredStarSchema
from innstar.plans.warehouse import LAYER, Warehouse
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import LoadLog, utc_now
from innstar.sources.scratch import create_scratch_folder
from innstar.sources.tables import UpsertTable
from innstar.specs import Dimension, Fact, Feed, HistoryDimension
from innstar.streaming.job import StreamJob


def stream_to_stage(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Validate and stage maintenance expenses as they arrive; return the stage table."""
    root = root or create_scratch_folder(spark)
    job = StageStream(FeedFolder(spark, source_dir), root, hotel.EXPENSES)
    return job.drain().drop("run_time")


def stream_booking_status(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert each booking's last delivered state from the stream of booking changes."""
    root = root or create_scratch_folder(spark)
    feeds = FeedFolder(spark, source_dir)
    return LatestStateStream(feeds, root, hotel.BOOKING_STATES).drain()


def stream_guest_history(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the SCD2 guest history from the change stream, restating it for late changes."""
    root = root or create_scratch_folder(spark)
    job = HistoryStream(FeedFolder(spark, source_dir), root, hotel.GUESTS)
    return format_versions(job.drain(), hotel.GUESTS)


def stream_to_warehouse(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Merge guest changes, room changes and bookings into a warehouse.

    Returns the stored bookings joined to their dimensions on the surrogate keys.
    """
    root = root or create_scratch_folder(spark)
    job = FactStream(FeedFolder(spark, source_dir), root, hotel.BOOKINGS)
    job.drain()
    attributes = ["guest_id", "country_of_residence", "category_name", "current_price"]
    date_keys = (
        date_key(column).alias(f"{column}_id") for column in hotel.BOOKINGS.dates
    )
    bookings_df = job.star().facts(hotel.BOOKINGS, *attributes)
    return bookings_df.select("booking_id", "visit_purpose", *date_keys, *attributes)


class StageStream(StreamJob):
    """Validates and stages a table's rows. Parent dimensions are re-read for each micro-batch."""

    def __init__(self, feeds: FeedFolder, root: str, feed: Feed):
        self.feed = feed
        self.stage = Stage(feeds.spark, root)
        super().__init__(feeds, self.stage.table(feed))

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.feeds.stream(self.feed, files_per_batch)

    def apply(self, batch_df: DataFrame, run_number: int) -> None:
        self.stage.append(self.feed, batch_df, self.feeds, run_number, utc_now())


class LatestStateStream(StreamJob):
    """Upserts the last delivered row for each key. Keys never expire."""

    def __init__(self, feeds: FeedFolder, root: str, dimension: Dimension):
        self.dimension = dimension
        log = LoadLog(feeds.spark, root, LAYER)
        name = f"{dimension.name}_latest"
        super().__init__(
            feeds, UpsertTable(log, name, dimension.schema, [dimension.key])
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.feeds.stream(self.dimension, files_per_batch).filter(
            self.dimension.is_valid
        )

    def apply(self, batch_df: DataFrame, run_number: int) -> None:
        def get_changes() -> DataFrame:
            return get_newer_rows(
                self.table.read_for(batch_df, self.dimension.key),
                batch_df,
                self.dimension,
            )

        self.table.store(run_number, get_changes)


class HistoryStream(StreamJob):
    """Maintains a dimension's SCD2 history, restating it when a change arrives late."""

    def __init__(self, feeds: FeedFolder, root: str, dimension: HistoryDimension):
        self.dimension = replace(dimension, restate=True)
        self.warehouse = Warehouse(feeds.spark, root, [self.dimension])
        super().__init__(feeds, self.warehouse.table(self.dimension))

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.feeds.stream(self.dimension, files_per_batch).filter(
            self.dimension.is_valid
        )

    def apply(self, batch_df: DataFrame, run_number: int) -> None:
        self.warehouse.merge(self.dimension, batch_df, run_number)

    def read(self) -> DataFrame:
        return self.warehouse.read(self.dimension)


class FactStream(StreamJob):
    """Appends facts to the warehouse and maintains the SCD2 histories of their dimensions.

    The dimension streams are drained within each fact micro-batch. The batch's files are fixed
    by then, so every dimension row delivered before any of those files is merged first. Facts
    affected by a late-arriving change are then rekeyed to the correct dimension versions.
    """

    def __init__(self, feeds: FeedFolder, root: str, fact: Fact):
        self.fact = fact
        self.histories = [
            HistoryStream(feeds, root, dimension) for dimension in fact.dimensions
        ]
        tables = [*(history.dimension for history in self.histories), fact]
        self.warehouse = Warehouse(feeds.spark, root, tables)
        super().__init__(feeds, self.warehouse.table(fact))

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.feeds.stream(self.fact, files_per_batch).filter(self.fact.is_valid)

    def apply(self, batch_df: DataFrame, run_number: int) -> None:
        self._drain_histories()
        self.warehouse.merge(self.fact, batch_df, run_number)

    def drain(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all pending files. Dimensions are updated even if there are no new facts."""
        previous_run = self.table.log.last_run([self.fact.name])
        self.start(files_per_batch=files_per_batch).awaitTermination()
        if self.table.log.last_run([self.fact.name]) == previous_run:
            self._drain_histories()
            if self.histories:
                self.warehouse.rekey(self.fact)
        return self.read()

    def star(self) -> StoredStarSchema:
        """Return the current star schema. Each stream numbers its runs independently."""
        latest_run = max(self.table.log.last_runs(self.warehouse.tables))
        return StoredStarSchema(self.warehouse, until_run=latest_run)

    def _drain_histories(self) -> None:
        run_concurrently(
            self.feeds.spark, lambda job: job.start().awaitTermination(), self.histories
        )
