"""Tables for live dashboards, updated directly from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from innstar import hotel
from innstar.operators.frames import union_all
from innstar.operators.key_filter import prefilter_by_keys
from innstar.operators.skew import many_to_many_join
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import LoadLog, listed_once
from innstar.sources.scratch import create_scratch_folder, short_lived_tables
from innstar.sources.tables import AppendTable, UpsertTable
from innstar.specs import Fact
from innstar.streaming.job import StreamJob

LAYER = "live"


def stream_daily_revenue(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate the stream of postings into revenue per day and room category."""
    root = root or create_scratch_folder(spark)
    return DailyRevenueStream(FeedFolder(spark, source_dir), root).drain()


def stream_stay_booking_match(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Join the stay and booking streams, deduplicating redelivered rows."""
    root = root or create_scratch_folder(spark)
    return StayBookingStream(FeedFolder(spark, source_dir), root).drain()


class DailyRevenueStream(StreamJob):
    """Maintains running totals in Spark's state store and upserts those that a batch changed.

    There is no watermark, because postings must be counted however late they arrive. The state
    has one entry per day and room category, not per posting.
    """

    output_mode = "update"
    GRAIN = {"date": "date", "room_category_id": "string"}
    TOTALS = {
        "postings": "bigint",
        "revenue": "decimal(22,2)",
        "last_created_at": hotel.TIME,
    }

    def __init__(self, feeds: FeedFolder, root: str):
        log = LoadLog(feeds.spark, root, LAYER)
        columns = self.GRAIN | self.TOTALS
        super().__init__(
            feeds, UpsertTable(log, "daily_revenue", columns, list(self.GRAIN))
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        valid_df = self.feeds.stream(hotel.REVENUE, files_per_batch).filter(
            hotel.REVENUE.is_valid
        )
        return valid_df.groupBy(*self.GRAIN).agg(
            expr("count(*) AS postings"),
            expr("sum(amount) AS revenue"),
            expr("max(created_at) AS last_created_at"),
        )

    def apply(self, batch_df: DataFrame, run_number: int) -> None:
        self.table.store(run_number, lambda: batch_df)


class StayBookingStream(StreamJob):
    """Joins deduplicated stays and bookings on booking ID, appending each pair exactly once.

    Matching rows may arrive years apart, so join state can never be evicted. It is stored in
    tables: a state store would have to hold both feeds in full, and each hot key in a single task.
    """

    SIDES = (hotel.BOOKINGS, hotel.STAYS)
    PAIR = {
        **hotel.BOOKINGS.types(
            "booking_id", "guest_id", "room_category_id", "checkin_date"
        ),
        "booked_at": hotel.TIME,
        **hotel.STAYS.types("rating", "total_paid"),
        "billed_at": hotel.TIME,
    }

    def __init__(self, feeds: FeedFolder, root: str):
        log = LoadLog(feeds.spark, root, LAYER)
        self.seen = {
            side: AppendTable(log, f"seen_{side.name}", side.columns)
            for side in self.SIDES
        }
        super().__init__(feeds, AppendTable(log, "stay_booking_pairs", self.PAIR))

    def source(self, files_per_batch: int | None) -> DataFrame:
        return union_all(
            self.feeds.stream(side, files_per_batch)
            .filter(side.is_valid)
            .selectExpr(*side.columns, f"'{side.name}' AS side")
            for side in self.SIDES
        )

    @listed_once()
    @short_lived_tables()
    def apply(self, batch_df: DataFrame, run_number: int) -> None:
        """Join new stays to all bookings, and existing stays to new bookings."""
        (old_bookings, new_bookings), (old_stays, new_stays) = run_concurrently(
            self.feeds.spark,
            lambda side: self._remember(side, batch_df, run_number),
            self.SIDES,
        )

        def join_stays(bookings_df: DataFrame, stays_df: DataFrame) -> DataFrame:
            return many_to_many_join(
                bookings_df.withColumnRenamed("created_at", "booked_at"),
                stays_df.withColumnRenamed("created_at", "billed_at"),
                ["booking_id"],
            )

        def build_new_pairs() -> DataFrame:
            pairs_df = join_stays(old_bookings.union(new_bookings), new_stays)
            return (
                pairs_df.union(join_stays(new_bookings, old_stays))
                if run_number > 1
                else pairs_df
            )

        self.table.store(run_number, build_new_pairs)

    def _remember(
        self, side: Fact, batch_df: DataFrame, run_number: int
    ) -> tuple[DataFrame, ...]:
        """Store one join side's new rows and return (existing rows for the batch's IDs, new rows).

        A single scan of the existing rows serves both deduplication and the join.
        """
        state_table = self.seen[side]
        columns = list(side.columns)
        row_count = state_table.log.last_success(
            state_table.name, run_number - 1
        ).total_rows
        existing_df = state_table.read(until_run=run_number - 1).select(*columns)
        existing_df = prefilter_by_keys(
            existing_df, batch_df, ["booking_id"], row_count
        )
        incoming_df = batch_df.filter(f"side = '{side.name}'").select(*columns)
        state_table.store(
            run_number,
            lambda: incoming_df.distinct().join(existing_df, columns, "left_anti"),
        )
        return existing_df, state_table.read(run_number - 1).select(*columns)
