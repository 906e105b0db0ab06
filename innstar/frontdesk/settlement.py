"""Settle waiting bookings and bill the guests who arrived."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from innstar import hotel
from innstar.bookings import current_states, latest_bookings
from innstar.functions.clock import timestamp_ntz_literal
from innstar.operators.ranking import max_row_per_key
from innstar.operators.scd1 import get_latest_changed
from innstar.operators.skew import lookup_join
from innstar.operators.validation import cast_to_schema
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import Load
from innstar.sources.scratch import materialize, create_scratch_folder
from innstar.sources.tables import TableSet, replace_table
from innstar.specs import Fact

# Business rule: guests always pay for the booked nights. Extension nights are billed only if
# the guest arrived after the booked stay had ended.
BILLED_NIGHTS = "bigint(expected_length_of_stay) + if(days_late < expected_length_of_stay, 0, days_extend)"


def settle_bookings(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    at: datetime = hotel.RUN_TIME,
) -> DataFrame:
    """Overwrite the booking table, marking each waiting booking as checked in or cancelled."""
    root = root or create_scratch_folder(spark)
    feeds = FeedFolder(spark, source_dir)
    settled_df = settle(current_states(feeds), feeds.valid(hotel.ARRIVALS), at)
    return replace_table(settled_df, root, hotel.BOOKING_STATES.name)


def bill_stays(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    at: datetime = hotel.RUN_TIME,
) -> DataFrame:
    """Bill waiting bookings that have an arrival, and write a stay and a revenue row for each.

    Bookings already billed in the ledger under ``root`` are skipped. Returns all bills in that
    ledger.
    """
    ledger = TableSet(spark, root or create_scratch_folder(spark), "billing")
    feeds = FeedFolder(spark, source_dir)

    def write_billing_tables(load: Load) -> int:
        billed_df = ledger.read_appended("bills", "booking_id string")
        arrivals = feeds.valid(hotel.ARRIVALS).join(
            billed_df, "booking_id", "left_anti"
        )
        rooms = get_latest_changed(feeds.valid(hotel.ROOMS), hotel.ROOMS)
        states = current_states(feeds)
        bookings = latest_bookings(feeds, arrivals)
        outputs = {"bills": materialize(bill(arrivals, states, bookings, rooms, at))}
        for table, fact_df in postings(outputs["bills"]).items():
            valid_df, overflow_df = cast_to_schema(fact_df, table)
            outputs |= {table.name: valid_df, f"{table.name}_quarantine": overflow_df}
        return ledger.write(load, outputs)

    ledger.release(write_billing_tables)
    return ledger.read_appended("bills")


def no_show_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return waiting bookings that settlement would cancel, with lost revenue at current prices.

    Review these before settling. Booking details are null if there is no matching booking fact.
    """
    feeds = FeedFolder(spark, source_dir)
    arrived_df = feeds.valid(hotel.ARRIVALS).select("booking_id").distinct()
    no_show_df = (
        current_states(feeds)
        .filter("status = 'waiting'")
        .join(arrived_df, "booking_id", "left_anti")
        .join(latest_bookings(feeds), "booking_id", "left")
    )
    rooms = get_latest_changed(feeds.valid(hotel.ROOMS), hotel.ROOMS)
    return lookup_join(no_show_df, rooms, ["room_category_id"], "left").selectExpr(
        "booking_id",
        "guest_id",
        "checkin_date",
        "category_name",
        "expected_length_of_stay",
        "current_price * expected_length_of_stay AS lost_revenue",
    )


def settle(states: DataFrame, arrivals: DataFrame, at: datetime) -> DataFrame:
    """Mark waiting bookings as checked in if they have an arrival, and as cancelled otherwise."""
    arrived_df = (
        arrivals.select("booking_id").distinct().selectExpr("*", "true AS arrived")
    )
    is_waiting = expr("status = 'waiting'")
    new_status = expr("if(arrived, 'checked_in', 'cancelled')")
    updates = {
        "status": when(is_waiting, new_status).otherwise(col("status")),
        "last_update": when(is_waiting, timestamp_ntz_literal(at)).otherwise(
            col("last_update")
        ),
    }
    return (
        states.join(arrived_df, "booking_id", "left")
        .withColumns(updates)
        .select(*states.columns)
    )


def bill(
    arrivals: DataFrame,
    states: DataFrame,
    bookings: DataFrame,
    rooms: DataFrame,
    at: datetime,
    nights: str = BILLED_NIGHTS,
) -> DataFrame:
    """Return one bill per waiting booking with an arrival, at the current room category price.

    ``states``, ``bookings`` and ``rooms`` must be unique by key. ``nights`` is a SQL expression.
    """
    billable_df = (
        max_row_per_key(arrivals, ["booking_id"], ["arrival_id"])
        .join(states.filter("status = 'waiting'"), "booking_id")
        .join(
            bookings.select("booking_id", "room_category_id", "checkout_date"),
            "booking_id",
        )
    )
    prices_df = rooms.select("room_category_id", "current_price")
    return (
        lookup_join(billable_df, prices_df, ["room_category_id"])
        .selectExpr(
            "booking_id",
            "room_category_id",
            "checkout_date AS date",
            "days_late",
            "days_extend",
            "rating",
            f"bigint({nights}) AS total_nights",
            f"CAST(current_price * ({nights}) AS decimal(23,2)) AS total_paid",
        )
        .withColumn("created_at", timestamp_ntz_literal(at))
    )


def postings(bills: DataFrame) -> dict[Fact, DataFrame]:
    """Map bills to stay and revenue fact rows, without narrowing their numeric types."""
    return {
        hotel.STAYS: bills,
        hotel.REVENUE: bills.withColumnRenamed("total_paid", "amount"),
    }
