"""Operational views of bookings, deduplicated by id and built without dimension lookups."""

from pyspark.sql import DataFrame

from innstar import hotel
from innstar.operators.key_filter import prefilter_single_pass
from innstar.operators.ranking import max_row_per_key
from innstar.operators.scd1 import get_latest_changed, get_latest_delivered
from innstar.operators.skew import lookup_join
from innstar.sources.feeds import FeedFolder


def latest_bookings(feeds: FeedFolder, keys_df: DataFrame | None = None) -> DataFrame:
    """Return the latest valid record for each booking.

    If given, ``keys_df`` prefilters by booking id. The result may still include other ids.
    """
    bookings = feeds.valid(hotel.BOOKINGS)
    if keys_df is not None:
        bookings = prefilter_single_pass(bookings, keys_df, ["booking_id"])
    order_cols = [hotel.BOOKINGS.changed_at, *hotel.BOOKINGS.delivery]
    return max_row_per_key(bookings, ["booking_id"], order_cols)


def delivered_states(feeds: FeedFolder) -> DataFrame:
    """Return each booking's last delivered status and expected length, matching the warehouse."""
    table = hotel.BOOKING_STATES
    return get_latest_delivered(feeds.valid(table), table).select(
        table.key, *table.attributes
    )


def current_states(feeds: FeedFolder) -> DataFrame:
    """Return each booking's latest state by change time, matching the source system."""
    return get_latest_changed(feeds.valid(hotel.BOOKING_STATES), hotel.BOOKING_STATES)


def stays_with_booking(feeds: FeedFolder, *columns: str) -> DataFrame:
    """Inner-join valid stays to ``columns`` from their latest booking record."""
    bookings = latest_bookings(feeds).select("booking_id", *columns)
    return lookup_join(
        feeds.valid(hotel.STAYS),
        bookings,
        ["booking_id"],
        probe=feeds.read(hotel.STAYS),
    )
