"""Reports on the booking lifecycle: status transitions, departures and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from innstar import hotel
from innstar.bookings import delivered_states, latest_bookings
from innstar.functions.clock import micros_between
from innstar.operators.ranking import add_row_numbers
from innstar.operators.skew import lookup_join
from innstar.operators.timeline import Timeline, last_before
from innstar.plans.star import FeedStarSchema
from innstar.sources.feeds import FeedFolder
from innstar.specs import Dimension

# Longer lead times are capped at this value and reported in a single bucket.
MAX_LEAD_WEEKS = 26


def booking_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count booking status transitions and compute the mean time spent in the previous status.

    Reads from the feed because the warehouse stores only the latest state of each booking.
    """
    table = hotel.BOOKING_STATES
    transitions = find_transitions(
        FeedFolder(spark, source_dir).valid(table), table, "status"
    )
    return transitions.groupBy("from_status", "to_status").agg(
        expr("count(*) AS transitions"),
        expr("count(DISTINCT booking_id) AS bookings"),
        expr(
            "double(sum(CAST(micros AS decimal(20,0)))) / count(*) / 3.6e9 AS mean_hours"
        ),
    )


def departure_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all non-cancelled bookings, numbered by expected departure date.

    The date is based on the latest expected length of stay, which may differ from the booked one.
    """
    feeds = FeedFolder(spark, source_dir)
    departures = (
        latest_bookings(feeds)
        .join(delivered_states(feeds).filter("status <> 'cancelled'"), "booking_id")
        .filter("expected_length_of_stay <= datediff(DATE '9999-12-31', checkin_date)")
        .selectExpr(
            "booking_id",
            "checkin_date",
            "date_add(checkin_date, expected_length_of_stay) AS due_date",
            "expected_length_of_stay <> datediff(checkout_date, checkin_date) AS date_moved",
        )
    )
    return add_row_numbers(departures, ["due_date", "booking_id"], "list_number")[0]


def cancellation_by_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cancellation rate of finalized bookings by room category and lead weeks."""
    feeds = FeedFolder(spark, source_dir)
    star = FeedStarSchema(feeds)
    final_states = delivered_states(feeds).filter(
        "status IN ('checked_in', 'cancelled')"
    )
    bookings = star.facts(hotel.BOOKINGS, "category_name")
    weeks = "greatest(datediff(checkin_date, date(created_at)), 0) div 7"
    return (
        lookup_join(
            bookings, final_states, ["booking_id"], probe=star.scan(hotel.BOOKINGS)
        )
        .groupBy(
            "category_name",
            expr(f"int(least({weeks}, {MAX_LEAD_WEEKS})) AS lead_weeks"),
        )
        .agg(
            expr("count(*) AS bookings"),
            expr("count_if(status = 'cancelled') AS cancelled"),
        )
        .selectExpr("*", "cancelled / bookings AS cancel_rate")
    )


def find_transitions(
    changes: DataFrame, dimension: Dimension, column: str
) -> DataFrame:
    """Return one row for each change in a key's ``column`` value.

    ``micros`` is the duration of the previous value. Consecutive duplicate values are ignored.
    """
    key = dimension.key
    time_col = dimension.changed_at
    timeline = Timeline(changes, [key], [time_col])
    states = timeline.without_rivals(changes, dimension.tie_break)
    with_previous = timeline.scan(states, previous=last_before(column))
    value_changes = with_previous.filter(f"NOT (previous <=> {column})")
    return (
        timeline.scan(value_changes, since=last_before(time_col))
        .filter("previous IS NOT NULL")
        .withColumn("micros", micros_between("since", time_col))
        .selectExpr(
            key, f"previous AS from_{column}", f"{column} AS to_{column}", "micros"
        )
    )
