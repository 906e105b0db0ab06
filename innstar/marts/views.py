"""Shared joined and pre-aggregated views used to compute all marts."""

from __future__ import annotations

from copy import copy
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from innstar import hotel
from innstar.functions.calendar import Calendar
from innstar.functions.numbers import money_sum
from innstar.operators.intervals import daily_coverage
from innstar.operators.skew import lookup_join
from innstar.plans.star import FeedStarSchema, StarSchema
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.sources.scratch import materialize

# Ratings below this threshold count as bad ratings.
LOWEST_FAIR_RATING = 3
# Booking groupings aggregated once per refresh, shared by marts that need no guest-level detail.
SUMMARIES = (
    ("nationality", "country_of_residence", "category_name", "visit_purpose"),
    ("checkin_date", "checkout_date", "category_name", "visit_purpose"),
)
DATES = ("checkin_date", "checkout_date")
TOTALS = ("bookings", "stays", "paid", "bad_ratings", "stay_days")
BOOKING_DETAILS = ("guest_id", "nationality", "country_of_residence", "category_name")


class HotelViews:
    """Views over a warehouse snapshot, with dimension attributes as of each fact's creation."""

    def __init__(
        self,
        star: StarSchema,
        calendar: Calendar = hotel.CALENDAR,
        as_of: date = hotel.AGES_AS_OF,
    ):
        self.star = star
        self.calendar = calendar
        self.as_of = as_of
        self._summaries: list[DataFrame] = []
        self._room_days: DataFrame | None = None

    @classmethod
    def over_feeds(cls, spark: SparkSession, source_dir: str) -> HotelViews:
        """Create views directly over the source feeds, for reporting without a stored warehouse."""
        return cls(FeedStarSchema(FeedFolder(spark, source_dir)))

    @cached_property
    def revenue(self) -> DataFrame:
        """Total ``amount`` and number of ``postings`` per category name and date."""
        facts = self.star.facts(hotel.REVENUE, "category_name")
        return facts.groupBy("category_name", "date").agg(
            money_sum("amount").alias("amount"), expr("count(*) AS postings")
        )

    @cached_property
    def expenses(self) -> DataFrame:
        """Total ``amount`` and ``postings`` per category, type, ``is_unscheduled`` and date."""
        facts = self.star.facts(hotel.EXPENSES, "category_name", "type")
        return facts.groupBy("category_name", "type", "is_unscheduled", "date").agg(
            money_sum("amount").alias("amount"), expr("count(*) AS postings")
        )

    @cached_property
    def bookings(self) -> DataFrame:
        """All bookings, regardless of status, with guest and room category attributes."""
        return self.star.facts(hotel.BOOKINGS, *BOOKING_DETAILS)

    @cached_property
    def stays(self) -> DataFrame:
        """Bookings with at least one stay, joined to their stay totals.

        Stays are aggregated per booking before the join to avoid fan-out when a booking id is
        duplicated on both sides. ``stays`` is the row weight. ``stay_days`` sums the stays'
        expected length plus extension minus late arrival; it is null without a booking state,
        and Spark eliminates that join for reports that do not use it. Rows for the same booking
        share a ``booking_ref``.
        """
        probe = self.star.scan(hotel.BOOKINGS)
        return lookup_join(
            self.bookings, self._stay_totals(), ["booking_id"], probe=probe
        )

    @cached_property
    def all_stays(self) -> DataFrame:
        """One row with the ``count`` and ``average_rating`` of stays, with or without a booking."""
        facts = self.star.facts(hotel.STAYS)
        return facts.selectExpr("count(*) AS count", "avg(rating) AS average_rating")

    @cached_property
    def booking_guests(self) -> DataFrame:
        """Partial counts of ``guests`` with a booking. Sum the rows to get the total."""
        return self.bookings.selectExpr("count(DISTINCT guest_id) AS guests")

    @cached_property
    def staying_guests(self) -> DataFrame:
        """The number of ``guests`` with a stay, by whether they ``returned`` for another."""
        return _count_guests(self.stays)

    def bookings_by(self, *columns: str) -> DataFrame:
        """Return partial ``bookings`` counts for further aggregation by ``columns``."""
        summary = self._summary(columns)
        return (
            self.bookings.selectExpr("*", "1L AS bookings")
            if summary is None
            else summary
        )

    def stays_by(self, *columns: str) -> DataFrame:
        """Return partial totals of the ``stays`` view for further aggregation by ``columns``."""
        summary = self._summary(columns)
        return self.stays if summary is None else summary.filter("stays IS NOT NULL")

    def occupied_days(self, *by: str) -> DataFrame:
        """Return the stay count (``covering``) per group and occupied day (``full_date``)."""
        if self._room_days is not None and by == ("category_name",):
            return self._room_days
        if self._room_days is not None and not by:
            return self._room_days.groupBy("full_date").agg(
                expr("sum(covering) AS covering")
            )
        days = daily_coverage(
            self.stays_by(*DATES, *by), *DATES, self.calendar, by, "stays"
        )
        return days.filter("covering > 0")

    def materialize(self, spark: SparkSession) -> HotelViews:
        """Materialize each view so that a refresh can reuse it without recomputation."""

        def build_summary(by: tuple[str, ...]) -> DataFrame:
            grouped = self.bookings.groupBy(
                *by, isnull("stay_days").alias("lacks_state")
            )
            return grouped.agg(*(F.sum(name).alias(name) for name in TOTALS))

        def materialize_view(name: str) -> None:
            if name != "bookings":
                setattr(self, name, materialize(getattr(self, name)))
                return
            self.bookings = materialize(self._bookings_with_totals())
            self.stays = self.bookings.filter("stays IS NOT NULL")
            summaries = [_count_guests(self.bookings), *map(build_summary, SUMMARIES)]
            self.booking_guests, *self._summaries = run_concurrently(
                spark, materialize, summaries
            )
            self.staying_guests = self.booking_guests.filter("returned IS NOT NULL")
            self._room_days = materialize(self.occupied_days("category_name"))

        run_concurrently(
            spark, materialize_view, ["bookings", "revenue", "expenses", "all_stays"]
        )
        return self

    def redated(self, calendar: Calendar, as_of: date) -> HotelViews:
        """Copy the materialized views with new reporting dates, recomputing only occupancy."""
        views = copy(self)
        views.calendar, views.as_of, views._room_days = calendar, as_of, None
        views._room_days = materialize(views.occupied_days("category_name"))
        return views

    def _summary(self, columns: tuple[str, ...]) -> DataFrame | None:
        return next((df for df in self._summaries if {*columns} <= {*df.columns}), None)

    def _bookings_with_totals(self) -> DataFrame:
        """Return all bookings with their stay totals (null if no stays), dropping the booking id.

        Stays are joined first, so the id is shuffled once and guest attributes are not shuffled.
        """
        scan = self.star.scan(hotel.BOOKINGS)
        df = lookup_join(scan, self._stay_totals(), ["booking_id"], "left")
        df = self.star.described(hotel.BOOKINGS, df, scan, *BOOKING_DETAILS)
        return df.selectExpr("*", "1L AS bookings").select(
            "booking_ref",
            "visit_purpose",
            *hotel.BOOKINGS.dates,
            *BOOKING_DETAILS,
            *TOTALS,
        )

    def _stay_totals(self) -> DataFrame:
        scan = self.star.scan(hotel.STAYS)
        stay_id = hotel.STAYS.row_id
        # When available, the minimum stay id identifies a booking in far fewer bytes than its id.
        booking_ref = f"min({stay_id})" if stay_id in scan.columns else "booking_id"
        return (
            self.star.described(hotel.STAYS, scan, scan)
            .groupBy("booking_id")
            .agg(
                expr(f"{booking_ref} AS booking_ref"),
                expr("count(*) AS stays"),
                expr("sum(total_paid) AS paid"),
                expr(f"count_if(rating < {LOWEST_FAIR_RATING}) AS bad_ratings"),
                expr("sum(days_extend - days_late) AS extra_days"),
            )
            .join(self.star.dimension(hotel.BOOKING_STATES), "booking_id", "left")
            .selectExpr(
                "booking_id",
                "booking_ref",
                "stays",
                "paid",
                "bad_ratings",
                "stays * expected_length_of_stay + extra_days AS stay_days",
            )
        )


def _count_guests(bookings: DataFrame) -> DataFrame:
    """Count ``guests`` by whether they ``returned``, which is null if they never stayed.

    A repeat stay is on either the same booking or a different one, so min and max aggregates
    detect it without collecting the stays.
    """
    returned = expr("max(stays) > 1 OR min(booking_ref) < max(booking_ref) AS returned")
    guests = bookings.groupBy("guest_id").agg(returned)
    return guests.groupBy("returned").agg(expr("count(*) AS guests"))
