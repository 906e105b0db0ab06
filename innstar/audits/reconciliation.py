"""Reconciliation reports that find discrepancies between related tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from innstar import hotel
from innstar.bookings import delivered_states, stays_with_booking
from innstar.functions.numbers import money_sum
from innstar.operators.frames import union_all
from innstar.plans.star import FeedStarSchema
from innstar.sources.feeds import FeedFolder

# Maps each issue to a SQL predicate on a booking's status, entry count and stay count.
BOOKING_ISSUES = {
    "no_status": "status IS NULL",
    "no_booking": "entries = 0",
    "stay_not_checked_in": "stays > 0 AND status <> 'checked_in'",
    "checked_in_without_stay": "stays = 0 AND status = 'checked_in'",
    "several_stays": "stays > 1",
}

# Nightly price history, including periods when the room category was inactive.
LIST_PRICES = replace(hotel.ROOMS, attributes=("current_price",), active_flag=None)


def booking_consistency_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per inconsistency between a booking's entries, status and stays.

    Loads never validate ``booking_id``, so these issues are not reported anywhere else.
    """
    feeds = FeedFolder(spark, source_dir)
    entries = feeds.valid(hotel.BOOKINGS).selectExpr("booking_id", "false AS is_stay")
    stays = feeds.valid(hotel.STAYS).selectExpr("booking_id", "true AS is_stay")
    issue_exprs = ", ".join(
        f"if({predicate}, '{issue}', NULL)"
        for issue, predicate in BOOKING_ISSUES.items()
    )
    return (
        entries.union(stays)
        .groupBy("booking_id")
        .agg(
            expr("count_if(NOT is_stay) AS entries"), expr("count_if(is_stay) AS stays")
        )
        .join(delivered_states(feeds), "booking_id", "full")
        .fillna(0, ["entries", "stays"])
        .selectExpr("booking_id", f"explode(array({issue_exprs})) AS issue")
        .filter("issue IS NOT NULL")
    )


def stay_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the room categories and dates where stay bills and revenue postings differ."""
    feeds = FeedFolder(spark, source_dir)
    bills = stays_with_booking(feeds, "room_category_id", "checkout_date").selectExpr(
        "room_category_id", "checkout_date AS date", "total_paid"
    )
    postings = feeds.valid(hotel.REVENUE).select("room_category_id", "date", "amount")
    return (
        union_all([bills, postings])
        .groupBy("room_category_id", "date")
        .agg(
            expr("count(total_paid) AS stay_rows"),
            money_sum("nvl(total_paid, 0)").alias("paid"),
            expr("count(amount) AS revenue_rows"),
            money_sum("nvl(amount, 0)").alias("revenue"),
        )
        .filter("stay_rows <> revenue_rows OR paid <> revenue")
    )


def billing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stays whose bill differs from billed nights times the price at billing time."""
    feeds = FeedFolder(spark, source_dir)
    stays = stays_with_booking(feeds, "room_category_id")
    prices = FeedStarSchema(feeds).versions(LIST_PRICES)
    priced_stays = prices.attach_to(stays, "created_at", ["current_price"])
    return priced_stays.selectExpr(
        "booking_id",
        "created_at",
        "room_category_id",
        "total_nights",
        "current_price AS price",
        "total_paid",
        "current_price * total_nights AS expected_paid",
    ).filter("total_paid <> expected_paid")


def maintenance_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare posted expenses with point-in-time list prices, by maintenance type and month."""
    star = FeedStarSchema(FeedFolder(spark, source_dir))
    expenses = star.feeds.valid(hotel.EXPENSES)
    return (
        star.versions(hotel.MAINTENANCE_TYPES)
        .attach_to(expenses, "created_at", ["type", "current_price"], probe=expenses)
        .groupBy("type", expr("trunc(date(created_at), 'month') AS posting_month"))
        .agg(
            expr("count(*) AS expenses"),
            expr("count_if(amount <> current_price) AS off_list"),
            money_sum("amount").alias("posted"),
            money_sum("current_price").alias("listed"),
        )
    )


def inclusive_end_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare revenue per room category under closed and half-open validity intervals.

    Loads use half-open intervals. The difference is what a ``BETWEEN valid_from AND valid_to``
    join double-counts, or attributes to a category at its exact deletion timestamp.
    """
    feeds = FeedFolder(spark, source_dir)
    revenue_by_timestamp = (
        feeds.valid(hotel.REVENUE)
        .groupBy("room_category_id", "created_at")
        .agg(expr("count(*) AS postings"), expr("sum(amount) AS amount"))
    )
    rooms = FeedStarSchema(feeds).versions(hotel.ROOMS)
    return (
        rooms.attach_with_ends(revenue_by_timestamp, "created_at", [])
        .groupBy("room_category_id")
        .agg(
            expr("sum(postings) AS inclusive_rows"),
            money_sum("amount").alias("inclusive_amount"),
            expr("sum(if(at_end, 0, postings)) AS half_open_rows"),
            money_sum("if(at_end, 0, amount)").alias("half_open_amount"),
        )
    )
