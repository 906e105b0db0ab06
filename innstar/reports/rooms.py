"""Reports on room occupancy and revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    date_format,
    explode,
    expr,
    lit,
    percentile_approx,
)

from innstar import hotel
from innstar.bookings import stays_with_booking
from innstar.functions.calendar import date_key
from innstar.functions.numbers import money_sum
from innstar.marts.views import HotelViews
from innstar.operators.frames import union_all
from innstar.operators.intervals import daily_coverage
from innstar.operators.skew import lookup_join, many_to_many_join
from innstar.plans.star import FeedStarSchema, StarSchema
from innstar.sources.feeds import FeedFolder
from innstar.sources.scratch import create_scratch_folder
from innstar.sources.tables import replace_table

BILL_PERCENTS = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def stay_detail_table(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write a denormalized dashboard table of stays with booking, status, guest and room data."""
    root = root or create_scratch_folder(spark)
    details = stay_details(FeedStarSchema(FeedFolder(spark, source_dir)))
    return replace_table(details, root, "stay_details")


def daily_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily occupancy and its 7-day moving average for each room category."""
    return occupancy_by_day(HotelViews.over_feeds(spark, source_dir))


def calendar_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the calendar dimension with daily check-ins, check-outs, revenue and expenses."""
    return activity_by_day(HotelViews.over_feeds(spark, source_dir))


def revenue_expense_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum revenue, maintenance cost and margin per category by month, quarter, year and overall."""
    return margin_by_period(HotelViews.over_feeds(spark, source_dir))


def approx_bill_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper bill quantiles per room category using mergeable sketches."""
    fractions = [percent / 100 for percent in BILL_PERCENTS]
    return (
        stays_with_booking(FeedFolder(spark, source_dir), "room_category_id")
        .groupBy("room_category_id")
        .agg(
            expr("count(*) AS stays"),
            percentile_approx("total_paid", fractions, QUANTILE_ACCURACY).alias("bill"),
            lit(list(BILL_PERCENTS)).alias("percent"),
        )
        .selectExpr("room_category_id", "stays", "inline(arrays_zip(percent, bill))")
        .select("room_category_id", "percent", "stays", "bill")
    )


def stay_details(star: StarSchema) -> DataFrame:
    """Return one row per stay and matching booking record."""
    attributes = [
        "nationality",
        "country_of_residence",
        "category_name",
        "current_price",
    ]
    bookings = star.facts(hotel.BOOKINGS, "guest_id", *attributes).drop("created_at")
    booking_scan = star.scan(hotel.BOOKINGS)
    stay_scan = star.scan(hotel.STAYS)
    states = star.dimension(hotel.BOOKING_STATES)
    stays = lookup_join(
        star.facts(hotel.STAYS), states, ["booking_id"], "left", probe=stay_scan
    )
    return many_to_many_join(
        bookings, stays, ["booking_id"], (booking_scan, stay_scan)
    ).selectExpr(
        "booking_id",
        "guest_id",
        "visit_purpose",
        "checkin_date",
        "checkout_date",
        *attributes,
        "status",
        "bigint(expected_length_of_stay) + days_extend - days_late AS stay_length",
        "rating",
        "total_nights",
        "total_paid",
    )


def occupancy_by_day(views: HotelViews) -> DataFrame:
    """Return daily occupancy for each room category with any stays, including unoccupied days."""
    by = ["category_name"]
    days = daily_coverage(
        views.stays, "checkin_date", "checkout_date", views.calendar, by, "stays"
    )
    rolling_window = Window.partitionBy(*by).orderBy("full_date").rowsBetween(-6, 0)
    return days.select(
        "full_date",
        *by,
        expr("covering AS occupied"),
        avg("covering").over(rolling_window).alias("mean_7_days"),
    )


def activity_by_day(views: HotelViews) -> DataFrame:
    """Return daily activity totals with all calendar attributes for slicing in dashboards.

    Check-ins and check-outs use each stay's planned dates. Days without activity are zero-filled.
    """
    unpivot_expr = "stack(2, checkin_date, stays, 0L, checkout_date, 0L, stays)"
    events = union_all(
        [
            views.stays.selectExpr(f"{unpivot_expr} AS (date, came, went)"),
            views.revenue.selectExpr("date", "amount AS earned"),
            views.expenses.selectExpr("date", "amount AS spent"),
        ]
    )
    totals = events.groupBy(date_key("date").alias("date_id")).agg(
        expr("sum(came) AS checkins"),
        expr("sum(went) AS checkouts"),
        money_sum("earned").alias("revenue"),
        money_sum("spent").alias("expenses"),
    )
    return (
        views.calendar.table(events.sparkSession)
        .join(totals, "date_id", "left")
        .fillna(0)
    )


def margin_by_period(views: HotelViews) -> DataFrame:
    """Compute margin by room category and period, such as '2024-03', '2024-Q1', '2024' or 'all'."""
    revenue = views.revenue.selectExpr("category_name", "date", "amount AS earned")
    expenses = views.expenses.selectExpr("category_name", "date", "amount AS spent")
    periods = [date_format("date", fmt) for fmt in ("yyyy-MM", "yyyy-QQQ", "yyyy")]
    return (
        union_all([revenue, expenses])
        .filter(views.calendar.covers("date"))
        .fillna(0, ["earned", "spent"])
        .withColumn("period", explode(array(*periods, lit("all"))))
        .groupBy("category_name", "period")
        .agg(
            money_sum("earned").alias("revenue"),
            money_sum("spent").alias("expenses"),
            money_sum("earned - spent").alias("margin"),
        )
    )
