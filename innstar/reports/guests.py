"""Reports on guest residence, spending and retention over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from innstar import hotel
from innstar.functions.numbers import money_sum
from innstar.marts.views import HotelViews
from innstar.operators.ranking import max_row_per_key, top_n_per_group


def guests_as_of_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count guests by country of residence at each month start, January 2024 to January 2026."""
    history = HotelViews.over_feeds(spark, source_dir).star.dimension(hotel.GUESTS)
    counts = count_at_month_starts(
        history, "country_of_residence", date(2024, 1, 1), months=25
    )
    return counts.withColumnRenamed("keys", "guests")


def spend_by_country_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate stays and spending by the guest's country at booking time and current country."""
    return spend_by_historical_and_current_country(
        HotelViews.over_feeds(spark, source_dir)
    )


def guest_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by the month of the first stay."""
    return cohort_retention(HotelViews.over_feeds(spark, source_dir))


def top_guests_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten guests by spending in each country of residence, including ties."""
    return top_spenders(HotelViews.over_feeds(spark, source_dir), places=10)


def count_at_month_starts(
    history: DataFrame, by: str, start_date: date, months: int
) -> DataFrame:
    """Count the active ``keys`` per value of ``by`` as of midnight on the first of each month.

    Each version covers a contiguous range of month starts. Versions are pre-aggregated by range,
    so only the few distinct ranges are exploded into months.
    """
    origin = start_date.replace(day=1)

    def month_index(column: str) -> str:
        month = f"(year(date({column})) - {origin.year}) * 12 + month(date({column})) - {origin.month}"
        round_up = (
            f"int({column} > CAST(trunc(date({column}), 'month') AS timestamp_ntz))"
        )
        return f"least(greatest({month} + {round_up}, 0), {months})"

    return (
        history.selectExpr(
            by,
            f"{month_index('valid_from')} AS since",
            f"{month_index('valid_to')} AS until",
        )
        .groupBy(by, "since", "until")
        .agg(expr("count(*) AS versions"))
        .filter("since < until")
        .selectExpr("*", "explode(sequence(since, until - 1)) AS month")
        .groupBy(expr(f"add_months(DATE '{origin}', month) AS as_of"), by)
        .agg(expr("sum(versions) AS keys"))
    )


def spend_by_historical_and_current_country(views: HotelViews) -> DataFrame:
    """Aggregate spending by country pair. Deleted guests keep their last known country."""
    stays = views.stays.withColumnRenamed("country_of_residence", "country_then")
    versions = views.star.dimension(hotel.GUESTS).selectExpr(
        "guest_id", "valid_from", "country_of_residence AS country_now"
    )
    latest = max_row_per_key(versions, ["guest_id"], ["valid_from"])
    # Pre-aggregate to one row per guest and country so frequent guests do not skew the join.
    per_guest = _aggregate_spending(stays, "guest_id", "country_then")
    return _aggregate_spending(
        per_guest.join(latest, "guest_id"), "country_then", "country_now"
    )


def cohort_retention(views: HotelViews) -> DataFrame:
    """Compute ``retention``, the fraction of each cohort with a stay at each month offset.

    Each guest's collected set of months is bounded by the calendar, regardless of stay count.
    """
    active_months = (
        views.stays.filter(views.calendar.covers("checkin_date"))
        .selectExpr("guest_id", "trunc(checkin_date, 'month') AS month")
        .groupBy("guest_id")
        .agg(expr("min(month) AS cohort_month"), expr("collect_set(month) AS months"))
    )
    month_offset = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    guest_counts = (
        active_months.selectExpr("cohort_month", "explode(months) AS month")
        .groupBy("cohort_month", expr(f"{month_offset} AS months_since"))
        .agg(expr("count(*) AS guests"))
    )
    cohort_size = F.max("guests").over(Window.partitionBy("cohort_month"))
    return guest_counts.withColumn("retention", col("guests") / cohort_size)


def top_spenders(views: HotelViews, places: int) -> DataFrame:
    """Return the top ``places`` spenders per country. A guest who moved can rank in several."""
    spending = _aggregate_spending(views.stays, "country_of_residence", "guest_id")
    return top_n_per_group(spending, ["country_of_residence"], "paid", places)


def _aggregate_spending(stays: DataFrame, *by: str) -> DataFrame:
    return stays.groupBy(*by).agg(
        expr("sum(stays) AS stays"), money_sum("paid").alias("paid")
    )
