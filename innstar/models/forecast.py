"""Demand forecasting for booked rooms by category.

A single category has too few bookings to estimate its own seasonality. Yearly and weekly
seasonality are therefore fitted on hotel-wide demand and scaled by each category's recent level.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from innstar import hotel
from innstar.functions.calendar import Calendar
from innstar.operators.intervals import daily_coverage
from innstar.operators.skew import lookup_join
from innstar.sources.feeds import FeedFolder
from innstar.sources.scratch import materialize

HISTORY = Calendar(date(2024, 1, 1), date(2025, 8, 31))
HORIZON_DAYS = 28

# Number of Fourier harmonics used to model yearly seasonality.
YEARLY_FOURIER_ORDER = 4
# A feed's first weeks miss bookings made before it began. This is the decay time of that bias.
RAMP_UP_DAYS = 30
# Half-life of the exponential weights used to estimate a category's level.
LEVEL_HALF_LIFE_DAYS = 28


def occupancy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return forecast and actual demand per room category for the four weeks after August 2025."""
    feeds = FeedFolder(spark, source_dir)
    rooms = feeds.read(hotel.ROOMS).select("room_category_id").distinct()
    bookings = lookup_join(
        feeds.valid(hotel.BOOKINGS), rooms, ["room_category_id"], "left_semi"
    )
    return forecast_demand(bookings, HISTORY, HORIZON_DAYS)


def forecast_demand(
    bookings: DataFrame, history: Calendar, horizon_days: int
) -> DataFrame:
    """Return daily ``actual`` and ``forecast`` demand for ``horizon_days`` after ``history``.

    The model is trained on ``history`` only. Categories with no demand in that period are excluded.
    """
    calendar = Calendar(history.first, history.last + timedelta(days=horizon_days))
    demand = materialize(
        daily_coverage(
            bookings, "checkin_date", "checkout_date", calendar, ["room_category_id"]
        )
    )
    in_history = f"full_date <= DATE '{history.last}'"
    age_days = f"datediff(DATE '{history.last}', full_date)"
    weight = f"if({in_history}, pow(0.5, {age_days} / {LEVEL_HALF_LIFE_DAYS}), 0)"
    window = "OVER (PARTITION BY room_category_id)"
    # The broadcast baseline and each window partition are small: one row per day.
    return (
        demand.join(broadcast(_shape(demand, history, calendar)), "full_date")
        .selectExpr(
            "*",
            f"sum({weight} * covering) {window} / sum({weight} * shape) {window} AS level",
        )
        .filter(f"NOT {in_history} AND level > 0")
        .selectExpr(
            "room_category_id",
            "full_date",
            "covering AS actual",
            "level * shape AS forecast",
        )
    )


def _shape(demand: DataFrame, history: Calendar, calendar: Calendar) -> DataFrame:
    """Estimate the hotel-wide daily baseline by regressing log demand on calendar features."""
    elapsed_days = f"datediff(full_date, DATE '{history.first}')"
    terms = [
        f"{elapsed_days} / 365",
        f"exp(-{elapsed_days} / {RAMP_UP_DAYS})",
        *(f"weekday(full_date) = {weekday}" for weekday in range(1, 7)),
        *(
            f"{trig_func}(2 * pi() * {harmonic} * {elapsed_days} / 365.25)"
            for harmonic in range(1, YEARLY_FOURIER_ORDER + 1)
            for trig_func in ("sin", "cos")
        ),
    ]
    feature_cols = [f"term_{i}" for i in range(len(terms))]
    date_spine = calendar.table(demand.sparkSession).selectExpr(
        "full_date", "0L AS covering"
    )
    totals = (
        demand.filter(history.covers("full_date"))
        .select(*date_spine.columns)
        .union(date_spine)
        .groupBy("full_date")
        .agg(expr("sum(covering) + 1 AS total"))
        .selectExpr(
            "*",
            "ln(total) AS label",
            *map("double({}) AS {}".format, terms, feature_cols),
        )
    )
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(totals)
    # Weight by count, since the logarithm of a larger count has lower variance.
    regression = LinearRegression(weightCol="total", solver="normal", regParam=1e-4)
    model = regression.fit(features_df.filter(history.covers("full_date")))
    return model.transform(features_df).selectExpr(
        "full_date", "exp(prediction) AS shape"
    )
