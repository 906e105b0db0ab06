"""Tests for date, timestamp, decimal and string column expressions."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from innstar import hotel
from innstar.functions.calendar import Calendar, age_years, date_key, date_from_key
from innstar.functions.clock import (
    TimeRange,
    format_timestamp,
    timestamp_ntz_literal,
    micros_between,
)
from innstar.functions.numbers import percentage, rounded_ratio
from tests.support import day, make_df

NEW_YORK_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def column(spark, dtype, values, expression):
    return [
        row[0]
        for row in make_df(spark, {"x": dtype}, zip(values))
        .select(expression)
        .collect()
    ]


def test_calendar_has_expected_attributes_for_every_date(spark):
    seasons = "Winter Winter Spring Spring Spring Summer Summer Summer Autumn Autumn Autumn Winter"
    dates = [date(2020, 1, 1) + timedelta(days=n) for n in range(2922)]
    assert [tuple(row) for row in hotel.CALENDAR.table(spark).collect()] == [
        (
            int(f"{d:%Y%m%d}"),
            d,
            d.year,
            f"Q{(d.month + 2) // 3}",
            d.month,
            f"{d:%B}".ljust(9),
            d.day,
            d.isoweekday(),
            f"{d:%A}".ljust(9),
            d.isocalendar().week,
            d.isoweekday() > 5,
            seasons.split()[d.month - 1],
        )
        for d in dates
    ]


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))


def test_date_keys_round_trip(spark):
    dates = [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2024, 2, 29),
        date(9999, 12, 31),
        None,
    ]
    keys_df = make_df(spark, {"x": "date"}, zip(dates)).select(
        date_key("x").alias("key")
    )
    assert [row.key for row in keys_df.collect()] == [
        10101,
        15821010,
        20240229,
        99991231,
        None,
    ]
    assert [row[0] for row in keys_df.select(date_from_key("key")).collect()] == dates


def test_age_counts_completed_years(spark):
    birth_dates = [
        date(2000, 2, 28),
        date(2000, 2, 29),
        date(2026, 6, 1),
        date(2027, 3, 1),
    ]
    assert column(spark, "date", birth_dates, age_years("x", date(2026, 2, 28))) == [
        26,
        25,
        0,
        -1,
    ]


def test_timestamp_ntz_ignores_daylight_saving(spark):
    timestamps_df = spark.range(1).select(
        timestamp_ntz_literal(NEW_YORK_DST_GAP_TIME).alias("a"),
        timestamp_ntz_literal(
            NEW_YORK_DST_GAP_TIME + timedelta(hours=1, microseconds=120)
        ).alias("b"),
    )
    assert timestamps_df.select(
        format_timestamp("a"), format_timestamp("b"), micros_between("a", "b")
    ).first() == (
        "2024-03-10 02:30:00.000000",
        "2024-03-10 03:30:00.000120",
        3_600_000_120,
    )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError):
        timestamp_ntz_literal(datetime(2024, 1, 1, tzinfo=timezone.utc))


@pytest.mark.parametrize(
    "after, until, kept",
    [
        (None, None, [1, 2, 3, None]),
        (None, 2, [1, 2]),
        (2, None, [3]),
        (1, 2, [2]),
        (2, 2, []),
    ],
)
def test_time_range_excludes_start_and_includes_end(spark, after, until, kept):
    df = make_df(
        spark,
        {"n": "int", "t": hotel.TIME},
        [(n, n and day(n)) for n in (1, 2, 3, None)],
    )
    time_range = TimeRange("t", after and day(after), until and day(until))
    assert [row.n for row in time_range.select(df).collect()] == kept


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**17)), min_size=20
    )
)
@example([(201, 200), (-201, 200), (5 * 10**15 - 1, 10**18), (0, 7)])
def test_ratios_round_exactly_half_away_from_zero(spark, pairs):
    def expected_ratio(n, d):
        return (
            Decimal(int(Fraction(abs(n), d) * 100 + Fraction(1, 2))).copy_sign(n) / 100
        )

    df = make_df(spark, {"n": "bigint", "d": "bigint"}, pairs)
    ratios_df = df.select(rounded_ratio("n", "d", 20, 2))
    assert [row[0] for row in ratios_df.collect()] == [
        expected_ratio(*pair) for pair in pairs
    ]


def test_percentage_is_null_for_zero_denominator(spark):
    assert column(spark, "int", [0, 3], percentage("1", "x", 3)) == [
        None,
        Decimal("33.333"),
    ]
