"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from innstar import hotel
from innstar.models.cancellation import cancellation_model
from innstar.models.forecast import occupancy_forecast
from innstar.models.segments import guest_segments, with_segment
from tests.row_by_row import read
from tests.support import query_duckdb, to_multiset, day, write_feed_file

GUEST_TOTALS_SQL = """
    SELECT guest_id, count(*), sum(total_nights), sum(total_paid)
    FROM valid_stays JOIN latest_bookings USING (booking_id)
    GROUP BY guest_id"""
LATER_BOOKINGS_SQL = """
    SELECT booking_id, checkin_date - created_at::DATE
    FROM latest_bookings WHERE created_at >= '2025-07-01'"""
DEMAND_SQL = """
    SELECT room_category_id, full_date, count(*)
    FROM valid_bookings
    SEMI JOIN room_category_dim USING (room_category_id)
    JOIN calendar ON full_date BETWEEN checkin_date AND checkout_date
    WHERE full_date BETWEEN '2024-01-01' AND '2025-09-28'
    GROUP BY ALL"""


@pytest.fixture(scope="module")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_cancellation_model_auc_beats_lead_time_baseline(spark, large_dir):
    rows = cancellation_model(spark, large_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query_duckdb(large_dir, LATER_BOOKINGS_SQL)
    )
    statuses = dict(
        query_duckdb(large_dir, "SELECT booking_id, status FROM delivered_states")
    )
    labeled_rows = [
        row
        for row in rows
        if statuses.get(row.booking_id) in ("cancelled", "checked_in")
    ]
    labels = [statuses[row.booking_id] == "cancelled" for row in labeled_rows]
    model_auc = roc_auc([row.cancel_probability for row in labeled_rows], labels)
    assert model_auc > roc_auc([row.lead_days for row in labeled_rows], labels) + 0.02


def test_holdout_labels_do_not_leak_into_cancellation_scores(spark, awkward_dir, feeds):
    before = cancellation_model(spark, awkward_dir).collect()
    assert to_multiset(row[:2] for row in before) == to_multiset(
        query_duckdb(awkward_dir, LATER_BOOKINGS_SQL)
    )
    assert all(0 < row.cancel_probability < 1 for row in before)
    for table in (hotel.BOOKINGS, hotel.BOOKING_STATES):
        write_feed_file(
            feeds.path, table, (row.values() for row in read(awkward_dir, table))
        )
    cancellations = [
        (row.booking_id, "cancelled", 1, day(9000), day(9000)) for row in before
    ]
    write_feed_file(feeds.path, hotel.BOOKING_STATES, cancellations)
    after = {row[0]: row[2] for row in cancellation_model(spark, feeds.path).collect()}
    assert after == pytest.approx({row[0]: row[2] for row in before}, abs=1e-6)


def test_cancel_probability_is_half_without_training_data(spark, feeds):
    booking = (
        "g",
        "r",
        date(2026, 1, 1),
        date(2026, 1, 2),
        "",
        "b",
        day(700),
        day(700),
    )
    write_feed_file(feeds.path, hotel.BOOKINGS, [booking])
    assert cancellation_model(
        spark, feeds.path
    ).first().cancel_probability == pytest.approx(0.5)


def forecast_and_demand(spark, source_dir):
    rows = occupancy_forecast(spark, source_dir).collect()
    demand = {
        (room, stay_date): count
        for room, stay_date, count in query_duckdb(source_dir, DEMAND_SQL)
    }
    rooms = {room for room, stay_date in demand if stay_date < date(2025, 9, 1)}
    expected_keys = [
        (room, date(2025, 9, day_of_month))
        for room in rooms
        for day_of_month in range(1, 29)
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, demand.get(key, 0)) for key in expected_keys
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    return rows, demand


def test_forecast_beats_four_week_mean_baseline(spark, large_dir):
    rows, demand = forecast_and_demand(spark, large_dir)

    def trailing_mean(room):
        return np.mean(
            [
                demand.get((room, date(2025, 8, day_of_month)), 0)
                for day_of_month in range(4, 32)
            ]
        )

    forecast_mae = np.mean([abs(row.forecast - row.actual) for row in rows])
    assert forecast_mae < np.mean(
        [abs(trailing_mean(row.room_category_id) - row.actual) for row in rows]
    )


def test_future_demand_does_not_leak_into_forecast(spark, awkward_dir, feeds):
    before, _ = forecast_and_demand(spark, awkward_dir)
    for table in (hotel.BOOKINGS, hotel.ROOMS):
        write_feed_file(
            feeds.path, table, (row.values() for row in read(awkward_dir, table))
        )
    holdout_booking = (
        "g",
        "r0",
        date(2025, 9, 1),
        date(2025, 9, 20),
        "",
        "b",
        day(1),
        day(1),
    )
    write_feed_file(feeds.path, hotel.BOOKINGS, [holdout_booking] * 500)
    after, _ = forecast_and_demand(spark, feeds.path)
    assert {row[:2]: row[3] for row in after} == pytest.approx(
        {row[:2]: row[3] for row in before}
    )


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, large_dir):
    rows = guest_segments(spark, large_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        query_duckdb(large_dir, GUEST_TOTALS_SQL)
    )
    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_kmeans_inertia(rng):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(150):
            centroids = compute_centroids(squared_distances(centroids).argmin(axis=1))
        return squared_distances(centroids).min(axis=1).sum()

    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3, 4}
    model_distances = squared_distances(compute_centroids(segments))
    assert (model_distances.argmin(axis=1) == segments).mean() >= 0.98
    best_inertia = min(
        compute_kmeans_inertia(np.random.default_rng(seed)) for seed in range(10)
    )
    assert model_distances[np.arange(len(rows)), segments].sum() <= 1.1 * best_inertia


def test_near_identical_points_leave_no_segment_empty(spark):
    guests_df = spark.range(1230).selectExpr(
        "1 AS stays", "if(id < 1200, 1000 + id / 100, 0) AS paid"
    )
    sizes_df = (
        with_segment(guests_df, ["stays", "paid"], segments=5)
        .groupBy("segment")
        .count()
    )
    unpaid_size, *other_sizes = (size for _, size in sorted(sizes_df.collect()))
    assert unpaid_size == 30 and len(other_sizes) == 4 and min(other_sizes) > 250


def test_segmentation_handles_few_or_no_guests(spark, awkward_dir, feeds):
    rows = guest_segments(spark, awkward_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        query_duckdb(awkward_dir, GUEST_TOTALS_SQL)
    )
    assert {row.segment for row in rows} <= {0, 1, 2, 3, 4}
    assert guest_segments(spark, feeds.path).isEmpty()
    write_feed_file(
        feeds.path,
        hotel.BOOKINGS,
        [("g", "r", date.min, date.min, "", "b", day(1), day(1))],
    )
    write_feed_file(feeds.path, hotel.STAYS, [("b", 0, 0, 5, 0, 0, day(1), day(1))])
    assert to_multiset(guest_segments(spark, feeds.path)) == to_multiset(
        [("g", 1, 0, 0, 0)]
    )
