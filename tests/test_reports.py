"""Tests for reports that are approximate or cannot be expressed in plain SQL."""

import random
from collections import Counter, defaultdict

import pytest

from innstar import hotel
from innstar.operators.components import component_roots
from innstar.reports.headcount import (
    GuestSketches,
    approx_active_guests,
    guest_identity_clusters,
)
from innstar.reports.rooms import approx_bill_quantiles
from innstar.sources.feeds import FeedFolder
from tests.row_by_row import connected_components, read, valid
from tests.support import query_duckdb, to_multiset, day, write_feed_file, make_df

EXACT_GUEST_COUNTS_SQL = """
    SELECT period, count(*), count(DISTINCT guest_id)
    FROM (
        SELECT guest_id,
            unnest([strftime(created_at, '%Y-%m'), strftime(created_at, '%Y'), 'all']) AS period
        FROM valid_bookings)
    GROUP BY period"""


@pytest.fixture(params=["sf0.1", "awkward"])
def folder(request, data_dir, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


def assert_close_to_exact_counts(estimates_df, source_dir):
    exact_counts = {
        period: counts
        for period, *counts in query_duckdb(source_dir, EXACT_GUEST_COUNTS_SQL)
    }
    rows = estimates_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (period, n) for period, (n, _) in exact_counts.items()
    )
    for period, _, estimated_guests in rows:
        assert abs(estimated_guests - exact_counts[period][1]) <= max(
            2, 0.02 * exact_counts[period][1]
        )


def test_approx_guest_counts_are_within_tolerance(spark, folder):
    assert_close_to_exact_counts(approx_active_guests(spark, folder), folder)


def test_sketch_updates_are_incremental_and_idempotent(spark, sample_dir, root):
    bookings_df = FeedFolder(spark, sample_dir).valid(hotel.BOOKINGS)
    sketches = GuestSketches(spark, root)
    for run in (1, 2, 2):
        sketches.add(bookings_df.filter(f"(booking_id < '8') = {run == 1}"), run)
    assert_close_to_exact_counts(sketches.estimates(), sample_dir)


def test_persisted_sketches_ingest_each_booking_file_once(spark, feeds, root):
    for guests, expected in ((["a"], 1), (["b"], 2), ([], 2)):
        rows = [
            (guest, "r", *[day(2).date()] * 2, "", "b", day(1), day(1))
            for guest in guests
        ]
        write_feed_file(feeds.path, hotel.BOOKINGS, rows)
        estimates_df = approx_active_guests(spark, feeds.path, root)
        assert to_multiset(estimates_df.filter("period = 'all'")) == to_multiset(
            [("all", expected, expected)]
        )


def test_bill_quantiles_are_within_rank_tolerance(spark, folder):
    bills_by_room = defaultdict(list)
    bills_sql = """
        SELECT room_category_id, total_paid
        FROM valid_stays JOIN latest_bookings USING (booking_id)"""
    for room, amount in query_duckdb(folder, bills_sql):
        bills_by_room[room].append(amount)
    rows = approx_bill_quantiles(spark, folder).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (room, percentile, len(bills))
        for room, bills in bills_by_room.items()
        for percentile in (50, 90, 99)
    )
    for room, percentile, stay_count, estimate in rows:
        assert estimate in bills_by_room[room]
        assert (
            sum(bill < estimate for bill in bills_by_room[room])
            <= (percentile + 0.5) / 100 * stay_count
        )
        assert (
            sum(bill <= estimate for bill in bills_by_room[room])
            >= (percentile - 0.5) / 100 * stay_count
        )


def test_connected_components_on_chain_star_and_random_graphs(spark, at_either_size):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(800, 1100)),
        *((rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)),
    ]
    roots_df = component_roots(
        make_df(spark, {"a": "int", "b": "int"}, [*edges, *edges[:9], (5, None)])
    )
    assert to_multiset(roots_df) == to_multiset(
        pair for pair in connected_components(edges).items() if pair[0] != pair[1]
    )


def test_guest_ids_are_clustered_by_identity(spark, folder):
    first_id_by_identity, edges = {}, []
    for row in valid(hotel.GUESTS, read(folder, hotel.GUESTS)):
        names = [
            row[column].strip(" ").lower() for column in ("first_name", "last_name")
        ]
        identity = (*names, row["date_of_birth"]) if all(names) else row["guest_id"]
        edges.append(
            (
                row["guest_id"],
                first_id_by_identity.setdefault(identity, row["guest_id"]),
            )
        )
    cluster_by_guest = connected_components(edges)
    cluster_sizes = Counter(cluster_by_guest.values())
    assert max(cluster_sizes.values()) > 2
    assert to_multiset(guest_identity_clusters(spark, folder)) == to_multiset(
        (guest_id, cluster_id, cluster_sizes[cluster_id])
        for guest_id, cluster_id in cluster_by_guest.items()
    )
