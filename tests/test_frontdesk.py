"""Tests for source table maintenance jobs and random sampling."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import cycle

import pytest

from innstar import cli, hotel
from innstar.bookings import current_states
from innstar.frontdesk import opening
from innstar.frontdesk.desk import FrontDesk
from innstar.frontdesk.draws import assign_weighted_category, sample_exact_share
from innstar.frontdesk.edits import adjust_prices
from innstar.frontdesk.settlement import bill_stays, settle
from innstar.operators.sampling import assign_by_weight, mark_exact_sample
from innstar.plans.stage import Stage
from innstar.sources.feeds import FeedFolder
from innstar.sources.tables import TableSet
from tests.postings import collect_amounts, room
from tests.support import query_duckdb, to_multiset, day, write_feed_file, make_df


def test_settlement_is_idempotent(spark, awkward_dir):
    feeds = FeedFolder(spark, awkward_dir)
    arrivals_df = feeds.valid(hotel.ARRIVALS)
    settled_df = settle(current_states(feeds), arrivals_df, day(900))
    assert to_multiset(settle(settled_df, arrivals_df, day(901))) == to_multiset(
        settled_df
    )


def write_arrival(feeds, arrival_id, nights):
    booking_id = f"b{arrival_id}"
    timestamps = (day(1), day(1))
    write_feed_file(
        feeds.path, hotel.BOOKING_STATES, [(booking_id, "waiting", nights, *timestamps)]
    )
    write_feed_file(
        feeds.path,
        hotel.BOOKINGS,
        [("g", "r1", *[day(2).date()] * 2, "", booking_id, *timestamps)],
    )
    write_feed_file(feeds.path, hotel.ARRIVALS, [(arrival_id, booking_id, 0, 0, 5)])


def test_each_bill_is_posted_once_with_declared_schema(spark, feeds, root):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    for arrival_id, nights in enumerate([1, 2, 10**9], start=1):
        write_arrival(feeds, arrival_id, nights)
        assert bill_stays(spark, feeds.path, root).count() == arrival_id
    billing_tables = TableSet(spark, root, "billing")
    stays_df, revenue_df = (
        billing_tables.read_appended(table.name)
        for table in (hotel.STAYS, hotel.REVENUE)
    )
    assert dict(stays_df.dtypes) == hotel.STAYS.columns
    assert dict(revenue_df.dtypes) == hotel.REVENUE.columns
    assert to_multiset(stays_df.select("booking_id", "total_paid")) == to_multiset(
        [("b1", 100), ("b2", 200)]
    )
    assert collect_amounts(revenue_df) == [100, 200]
    quarantined_df = billing_tables.read_appended("revenue_fact_quarantine").select(
        "amount", "reason"
    )
    assert to_multiset(quarantined_df) == to_multiset([(10**11, "amount:overflow")])


def test_price_overflow_is_quarantined_and_previous_price_is_kept(spark, feeds, root):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1), room("r2", 1)])
    deltas = {1: Decimal(5), 2: Decimal(10**10 - 1)}
    requests = [
        (n, hotel.ROOMS.name, f"r{n}", None, None, deltas[n], day(2)) for n in deltas
    ]
    write_feed_file(feeds.path, hotel.CHANGE_REQUESTS, requests)
    adjust_prices(spark, feeds.path, root)
    price_tables = TableSet(spark, root, "prices")
    stored_df = price_tables.read(hotel.ROOMS.name)
    assert stored_df.dtypes == list(hotel.ROOMS.columns.items())
    assert {row[0]: row.current_price for row in stored_df.collect()} == {
        "r1": 105,
        "r2": 100,
    }
    assert (
        price_tables.read("room_category_dim_quarantine").first().current_price
        == 10**10 + 99
    )


def test_front_desk_rerun_does_not_duplicate_changes_or_bills(spark, feeds, root):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    request = (1, hotel.ROOMS.name, "r1", None, None, Decimal(10), day(2))
    write_feed_file(feeds.path, hotel.CHANGE_REQUESTS, [request])
    desk = FrontDesk(spark, feeds.path, root=root)
    stage = Stage(spark, root)
    for arrival_id in (1, 2):
        write_arrival(feeds, arrival_id, nights=arrival_id)
        cli.main(["desk", feeds.path, root, f"--run-time={day(3)}"])
        stage.load(desk, [hotel.REVENUE], day(3), by_delivery=True)
    assert collect_amounts(stage.read(hotel.REVENUE)) == [110, 220]
    assert to_multiset(desk.read(hotel.ROOMS).select("current_price")) == to_multiset(
        [(100,), (110,)]
    )
    assert desk.read(hotel.BOOKING_STATES).filter("status = 'checked_in'").count() == 2


def test_seeds_tables_from_standard_price_lists(spark, root):
    tables = TableSet(spark, root, "opening_lists")
    opening.seed(tables, opening.build_standard_price_lists(spark))
    for table, expected_count in ((hotel.ROOMS, 8), (hotel.MAINTENANCE_TYPES, 9)):
        df = tables.read(table.name)
        assert df.dtypes == list(table.columns.items())
        assert (
            df.filter(table.is_valid).select(table.key).distinct().count()
            == expected_count
        )


def test_samples_exact_fraction_of_waiting_bookings_uniformly(spark, data_dir):
    feed_dir = str(data_dir / "sf0.1")
    rows = sample_exact_share(spark, feed_dir).collect()
    waiting_sql = """
        SELECT booking_id, expected_length_of_stay FROM current_states WHERE status = 'waiting'"""
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query_duckdb(feed_dir, waiting_sql)
    )
    assert sum(row.chosen for row in rows) == round(0.8 * len(rows))
    groups = defaultdict(list)
    for row in rows:
        groups[row.expected_length_of_stay].append(row.chosen)
        groups[row.booking_id[0]].append(row.chosen)
    for group in groups.values():
        assert abs(sum(group) - 0.8 * len(group)) <= 2.5 * math.sqrt(len(group)) + 2


def test_sample_depends_on_seed_but_not_row_order(spark, without_coalescing):
    def collect_sample(df, seed):
        return to_multiset(mark_exact_sample(df, "id", seed, size=40).filter("chosen"))

    baseline = collect_sample(spark.range(100), seed=1)
    assert len(baseline) == 40
    assert (
        baseline
        == collect_sample(spark.range(99, -1, -1, 3), seed=1)
        != collect_sample(spark.range(100), seed=2)
    )


@pytest.mark.parametrize(
    "rows, share, size", [(0, 0.8, 0), (1, 0.8, 1), (5, 0.3, 2), (7, 0.0, 0)]
)
def test_sample_size_is_rounded_to_nearest_integer(spark, rows, share, size):
    assert (
        mark_exact_sample(spark.range(rows), "id", 1, share=share)
        .filter("chosen")
        .count()
        == size
    )


def test_categories_are_assigned_in_proportion_to_their_weights(spark, data_dir):
    feed_dir = str(data_dir / "sf0.1")
    rows = assign_weighted_category(spark, feed_dir).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        query_duckdb(feed_dir, "SELECT booking_id FROM current_states")
    )
    active_rooms_sql = "SELECT category_name, room_category_id FROM current_rooms WHERE is_active_in_source"
    category_ids = [key for _, key in sorted(query_duckdb(feed_dir, active_rooms_sql))]
    weights = dict(zip(category_ids, cycle([3, 3, 1.5, 4, 4, 4, 4, 2])))
    counts = Counter(row.room_category_id for row in rows)
    assert counts.keys() == weights.keys()
    for key, weight in weights.items():
        expected = len(rows) * weight / sum(weights.values())
        assert abs(counts[key] - expected) <= 5 * math.sqrt(expected) + 3


@pytest.mark.parametrize(
    "shares", [[0.996, 0.004], [1 / 300] * 300, [1e9, 3e9, 1e-9], [1e308] * 2]
)
def test_weighted_assignment_handles_extreme_weights(spark, shares):
    weights_df = make_df(spark, {"name": "int", "weight": "double"}, enumerate(shares))
    assigned_df = assign_by_weight(
        spark.range(100_000), "id", weights_df, "name", seed=1
    )
    counts = Counter(dict(assigned_df.groupBy("name").count().collect()))
    assert counts.total() == 100_000 and None not in counts
    for category, weight in enumerate(shares):
        expected = 100_000 / sum(other_weight / weight for other_weight in shares)
        assert abs(counts[category] - expected) <= 5 * math.sqrt(expected) + 3


def test_weighted_assignment_is_deterministic_per_key(spark):
    schema = {"name": "string", "weight": "double"}
    weights_df = make_df(spark, schema, [("a", 1.0), ("b", 0.25), ("never", 0.0)])
    all_assignments = to_multiset(
        assign_by_weight(spark.range(500), "id", weights_df, "name", seed=1)
    )
    assert (
        to_multiset(
            assign_by_weight(spark.range(0, 500, 7), "id", weights_df, "name", seed=1)
        )
        <= all_assignments
    )
    assert {category for _, category in all_assignments} == {"a", "b"}
    unassigned_df = assign_by_weight(
        spark.range(1), "id", weights_df.filter("false"), "name", seed=1
    )
    assert to_multiset(unassigned_df) == to_multiset([(0, None)])
