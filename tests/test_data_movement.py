"""Tests that loads avoid unnecessary shuffles and writes. All data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from innstar import hotel
from innstar.frontdesk import edits, settlement
from innstar.frontdesk.desk import FrontDesk
from innstar.operators.validation import with_reason
from innstar.plans.stage import Stage
from innstar.session import BROADCAST_INDEX_BYTES, SMALL_INPUT_BYTES
from tests.postings import collect_amounts, make_posting, room
from tests.support import (
    LARGE_INPUT_CONFIG,
    to_multiset,
    day,
    write_feed_file,
    physical_plan,
    settings,
)


def make_guest(guest_id):
    return (
        guest_id,
        "Ann",
        "Lee",
        "F",
        day(-9000).date(),
        "Dutch",
        "Peru",
        True,
        day(1),
        day(1),
    )


def make_booking(booking_id, guest_id):
    return (
        guest_id,
        "r1",
        day(2).date(),
        day(3).date(),
        "leisure",
        booking_id,
        day(2),
        day(2),
    )


def spy_on_row_counts(monkeypatch, module, func_name, arg_positions) -> list[int]:
    """Patch a function to record the row counts of selected arguments in the returned list."""
    original_func = getattr(module, func_name)
    row_counts = []

    def spy(*args):
        row_counts.extend(args[position].count() for position in arg_positions)
        return original_func(*args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


@pytest.mark.parametrize(
    ("broadcast_bytes", "shuffles_rows"), [(10_000, False), (0, True)]
)
def test_validation_avoids_shuffle_when_orphan_keys_fit_in_broadcast(
    spark, feeds, broadcast_bytes, shuffles_rows
):
    keys = [f"r{i}" for i in range(3000)]
    write_feed_file(
        feeds.path, hotel.ROOMS, [room(key, 1) for key in [*keys, "r1", None]]
    )
    write_feed_file(
        feeds.path,
        hotel.REVENUE,
        [make_posting(1, 2, key=key) for key in [*keys, "x", "x", None]],
    )
    limits = {
        SMALL_INPUT_BYTES.name: "5000",
        BROADCAST_INDEX_BYTES.name: str(broadcast_bytes),
    }
    with settings(spark, LARGE_INPUT_CONFIG | limits):
        parents = {hotel.ROOMS.key: feeds.read(hotel.ROOMS)}
        validated_df = with_reason(feeds.read(hotel.REVENUE), hotel.REVENUE, parents)
        assert (
            "Exchange hashpartitioning" in physical_plan(validated_df)
        ) == shuffles_rows
        assert to_multiset(validated_df.select("reason")) == {
            (None,): 3000,
            ("room_category_id:orphan",): 2,
            ("room_category_id:orphan,room_category_id:null",): 1,
        }


def test_front_desk_processes_only_affected_guests_and_bookings(
    spark, feeds, root, as_if_large, monkeypatch
):
    ids = range(50)
    states = [(f"b{n}", "waiting", 2, day(1), day(1)) for n in ids]
    states += [(f"b{n}", "checked_in", 2, day(2), day(2)) for n in ids[2:]]
    request = (1, hotel.GUESTS.name, "g7", "Kim", None, None, day(2))
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    write_feed_file(feeds.path, hotel.GUESTS, [make_guest(f"g{n}") for n in ids])
    write_feed_file(
        feeds.path, hotel.BOOKINGS, [make_booking(f"b{n}", f"g{n}") for n in ids]
    )
    write_feed_file(feeds.path, hotel.BOOKING_STATES, states)
    write_feed_file(
        feeds.path, hotel.ARRIVALS, [(1, "b1", 0, 0, 5), (2, "b2", 0, 0, 5)]
    )
    write_feed_file(feeds.path, hotel.CHANGE_REQUESTS, [request])
    guest_counts = spy_on_row_counts(monkeypatch, edits, "patched_guests", [0])
    state_and_booking_counts = spy_on_row_counts(
        monkeypatch, settlement, "bill", [1, 2]
    )
    desk = FrontDesk(spark, feeds.path, root=root)
    desk.work(day(3))
    assert (guest_counts, state_and_booking_counts) == ([1], [2, 2])
    renamed_df, settled_df = map(
        desk.ledger.read, (hotel.GUESTS.name, hotel.BOOKING_STATES.name)
    )
    assert to_multiset(renamed_df.select("guest_id", "last_name")) == to_multiset(
        [("g7", "Kim")]
    )
    assert to_multiset(settled_df.select("booking_id", "status")) == to_multiset(
        [("b0", "cancelled"), ("b1", "checked_in")]
    )
    assert collect_amounts(desk.read(hotel.REVENUE)) == [200]


@pytest.mark.parametrize(
    ("config", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_tables_use_zstd_unless_session_overrides_codec(
    spark, feeds, root, config, codec
):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    with settings(spark, config):
        Stage(spark, root).load(feeds, [hotel.ROOMS], day(2))
    files = Path(root, "stage", hotel.ROOMS.name).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {codec}
