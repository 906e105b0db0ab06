"""Tests that loads and refreshes avoid redundant table scans. All test data is synthetic."""

import re
from datetime import date

import pytest

from innstar import hotel
from innstar.operators.validation import with_reason
from innstar.plans.queries import backfill_missed_rows, build_warehouse
from innstar.plans.stage import Stage
from tests.postings import TABLES, collect_amounts, make_posting, room
from tests.support import to_multiset, day, write_feed_file, physical_plan


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    return build_warehouse(spark, awkward_dir, hotel.FEEDS)


def test_incremental_load_validates_without_rescanning_source(
    spark, feeds, root, at_either_size, monkeypatch
):
    stage, validated_files = Stage(spark, root), []

    def with_reason_spy(df, *args):
        validated_files.extend(df.inputFiles())
        return with_reason(df, *args)

    first_batch = [
        make_posting(1, 2),
        make_posting(1, 2),
        make_posting(2, 2, key=None),
        make_posting(3, 2, key=""),
    ]
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    write_feed_file(feeds.path, hotel.REVENUE, first_batch)
    stage.load(feeds, TABLES, day(3), by_delivery=True)
    write_feed_file(
        feeds.path,
        hotel.REVENUE,
        [*first_batch[1:3], make_posting(4, 3), make_posting(4, 3)],
    )
    monkeypatch.setattr("innstar.plans.stage.with_reason", with_reason_spy)
    rooms_load, _ = stage.load(feeds, TABLES, day(4), by_delivery=True)
    assert rooms_load.records_processed == 0
    assert collect_amounts(stage.read(hotel.REVENUE)) == [1, 1, 1, 4, 4]
    quarantined_df = (
        stage.table(hotel.REVENUE).quarantine().select("room_category_id", "run_number")
    )
    assert to_multiset(quarantined_df) == to_multiset([(None, 1), ("", 1), (None, 2)])
    assert validated_files and not any(feeds.path in file for file in validated_files)


def test_backfill_totals_scan_only_quarantine_partitions(spark, feeds):
    late_room = (*room("r2", 1)[:-1], day(600))
    on_time_rows = [
        make_posting(1, 2),
        make_posting(2, 2, key="r2"),
        make_posting(3, 2, key=None),
    ]
    late_rows = [
        make_posting(4, 2, 600),
        make_posting(4, 2, 600),
        make_posting(-5, 2, 600),
        make_posting(6, None, 600),
    ]
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1), late_room])
    write_feed_file(feeds.path, hotel.REVENUE, [*on_time_rows, *late_rows])
    result_df = backfill_missed_rows(spark, feeds.path)
    expected_counts = {hotel.ROOMS: (1, 1, 0, 2, 0), hotel.REVENUE: (4, 2, 1, 4, 3)}
    plan = physical_plan(result_df)
    assert plan.count("Exchange") == 1
    assert len(re.findall(r"PartitionFilters: \[[^]]*quarantined", plan)) == len(
        expected_counts
    )
    assert to_multiset(result_df) == to_multiset(
        (t.name, *expected_counts.get(t, [0] * 5)) for t in hotel.FEEDS
    )
