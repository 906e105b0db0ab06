"""Test that streams match batch results for any micro-batch split and recover from crashes."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from innstar import hotel
from innstar.operators.scd2 import format_versions
from innstar.plain_sql import plain_sql
from innstar.plans.drills import Interrupted
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import LoadLog
from innstar.streaming import live_tables, loads
from tests.postings import collect_amounts, make_posting, room
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    to_multiset,
    day,
    write_feed_file,
)

# Maps each query to its job factory and a function that formats the job's table as query output.
JOBS = {
    loads.stream_to_stage: (
        lambda feeds, root: loads.StageStream(feeds, root, hotel.EXPENSES),
        lambda df: df.drop("run_time"),
    ),
    loads.stream_booking_status: (
        lambda feeds, root: loads.LatestStateStream(feeds, root, hotel.BOOKING_STATES),
        lambda df: df,
    ),
    loads.stream_guest_history: (
        lambda feeds, root: loads.HistoryStream(feeds, root, hotel.GUESTS),
        lambda df: format_versions(df, hotel.GUESTS),
    ),
    live_tables.stream_daily_revenue: (live_tables.DailyRevenueStream, lambda df: df),
    live_tables.stream_stay_booking_match: (
        live_tables.StayBookingStream,
        lambda df: df,
    ),
}


def drain_with_crashes(make_job, monkeypatch):
    """Process one file per batch, crashing the second batch before and then after its commit."""
    original_record = LoadLog.record
    table_name = make_job().table.name
    for crash_after_commit in (False, True):

        def record_with_crash(log, load):
            should_crash = (load.table_name, load.run_number, load.status) == (
                table_name,
                2,
                "success",
            )
            if crash_after_commit or not should_crash:
                original_record(log, load)
            if should_crash:
                raise Interrupted("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(LoadLog, "record", record_with_crash)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                make_job().drain(files_per_batch=1)
    job = make_job()
    job.drain(files_per_batch=1)
    assert list(job.table.log.successes(table_name)) == [1, 2, 3]
    return job


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_resumed_streams_apply_each_row_exactly_once(
    spark, awkward_dir, root, monkeypatch, query
):
    make_job, format_output = JOBS[query]
    job = drain_with_crashes(
        lambda: make_job(FeedFolder(spark, awkward_dir), root), monkeypatch
    )
    assert_matches_sql(format_output(job.read()), awkward_dir, plain_sql(query))


def test_resumed_fact_stream_loads_each_fact_exactly_once(
    spark, awkward_dir, root, monkeypatch
):
    feeds = FeedFolder(spark, awkward_dir)
    job = drain_with_crashes(
        lambda: loads.FactStream(feeds, root, hotel.BOOKINGS), monkeypatch
    )
    loaded_df = job.star().facts(hotel.BOOKINGS, "nationality", "current_price")
    assert to_multiset(
        loaded_df.select("booking_id", "nationality", "current_price")
    ) == to_multiset(
        query_duckdb(
            awkward_dir,
            "SELECT booking_id, nationality, current_price FROM loaded_bookings",
        )
    )
    unmatched_df = job.warehouse.unmatched(hotel.BOOKINGS)
    assert (
        loaded_df.count() + unmatched_df.count() == feeds.valid(hotel.BOOKINGS).count()
    )


def test_running_fact_stream_merges_pending_dimension_rows_first(feeds, root):
    job = loads.FactStream(feeds, root, hotel.REVENUE)
    job.drain()
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    job.drain()
    assert job.warehouse.read(hotel.ROOMS).count() == 1
    query = job.start(every="200 milliseconds")
    try:
        write_feed_file(feeds.path, hotel.ROOMS, [room("r2", 3)])
        write_feed_file(
            feeds.path,
            hotel.REVENUE,
            [make_posting(1, 2), make_posting(2, 4, key="r2")],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_amounts(job.read()) == [1, 2]


def test_incremental_join_scans_each_stored_side_once(spark, feeds, root, as_if_large):
    def make_booking(number):
        return "g", "r", day(1).date(), day(2).date(), "", f"b{number}", day(1), day(1)

    def make_stay(number):
        return f"b{number}", 0, 0, 5, 0, 1, day(3), day(3)

    def get_records_read():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        metrics = (
            spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
        )
        return metrics.metricRegistry().counter("recordsRead").getCount()

    job = live_tables.StayBookingStream(feeds, root)
    history_size = 5000
    write_feed_file(feeds.path, hotel.BOOKINGS, map(make_booking, range(history_size)))
    write_feed_file(feeds.path, hotel.STAYS, map(make_stay, range(1, history_size + 1)))
    job.drain()
    write_feed_file(
        feeds.path, hotel.BOOKINGS, [make_booking(7), make_booking(history_size)]
    )
    write_feed_file(feeds.path, hotel.STAYS, [make_stay(0), make_stay(7)])
    records_read_before = get_records_read()
    joined_df = job.drain()
    assert (
        2 * history_size
        <= get_records_read() - records_read_before
        < 2.1 * history_size
    )
    assert to_multiset(joined_df.select("booking_id")) == to_multiset(
        (f"b{n}",) for n in range(history_size + 1)
    )


def test_checkpoint_out_of_sync_with_table_raises(feeds, root):
    job = loads.LatestStateStream(feeds, root, hotel.BOOKING_STATES)
    job.apply(feeds.read(hotel.BOOKING_STATES), run_number=5)
    with pytest.raises(StreamingQueryException, match="checkpoint is at batch 0"):
        job.drain()


def test_missing_feed_raises(feeds):
    with pytest.raises(FileNotFoundError):
        replace(feeds, path=f"{feeds.path}/mistyped").stream(hotel.REVENUE)
