"""Tests for table specs, row validation and staging loads."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from innstar import hotel
from innstar.audits.integrity import quarantine_summary
from innstar.audits.quality import store_typed_lines
from innstar.functions.clock import TimeRange
from innstar.operators.run_log import count_runs_since_watermark
from innstar.operators.validation import with_reason
from innstar.plans.backfill import backfill
from innstar.plans.stage import Stage
from innstar.plans.warehouse import Warehouse
from innstar.sources.load_log import LoadLog
from innstar.specs import parents_of
from tests import row_by_row
from tests.postings import TABLES, collect_amounts, make_posting, room
from tests.support import to_multiset, day, write_feed_file, make_df, physical_plan


@pytest.mark.parametrize(
    "mistake",
    [
        {"key": "no_such_column"},
        {"non_negative": ("no_such_column",)},
        {"changed_at": "category_name"},
        {"attributes": ()},
        {"name": "rooms; --"},
        {"columns": {**hotel.ROOMS.columns, "reason": "string"}},
    ],
)
def test_invalid_table_spec_is_rejected(mistake):
    with pytest.raises(ValueError):
        replace(hotel.ROOMS, **mistake)


def test_table_spec_supports_custom_validation_rules(spark):
    table = replace(hotel.REVENUE, rules={"implausible": "amount < 1000"})
    df = make_df(
        spark,
        table,
        [make_posting(0, 1), make_posting(1000, 1), make_posting(-1, None, 1)],
    )
    reasons = [row.reason for row in with_reason(df, table).collect()]
    assert reasons == [None, "implausible", "amount:negative,created_at:null"]
    assert collect_amounts(df.filter(table.is_valid)) == [0]


def test_validation_and_time_filters_are_pushed_down(feeds):
    valid_df = feeds.valid(hotel.REVENUE, TimeRange("created_at", day(1)))
    leaves = valid_df._jdf.queryExecution().executedPlan().collectLeaves()
    scan = leaves.head().verboseStringWithOperatorId()
    assert "GreaterThan(created_at" in scan and "GreaterThanOrEqual(amount" in scan
    assert "load_dttm" not in physical_plan(valid_df.select("amount"))


def test_every_input_row_is_staged_or_quarantined(spark, feeds, root):
    write_feed_file(
        feeds.path,
        hotel.ROOMS,
        [room("r1", 1), room("r1", 2), room("gone", 1, active=None)],
    )
    rows = [
        make_posting(1, 1),
        make_posting(1, 1),
        make_posting(2, 1, key="gone"),
        make_posting(-3, 1),
    ]
    write_feed_file(
        feeds.path,
        hotel.REVENUE,
        [*rows, make_posting(-4, 1, key="R1"), make_posting(5, 1, key=None)],
    )
    stage = Stage(spark, root)
    (load,) = stage.load(feeds, [hotel.REVENUE], day(9))
    assert collect_amounts(stage.read(hotel.REVENUE)) == [1, 1, 2]
    assert to_multiset(
        stage.table(hotel.REVENUE).quarantine().select("amount", "reason")
    ) == to_multiset(
        [
            (-3, "amount:negative"),
            (-4, "room_category_id:orphan,amount:negative"),
            (5, "room_category_id:orphan,room_category_id:null"),
        ]
    )
    assert load.records_processed == 4


@pytest.mark.parametrize("by_delivery, staged", [(False, [1, 3]), (True, [1, 2, 3])])
def test_only_delivery_time_watermark_captures_late_arriving_rows(
    spark, feeds, root, by_delivery, staged
):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    write_feed_file(
        feeds.path,
        hotel.REVENUE,
        [make_posting(1, 2), make_posting(2, 1, delivered=3), make_posting(3, 3)],
    )
    stage = Stage(spark, root)
    for cutoff in (day(2), None, None):
        source = replace(feeds, delivered_by=cutoff)
        stage.load(source, [hotel.REVENUE], day(9), cutoff, by_delivery)
    assert collect_amounts(stage.read(hotel.REVENUE)) == staged
    with pytest.raises(ValueError, match="has been staged by"):
        stage.load(feeds, [hotel.REVENUE], day(9), by_delivery=not by_delivery)


@pytest.mark.parametrize("until", [None, day(2)])
def test_additional_file_in_same_delivery_hour_is_staged_exactly_once(
    spark, feeds, root, until
):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    stage = Stage(spark, root)
    for batch in (
        [make_posting(1, 2), make_posting(-1, 2)],
        [make_posting(1, 2), make_posting(2, 2 - 1 / 24)],
        [],
    ):
        write_feed_file(feeds.path, hotel.REVENUE, batch)
        stage.load(feeds, [hotel.REVENUE], day(2.01), until, by_delivery=True)
    assert collect_amounts(stage.read(hotel.REVENUE)) == [1, 1, 2]
    assert collect_amounts(stage.table(hotel.REVENUE).quarantine()) == [-1]
    write_feed_file(feeds.path, hotel.REVENUE, [make_posting(3, 3)])
    (load,) = stage.load(feeds, [hotel.REVENUE], day(3), by_delivery=True)
    assert load.records_processed == 1 and list(load.open_runs) == [4]


def test_future_or_null_timestamps_do_not_stall_loads_or_duplicate_rows(
    spark, feeds, root
):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    bad_timestamp_rows = [
        make_posting(-1, 27_000, 1),
        make_posting(9, 27_000, 1),
        make_posting(-2, None, 1),
    ]
    stage = Stage(spark, root)
    runs = [
        (1, bad_timestamp_rows, None),
        (3, [make_posting(2, 2)], None),
        (5, [make_posting(4, 4)], day(5)),
    ]
    for run_day, batch, until in runs:
        write_feed_file(feeds.path, hotel.REVENUE, batch)
        (load,) = stage.load(feeds, [hotel.REVENUE], day(run_day), until)
        assert (load.watermark or day(0)) <= day(run_day)
    stage.load(feeds, [hotel.REVENUE], day(6))
    assert collect_amounts(stage.read(hotel.REVENUE)) == [2, 4, 9]
    assert collect_amounts(stage.table(hotel.REVENUE).quarantine()) == [-2, -1]


def test_backfill_recovers_each_row_once_for_next_warehouse_load(spark, feeds, root):
    stage = Stage(spark, root)
    warehouse = Warehouse(spark, root, TABLES)
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    orphans = [make_posting(2, 2, key="r2"), make_posting(7, 2, key="never")]
    write_feed_file(feeds.path, hotel.REVENUE, [make_posting(1, 2), *orphans])
    stage.load(feeds, TABLES, day(3), day(3))
    warehouse.load(stage)
    write_feed_file(feeds.path, hotel.ROOMS, [room("r2", 1)])
    write_feed_file(
        feeds.path,
        hotel.REVENUE,
        [make_posting(1, 2), make_posting(-3, 2), make_posting(4, 4)],
    )
    first_load, second_load = (
        backfill(stage, feeds, TABLES, day(5))[-1] for _ in range(2)
    )
    assert [
        first_load.counts[name] for name in ("missed", "recovered", "released")
    ] == [3, 2, 1]
    assert (second_load.counts["accepted"], second_load.watermark) == (0, day(3))
    stage.load(feeds, TABLES, day(6), day(6))
    warehouse.load(stage)
    assert collect_amounts(warehouse.read(hotel.REVENUE)) == [1, 1, 2, 4]
    assert collect_amounts(stage.table(hotel.REVENUE).quarantine()) == [-3, 7]


def test_text_lines_are_staged_once_or_quarantined_with_raw_values(spark, feeds, root):
    stage = Stage(spark, root)
    revenue = hotel.REVENUE_WITH_TEXT
    valid_fields = ("2024-02-29", " 5 ", "2024-03-01T00:00:00")
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    write_feed_file(feeds.path, hotel.REVENUE, [make_posting(1, 2)])
    for lines in (
        [(1, "r1", *valid_fields), (2, "r9", *valid_fields)],
        [(3, "r1", " n/a", None, valid_fields[2])],
        [],
    ):
        write_feed_file(feeds.path, hotel.REVENUE_TEXT, lines)
        stage.load(feeds, [revenue], day(90), by_delivery=True)
    assert to_multiset(stage.read(revenue).select("line_id", "amount")) == to_multiset(
        [(None, 1), (1, 5)]
    )
    assert to_multiset(
        stage.table(revenue).quarantine().select("line_id", "date_text", "reason")
    ) == to_multiset(
        [
            (2, valid_fields[0], "room_category_id:orphan"),
            (3, " n/a", "amount:null,date:malformed"),
        ]
    )


def test_small_increment_of_large_source_is_written_as_one_file(
    spark, feeds, root, as_if_large
):
    stage = Stage(spark, root)
    for run in (1, 2, 3):
        for key in "abcd":
            write_feed_file(feeds.path, hotel.ROOMS, [room(key, run)])
        stage.load(feeds, [hotel.ROOMS], day(run), day(run))
    table_path = Path(stage.table(hotel.ROOMS).path)
    assert len(list(table_path.glob("run_number=3/**/*.parquet"))) == 1
    (empty_load,) = stage.load(feeds, [hotel.ROOMS], day(4), day(4))
    assert empty_load.records_processed == 0 and stage.read(hotel.ROOMS).count() == 12


@pytest.mark.parametrize("broken", TABLES, ids=lambda table: table.name)
def test_failure_aborts_run_and_retry_stages_each_row_once(spark, feeds, root, broken):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    write_feed_file(feeds.path, hotel.REVENUE, [make_posting(1, 2), make_posting(2, 4)])
    feed_file = write_feed_file(feeds.path, broken)
    original_bytes = feed_file.read_bytes()
    # Deliberately corrupted for the test.
    feed_file.write_bytes(b"not a Parquet file")
    stage = Stage(spark, root)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stage.load(feeds, TABLES, day(3), day(3))
    assert stage.last_run(TABLES) == 0 and stage.read(hotel.REVENUE).isEmpty()
    assert (
        stage.log.events().filter("status = 'failed'").first().table_name == broken.name
    )
    feed_file.write_bytes(original_bytes)
    stage.load(feeds, TABLES, day(5), day(5))
    assert collect_amounts(stage.read(hotel.REVENUE)) == [1, 2]
    assert stage.read(hotel.ROOMS).count() == 1


def test_missing_source_path_is_logged_as_failure(spark, feeds, root):
    stage = Stage(spark, root)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stage.load(
            replace(feeds, path=f"{feeds.path}/unreachable"), [hotel.ROOMS], day(1)
        )
    assert to_multiset(count_runs_since_watermark(stage.log.events())) == to_multiset(
        [("stage", hotel.ROOMS.name, None, 1, 1)]
    )


def test_malformed_text_is_quarantined_unchanged(spark, root):
    lines = [
        (1, "r1", "2024-02-29", "0", "2024-03-01 00:00:00"),
        (2, "r1", " n/a", "-1", None),
    ]
    df = make_df(spark, hotel.REVENUE_TEXT, lines)
    for input_df in (df.filter("line_id = 2"), df, df):
        stored_table = store_typed_lines(
            LoadLog(spark, root, "reports"), input_df, "line_id", hotel.REVENUE
        )
    assert [row.line_id for row in stored_table.read().collect()] == [1]
    assert to_multiset(stored_table.quarantine()) == to_multiset(
        [(*lines[1], "date,amount,created_at", 1)]
    )


def test_quarantine_summary_counts_every_violation(spark, awkward_dir):
    reason_counts = Counter()
    sole_reason_counts = Counter()
    for table in hotel.FEEDS:
        parent_keys = {
            parent.key: {
                row[parent.key] for row in row_by_row.read(awkward_dir, parent)
            }
            - {None}
            for parent in parents_of(table)
        }
        for row in row_by_row.read(awkward_dir, table):
            reasons = [
                f"{key}:orphan"
                for key in parent_keys
                if row[key] not in parent_keys[key]
            ]
            reasons += [f"{name}:null" for name, value in row.items() if value is None]
            reasons += [
                f"{name}:negative"
                for name in table.non_negative
                if (row[name] or 0) < 0
            ]
            reason_counts.update((table.name, reason) for reason in reasons)
            sole_reason_counts.update(
                (table.name, reason) for reason in reasons if len(reasons) == 1
            )
    expected = [
        (*group_key, count, sole_reason_counts[group_key])
        for group_key, count in reason_counts.items()
    ]
    assert to_multiset(quarantine_summary(spark, awkward_dir)) == to_multiset(expected)
