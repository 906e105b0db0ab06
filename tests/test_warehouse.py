"""Test end-to-end warehouse loads against the reference model, including crashes and concurrency."""

from collections import Counter, defaultdict

import pytest

from innstar import hotel
from innstar.audits.integrity import check_integrity, warehouse_integrity_audit
from innstar.plans import queries
from innstar.plans.drills import Interrupted, CrashingLog, load_with_crashes
from innstar.plans.stage import VirtualStage, Stage
from innstar.plans.star import StoredStarSchema
from innstar.plans.warehouse import Warehouse
from innstar.sources.files import Folder
from tests.postings import TABLES, collect_amounts, make_posting, room
from tests.row_by_row import (
    OPEN_VALID_TO,
    History,
    ReferenceWarehouse,
    select_values,
    read,
    valid,
)
from tests.support import to_multiset, day, write_feed_file


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def awkward_as_if_large(awkward_dir, as_if_large) -> str:
    return awkward_dir


parametrize_with_large_plans = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "awkward_as_if_large"], indirect=True
)


@parametrize_with_large_plans
def test_logged_counts_match_reference_across_two_runs(spark, folder):
    reference = ReferenceWarehouse(folder, hotel.FEEDS, hotel.NEW_YEAR)
    assert to_multiset(queries.warehouse_load(spark, folder)) == to_multiset(
        reference.counts
    )


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.load_guests_dim, hotel.GUESTS),
        (queries.load_room_category_dim, hotel.ROOMS),
        (queries.load_maintenance_type_dim, hotel.MAINTENANCE_TYPES),
    ],
)
def test_scd2_dimensions_match_reference(spark, folder, query, table):
    rows = query(spark, folder).collect()
    assert to_multiset(row[1:] for row in rows) == to_multiset(
        (
            v.key,
            *v.attributes,
            v.start,
            v.end.isoformat(" ", "microseconds"),
            v.end == OPEN_VALID_TO,
        )
        for v in ReferenceWarehouse(folder, [table]).histories[table].versions()
    )
    assert len({row[table.surrogate_key] for row in rows} - {None}) == len(rows)


@pytest.mark.parametrize(
    "query, fact",
    [
        (queries.load_booking_fact, hotel.BOOKINGS),
        (queries.load_revenue_fact, hotel.REVENUE),
        (queries.load_maintenance_fact, hotel.EXPENSES),
    ],
)
@parametrize_with_large_plans
def test_loaded_facts_reference_correct_dimension_versions(spark, folder, query, fact):
    loaded_df = query(spark, folder)
    rows = [row.asDict() for row in loaded_df.collect()]
    key_cols = [dimension.key for dimension in fact.dimensions]
    valid_from_cols = [
        name for name in loaded_df.columns if name.endswith("valid_from")
    ]
    compared_cols = [
        *fact.measures,
        *key_cols,
        *(f"{name}_id" for name in fact.dates),
        *valid_from_cols,
    ]
    assert to_multiset(
        select_values(row, compared_cols) for row in rows
    ) == to_multiset(
        (
            *select_values(row, [*fact.measures, *key_cols]),
            *(int(row[name].isoformat().replace("-", "")) for name in fact.dates),
            *(version.start for version in versions),
        )
        for row, versions in ReferenceWarehouse(folder, [*fact.dimensions, fact]).facts[
            fact
        ]
    )
    for dimension, valid_from_col in zip(fact.dimensions, valid_from_cols):
        key_mappings = {
            select_values(row, [dimension.surrogate_key, dimension.key, valid_from_col])
            for row in rows
        }
        assert (
            len(key_mappings)
            == len({m[0] for m in key_mappings})
            == len({m[1:] for m in key_mappings})
        )


def test_every_stay_gets_unique_id(spark, folder):
    rows = queries.load_stay_fact(spark, folder).collect()
    stays = valid(hotel.STAYS, read(folder, hotel.STAYS))
    assert to_multiset(row[1:] for row in rows) == to_multiset(
        select_values(row, hotel.STAYS.measures) for row in stays
    )
    assert len({row.stay_id for row in rows} - {None}) == len(rows)


def test_scd2_changes_skipped_by_second_run_match_reference(spark, folder):
    reference = ReferenceWarehouse(folder, [hotel.GUESTS], hotel.MID_YEAR).histories[
        hotel.GUESTS
    ]
    assert to_multiset(queries.scd2_set_aside_rows(spark, folder)) == to_multiset(
        reference.set_aside
    )


def test_unmatched_bookings_are_loaded_once_their_guests_arrive(spark, awkward_dir):
    guests = History(hotel.GUESTS)
    rooms = History(hotel.ROOMS)
    rooms.merge(valid(hotel.ROOMS, read(awkward_dir, hotel.ROOMS)))
    changes = valid(hotel.GUESTS, read(awkward_dir, hotel.GUESTS))
    pending, expected = valid(hotel.BOOKINGS, read(awkward_dir, hotel.BOOKINGS)), []
    for run in (1, 2):
        guests.merge(
            [
                row
                for row in changes
                if (row["load_dttm"] > hotel.MID_YEAR) == (run == 2)
            ]
        )
        unmatched = [
            row
            for row in pending
            if not guests.version_at(row["guest_id"], row["created_at"])
            or not rooms.version_at(row["room_category_id"], row["created_at"])
        ]
        expected.append((run, len(pending) - len(unmatched), len(unmatched)))
        pending = unmatched
    assert expected[1][1] > 0
    assert to_multiset(
        queries.retry_unmatched_bookings(spark, awkward_dir)
    ) == to_multiset(expected)


def test_restarted_load_matches_uninterrupted_load(spark, folder):
    reference = ReferenceWarehouse(folder, TABLES, hotel.NEW_YEAR)
    version_amounts = defaultdict(list)
    for row, (version,) in reference.facts[hotel.REVENUE]:
        version_amounts[id(version)].append(row["amount"])
    assert to_multiset(queries.warehouse_load_restart(spark, folder)) == to_multiset(
        (
            v.key,
            v.start,
            v.end == OPEN_VALID_TO,
            len(version_amounts[id(v)]),
            sum(version_amounts[id(v)]),
        )
        for v in reference.histories[hotel.ROOMS].versions()
    )


def test_log_records_interrupted_attempts_and_one_success(spark, feeds, root):
    load_with_crashes(spark, root, TABLES, VirtualStage(feeds))
    log = Warehouse(spark, root, TABLES).log
    events_df = log.events().select("table_name", "run_number", "status")
    statuses = ["started", "started", "success"]
    assert to_multiset(events_df) == to_multiset(
        (table.name, 1, status) for table in TABLES for status in statuses
    )


def test_restart_does_not_load_facts_ahead_of_dimension(spark, feeds, root):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1), room("r2", 3)])
    write_feed_file(
        feeds.path, hotel.REVENUE, [make_posting(1, 2), make_posting(2, 4, key="r2")]
    )
    stage = Stage(spark, root)
    warehouse = Warehouse(spark, root, TABLES)
    stage.load(feeds, TABLES, day(2), day(2))
    with pytest.raises(Interrupted):
        crashing_log = CrashingLog(spark, root, "dwh", "revenue_fact")
        Warehouse(spark, root, TABLES, crashing_log).load(stage)
    assert StoredStarSchema(warehouse).dimension(hotel.ROOMS).isEmpty()
    stage.load(feeds, TABLES, day(4), day(4))
    loads = warehouse.catch_up(stage) + warehouse.catch_up(stage)
    assert [
        (load.run_number, load.source_run, load.records_processed) for load in loads
    ] == [
        *[(1, 1, 1)] * 2,
        *[(2, 2, 1)] * 2,
        *[(3, 2, 0)] * 2,
    ]
    assert collect_amounts(warehouse.read(hotel.REVENUE)) == [1, 2]


def test_stage_run_committed_mid_load_is_deferred_to_next_load(spark, feeds, root):
    class ConcurrentCommitStage(Stage):
        def read(self, table, after_run=0, until_run=None):
            if table is hotel.REVENUE and self.last_run(TABLES) == 1:
                self.load(feeds, TABLES, day(4), day(4))
            return super().read(table, after_run, until_run)

    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1), room("r2", 3)])
    write_feed_file(
        feeds.path, hotel.REVENUE, [make_posting(1, 2), make_posting(2, 4, key="r2")]
    )
    stage = ConcurrentCommitStage(spark, root)
    warehouse = Warehouse(spark, root, TABLES)
    stage.load(feeds, TABLES, day(2), day(2))
    warehouse.load(stage)
    assert stage.last_run(TABLES) == 2 and collect_amounts(
        warehouse.read(hotel.REVENUE)
    ) == [1]
    warehouse.load(stage)
    assert collect_amounts(warehouse.read(hotel.REVENUE)) == [1, 2]
    assert warehouse.unmatched(hotel.REVENUE).isEmpty()


def test_concurrent_loads_consume_every_batch_exactly_once(spark, awkward_dir):
    rows = queries.concurrent_loads(spark, awkward_dir).collect()
    assert to_multiset(
        (row.stage_run, row.table_name, row.warehouse_run) for row in rows
    ) == to_multiset(
        (run, table.name, min(run, 2)) for run in (1, 2, 3, 4) for table in hotel.FEEDS
    )
    for table in hotel.FEEDS:
        table_rows = [row for row in rows if row.table_name == table.name]
        assert sum(r.staged_rows + r.quarantined_rows for r in table_rows) == len(
            read(awkward_dir, table)
        )
    reference = ReferenceWarehouse(
        awkward_dir, hotel.FEEDS, min(row.delivered_by for row in rows)
    )
    logged_counts = {
        (row.warehouse_run, row.table_name, row.warehouse_run_records) for row in rows
    }
    assert logged_counts == set(reference.counts)


def test_load_lists_each_log_once_plus_pre_commit_check(
    spark, feeds, root, monkeypatch
):
    def list_and_count(folder, subfolder=""):
        if subfolder:
            listing_counts[
                folder.path.rpartition("/")[2], subfolder.partition("/")[0]
            ] += 1
        return original_names(folder, subfolder)

    stage = Stage(spark, root)
    warehouse = Warehouse(spark, root, TABLES)
    original_names = Folder.names
    monkeypatch.setattr(Folder, "names", list_and_count)
    for run in (1, 2):
        write_feed_file(feeds.path, hotel.ROOMS, [room(f"r{run}", run)])
        write_feed_file(feeds.path, hotel.REVENUE, [make_posting(run, run)])
        listing_counts = Counter()
        stage.load(feeds, TABLES, day(run), by_delivery=True)
        assert listing_counts == {("stage", table.name): 2 for table in TABLES}
        listing_counts = Counter()
        warehouse.catch_up(stage)
        expected_counts = {"stage": 1, "dwh": 2}
        assert listing_counts == {
            (layer, t.name): expected_counts[layer]
            for layer in expected_counts
            for t in TABLES
        }


def test_table_can_be_added_to_existing_warehouse(spark, feeds, root):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    write_feed_file(
        feeds.path, hotel.REVENUE, [make_posting(1, 2), make_posting(2, 0.5)]
    )
    stage = Stage(spark, root)
    for tables in (TABLES[:1], TABLES[:1], TABLES):
        stage.load(feeds, tables, day(9))
        warehouse = Warehouse(spark, root, tables)
        warehouse.catch_up(stage)
    assert warehouse.last_run() == 3
    assert collect_amounts(
        StoredStarSchema(warehouse).facts(hotel.REVENUE, "category_name")
    ) == [1]
    unmatched_df = warehouse.unmatched(hotel.REVENUE)
    assert to_multiset(unmatched_df) == to_multiset(
        [(*make_posting(2, 0.5), "room_category_id:no_version", 3)]
    )


def test_facts_cannot_be_loaded_without_their_dimensions(spark, root):
    with pytest.raises(ValueError, match="room_category_dim"):
        Warehouse(spark, root, [hotel.REVENUE])


def test_loaded_warehouse_passes_integrity_checks(spark, awkward_dir):
    checks = warehouse_integrity_audit(spark, awkward_dir).collect()
    assert len(checks) == 13
    assert all(check.checked_rows > 0 and check.violations == 0 for check in checks)


def test_integrity_checks_detect_corrupt_rows(spark, feeds, root):
    write_feed_file(feeds.path, hotel.ROOMS, [room("r1", 1)])
    write_feed_file(feeds.path, hotel.REVENUE, [make_posting(1, 2)])
    warehouse = Warehouse(spark, root, TABLES)
    warehouse.load(VirtualStage(feeds))
    for table, surrogate_key in zip(TABLES, (-1, -2)):
        copied_df = warehouse.read(table).drop("room_category_sk")
        empty_source_df = feeds.read(table).filter("false")
        corrupt_df = copied_df.selectExpr("*", f"{surrogate_key} AS room_category_sk")
        corrupt_df = corrupt_df.unionByName(empty_source_df, allowMissingColumns=True)
        warehouse.table(table).store(2, lambda: corrupt_df)
    assert to_multiset(check_integrity(warehouse)) == to_multiset(
        [
            ("room_category_dim", "room_category_sk:unique", 2, 0),
            ("room_category_dim", "versions:in_order", 2, 1),
            ("revenue_fact", "room_category_sk:known", 2, 1),
        ]
    )
