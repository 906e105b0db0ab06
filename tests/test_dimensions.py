"""Tests for merging batches into SCD Type 1 and Type 2 dimensions."""

import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innstar import hotel
from innstar.operators.scd2 import VALIDITY_COLUMNS, build_history, merge_changes
from innstar.plans.warehouse import Warehouse
from innstar.specs import HistoryDimension
from tests.awkward_hotel import choose_skewed_key
from tests.row_by_row import OPEN_VALID_TO, History, as_dicts
from tests.support import (
    to_multiset,
    day,
    make_df,
    max_task_share,
    physical_plan,
    make_skewed_df,
)

TEST_DIMENSION = HistoryDimension(
    name="things",
    columns={"key": "string", "state": "string", "active": "boolean", "at": hotel.TIME},
    changed_at="at",
    key="key",
    attributes=("state",),
    surrogate_key="sk",
    active_flag="active",
)

# Each case is (first batch, second batch, expected versions, expected quarantine reasons).
# Changes are written as <state><day>, where state x is a delete.
CASES = {
    "new key": ("A1", "", ["A1-"], []),
    "several changes": ("A1 B2 A3", "", ["A12", "B23", "A3-"], []),
    "no real change": ("A1 A2", "A3", ["A1-"], []),
    "delete": ("A1", "x2", ["A12"], []),
    "delete of an unknown key": ("x1", "A2", ["A2-"], []),
    "return after a delete": ("A1 x2", "B3", ["A12"], ["ended"]),
    "replay": ("A1 B2", "B2", ["A12", "B2-"], ["replayed"]),
    "late change": ("A1 B3", "C2", ["A13", "B3-"], ["late"]),
    "late delete": ("B3", "A1 x2 C4", ["B34", "C4-"], ["late", "late"]),
}


def parse_changes(key: str, text: str) -> list[tuple]:
    return [
        (key, state, state != "x", day(int(changed_day)), day(9))
        for state, changed_day in text.split()
    ]


def random_changes(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)

    def make_change() -> tuple:
        key = str(choose_skewed_key(rng, range(150)))
        changed_day = rng.randrange(1, 90)
        is_active = rng.random() < 0.8 or (key == "0" and changed_day < 70)
        return key, rng.choice("AB"), is_active, day(changed_day), day(rng.randrange(3))

    return [make_change() for _ in range(count)]


def versions(warehouse: Warehouse):
    return warehouse.read(TEST_DIMENSION).select("key", "state", *VALIDITY_COLUMNS)


def test_scd2_merge_handles_each_change_type(spark, root):
    warehouse = Warehouse(spark, root, [TEST_DIMENSION])
    for run in (1, 2):
        rows = [
            row
            for key, case in CASES.items()
            for row in parse_changes(key, case[run - 1])
        ]
        warehouse.merge(TEST_DIMENSION, make_df(spark, TEST_DIMENSION, rows), run)
    assert to_multiset(versions(warehouse)) == to_multiset(
        (
            key,
            state,
            day(int(start)),
            OPEN_VALID_TO if end == "-" else day(int(end)),
            end == "-",
        )
        for key, case in CASES.items()
        for state, start, end in case[2]
    )
    assert to_multiset(
        warehouse.table(TEST_DIMENSION).quarantine().select("key", "reason")
    ) == to_multiset((key, reason) for key, case in CASES.items() for reason in case[3])


def test_change_detection_is_null_safe(spark):
    rows = [
        ("k", state, True, day(changed_day), day(9))
        for changed_day, state in enumerate(["A", None, None, "A"])
    ]
    history_df = build_history(make_df(spark, TEST_DIMENSION, rows), TEST_DIMENSION)
    assert [row.state for row in history_df.orderBy("valid_from").collect()] == [
        "A",
        None,
        "A",
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from("klm"),
            st.sampled_from("AB"),
            st.booleans(),
            st.integers(1, 9).map(day),
            st.integers(1, 2).map(day),
        ),
        min_size=15,
    ),
    reopen=st.booleans(),
)
def test_build_history_matches_row_by_row_reference(spark, rows, reopen):
    dimension = replace(TEST_DIMENSION, reopen=reopen)
    reference = History(dimension)
    reference.merge(as_dicts(dimension, rows))
    assert to_multiset(
        build_history(make_df(spark, dimension, rows), dimension)
    ) == to_multiset(reference.rows())


@pytest.mark.parametrize("reopen", [False, True])
def test_out_of_order_batches_match_row_by_row_reference(
    spark, root, at_either_size, reopen
):
    dimension = replace(TEST_DIMENSION, reopen=reopen)
    warehouse, reference, keys = (
        Warehouse(spark, root, [dimension]),
        History(dimension),
        set(),
    )
    for run in (1, 2):
        rows = random_changes(400, seed=run)
        load = warehouse.merge(dimension, make_df(spark, dimension, rows), run)
        assert load.records_processed == reference.merge(as_dicts(dimension, rows))
        stored_df = warehouse.read(dimension).select("sk", "key", "valid_from")
        previous_keys, keys = keys, set(stored_df.collect())
        assert previous_keys <= keys
    assert to_multiset(versions(warehouse)) == to_multiset(reference.rows())
    assert to_multiset(
        warehouse.table(dimension).quarantine().drop("run_number")
    ) == to_multiset(reference.set_aside)
    assert len({key.sk for key in keys}) == len(reference.rows())


def test_incremental_loads_match_full_load_and_replay_is_idempotent(spark, root):
    rows = random_changes(600, seed=3)
    warehouse = Warehouse(spark, root, [TEST_DIMENSION])
    for run in (1, 2, 3):
        batch = [row for row in rows if day(30 * run - 30) <= row[3] < day(30 * run)]
        warehouse.merge(TEST_DIMENSION, make_df(spark, TEST_DIMENSION, batch), run)
    assert (
        warehouse.merge(
            TEST_DIMENSION, make_df(spark, TEST_DIMENSION, rows), 4
        ).records_processed
        == 0
    )
    assert to_multiset(versions(warehouse)) == to_multiset(
        build_history(make_df(spark, TEST_DIMENSION, rows), TEST_DIMENSION)
    )


def test_restated_history_matches_full_load(spark, root, at_either_size):
    dimension = replace(TEST_DIMENSION, restate=True)
    rows = random_changes(900, seed=4)
    warehouse, reference, keys = (
        Warehouse(spark, root, [dimension]),
        History(dimension),
        set(),
    )
    for run in (1, 2, 3):
        warehouse.merge(dimension, make_df(spark, dimension, rows[run - 1 :: 3]), run)
        stored_df = warehouse.table(dimension).read().select("sk", "key", "at")
        previous_keys, keys = keys, set(stored_df.collect())
        assert previous_keys <= keys
    reference.merge(as_dicts(dimension, rows))
    assert to_multiset(versions(warehouse)) == to_multiset(reference.rows())
    assert len({key.sk for key in keys}) == len(keys)


def test_surrogate_keys_do_not_depend_on_row_order_or_partitioning(spark):
    rows = random_changes(500, seed=5)
    baseline_df = merge_changes(
        None, make_df(spark, TEST_DIMENSION, rows).coalesce(1), TEST_DIMENSION
    )
    reordered_df = merge_changes(
        None, make_df(spark, TEST_DIMENSION, rows[::-1]).repartition(5), TEST_DIMENSION
    )
    assert to_multiset(baseline_df) == to_multiset(reordered_df)


def test_build_history_uses_one_shuffle_and_one_sort(spark):
    plan = physical_plan(
        build_history(
            make_df(spark, TEST_DIMENSION, random_changes(50, seed=6)), TEST_DIMENSION
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_skewed_key_is_distributed_across_partitions(spark, as_if_large):
    skewed_df = make_skewed_df(spark).selectExpr(
        "key", "string(id) AS state", "true AS active", "at", "at AS load_dttm"
    )
    assert (
        max_task_share(spark, lambda: build_history(skewed_df, TEST_DIMENSION)) < 0.12
    )


def test_scd1_upsert_keeps_latest_record_by_load_time(spark, root):
    table = hotel.BOOKING_STATES
    warehouse = Warehouse(spark, root, [table])
    first_batch = [(key, "waiting", 2, day(1), day(1)) for key in ("b0", "b1", "b2")]
    second_batch = [
        ("b1", "checked_in", 2, day(2), day(2)),
        ("b2", "waiting", 2, day(2), day(2)),
        ("b3", "waiting", 2, day(3), day(3)),
        ("b3", "cancelled", 2, day(2), day(4)),
    ]
    batches = enumerate([first_batch, second_batch, second_batch], start=1)
    loads = [
        warehouse.merge(table, make_df(spark, table, rows), run)
        for run, rows in batches
    ]
    assert [load.records_processed for load in loads] == [3, 2, 0]
    assert to_multiset(
        warehouse.read(table).select("booking_id", "status", "action", "run_number")
    ) == to_multiset(
        [
            ("b0", "waiting", "inserted", 1),
            ("b1", "checked_in", "updated", 2),
            ("b2", "waiting", "inserted", 1),
            ("b3", "cancelled", "inserted", 2),
        ]
    )
