"""Tests for point-in-time joins and early-arriving fact detection."""

import random
from datetime import date, datetime

import pytest

from innstar import hotel
from innstar.operators.bitemporal import find_early_arriving_facts
from innstar.operators.point_in_time import VersionIndex
from innstar.session import BROADCAST_INDEX_BYTES
from tests.awkward_hotel import choose_skewed_key
from tests.row_by_row import OPEN_VALID_TO
from tests.support import (
    LARGE_INPUT_CONFIG,
    to_multiset,
    day,
    make_df,
    max_task_share,
    physical_plan,
    settings,
    make_skewed_df,
)

VERSION_COLUMNS = {
    "key": "string",
    "state": "int",
    "valid_from": hotel.TIME,
    "valid_to": hotel.TIME,
    "is_active": "boolean",
}


def random_versions(rng: random.Random, per_key: int) -> list[tuple]:
    """Generate SCD2 histories with gaps, some of which end in an open-ended version."""
    versions = []
    for key in "abcde":
        bounds = [day(n / 4) for n in sorted(rng.sample(range(800), per_key))] + [
            OPEN_VALID_TO
        ]
        intervals = [
            interval for interval in zip(bounds, bounds[1:]) if rng.random() < 0.7
        ]
        versions += [
            (key, rng.randrange(10**6), *interval, interval[1] == OPEN_VALID_TO)
            for interval in intervals
        ]
    return versions


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "per_key, overrides, is_broadcast",
    [
        pytest.param(60, {}, True, id="broadcast"),
        pytest.param(400, {}, True, id="broadcast by week"),
        pytest.param(60, {BROADCAST_INDEX_BYTES.name: "100"}, False, id="sorted"),
        pytest.param(60, LARGE_INPUT_CONFIG, False, id="sliced"),
    ],
)
def test_every_join_strategy_finds_valid_version(
    spark, how, per_key, overrides, is_broadcast
):
    rng = random.Random(1)
    versions = random_versions(rng, per_key)
    event_times = [day(n / 4) for n in range(-8, 830)] + [
        datetime.min,
        datetime.max,
        None,
    ] * 9
    rows = [
        (choose_skewed_key(rng, [*"abcdef", None]), rng.choice(event_times))
        for _ in range(1500)
    ]

    def lookup_state(key, event_time):
        key_versions = (v for v in versions if v[0] == key and event_time is not None)
        return next(
            (
                v[1]
                for v in key_versions
                if v[2] <= event_time and (v[4] or event_time < v[3])
            ),
            None,
        )

    with settings(spark, overrides):
        events_df = make_df(spark, {"key": "string", "at": hotel.TIME}, rows)
        versions_df = make_df(spark, VERSION_COLUMNS, versions)
        joined_df = VersionIndex(versions_df, "key").attach_to(
            events_df, "at", ["state"], how
        )
        assert (
            "Exchange hashpartitioning" not in physical_plan(joined_df)
        ) == is_broadcast
        expected = [(*row, lookup_state(*row)) for row in rows]
        assert to_multiset(joined_df) == to_multiset(
            row for row in expected if how == "left" or row[2] is not None
        )


def test_dense_versions_use_sorted_window_join(spark):
    dense_versions = [
        ("a", n, day(n / 1000), day((n + 1) / 1000), False) for n in range(500)
    ]
    events_df = make_df(spark, {"key": "string", "at": hotel.TIME}, [("a", day(0.25))])
    versions_df = make_df(spark, VERSION_COLUMNS, dense_versions)
    joined_df = VersionIndex(versions_df, "key").attach_to(events_df, "at", ["state"])
    assert "Window" in physical_plan(joined_df)
    assert joined_df.first().state == 250


def test_duplicate_hot_key_events_are_distributed_across_tasks(spark, as_if_large):
    events_df = make_skewed_df(spark).selectExpr(
        "key", "TIMESTAMP_NTZ '2024-06-01 00:00:00' AS at"
    )
    versions_df = make_df(
        spark, VERSION_COLUMNS, [("hot", 7, day(1), OPEN_VALID_TO, True)]
    )

    def build_join():
        return VersionIndex(versions_df, "key").attach_to(
            events_df, "at", ["state"], "left"
        )

    assert max_task_share(spark, build_join) < 0.12
    assert build_join().filter("state = 7").count() == events_df.count() / 3


@pytest.mark.parametrize("content", ["id", "0"])
def test_tied_events_are_distributed_across_tasks_after_shuffle(
    spark, as_if_large, content
):
    source_df = spark.range(30_000, numPartitions=200).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key",
        "TIMESTAMP_NTZ '2024-06-01 00:00:00' AS at",
        f"{content} AS content",
    )
    version_index = VersionIndex(
        make_df(spark, VERSION_COLUMNS, [("hot", 7, day(1), OPEN_VALID_TO, True)]),
        "key",
    )

    def build_join():
        return version_index.attach_to(
            source_df.repartition(16), "at", ["state"], "left", probe=source_df
        )

    assert max_task_share(spark, build_join) < 0.1


def test_boundary_event_matches_both_versions_with_inclusive_ends(spark):
    versions = [("a", 1, day(1), day(3), False), ("a", 2, day(3), OPEN_VALID_TO, True)]
    events_df = make_df(
        spark, {"key": "string", "at": hotel.TIME}, [("a", day(n)) for n in (0, 2, 3)]
    )
    versions_df = make_df(spark, VERSION_COLUMNS, versions)
    joined_df = (
        VersionIndex(versions_df, "key")
        .attach_with_ends(events_df, "at", ["state"])
        .drop("key")
    )
    assert to_multiset(joined_df) == to_multiset(
        [(day(2), 1, False), (day(3), 1, True), (day(3), 2, False)]
    )


def test_early_arriving_facts_match_brute_force(spark, at_either_size):
    rng = random.Random(2)

    def generate_rows(count):
        return [
            (
                choose_skewed_key(rng, "abc"),
                day(rng.randrange(300)),
                day(rng.randrange(300)),
            )
            for _ in range(count)
        ]

    events = generate_rows(500)
    changes = generate_rows(700)
    expected = []
    for key, created_at, delivered_at in events:
        prior_changes = [
            (start, loaded_at)
            for k, start, loaded_at in changes
            if k == key and start <= created_at
        ]
        correct_start = max((start for start, _ in prior_changes), default=None)
        known_start = max(
            (start for start, loaded_at in prior_changes if loaded_at <= delivered_at),
            default=None,
        )
        expected += [(key, created_at, delivered_at, known_start, correct_start)] * (
            known_start != correct_start
        )
    result_df = find_early_arriving_facts(
        make_df(
            spark, hotel.BOOKINGS.types("guest_id", "created_at", "load_dttm"), events
        ),
        hotel.BOOKINGS,
        make_df(
            spark, hotel.GUESTS.types("guest_id", "last_update", "load_dttm"), changes
        ),
        hotel.GUESTS,
    )
    assert to_multiset(result_df) == to_multiset(expected)
