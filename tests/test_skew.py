"""Tests for skew handling: hot key detection, task balance and result correctness."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from innstar import hotel
from innstar.operators.key_filter import apply_bloom_filter
from innstar.operators.ranking import max_row_per_key, add_row_numbers, top_n_per_group
from innstar.operators.skew import (
    MAX_SLICES,
    find_hot_keys,
    lookup_join,
    many_to_many_join,
)
from innstar.operators.timeline import (
    Timeline,
    first_after,
    last_before,
    max_before,
    sum_before,
)
from innstar.session import BROADCAST_INDEX_BYTES
from innstar.sources.feeds import FeedFolder
from innstar.sources.scratch import materialize
from innstar.sources.sizes import is_small
from tests.awkward_hotel import choose_skewed_key
from tests.support import (
    to_multiset,
    make_df,
    max_task_share,
    physical_plan,
    settings,
    make_skewed_df,
)


def test_size_is_estimated_from_input_files(spark, sample_dir):
    rooms_df = FeedFolder(spark, sample_dir).read(hotel.ROOMS)
    assert is_small(
        rooms_df.join(rooms_df.select("room_category_id"), "room_category_id")
    )
    assert not is_small(rooms_df.union(spark.createDataFrame([], rooms_df.schema)))


def test_find_hot_keys_detects_only_skewed_keys(spark, as_if_large):
    df = make_skewed_df(spark)
    hot_keys = find_hot_keys(df, ["key"], ["id"])
    assert to_multiset(
        df.filter(hot_keys.contains()).select("key").distinct()
    ) == to_multiset([("hot",)])
    assert not find_hot_keys(df.filter("key <> 'hot'"), ["key"], ["id"])


def test_slice_numbers_are_correct_at_max_slices(spark, as_if_large):
    df = make_skewed_df(spark).filter("key = 'hot'")
    hot_keys = find_hot_keys(df, ["key"], ["id"])
    boundaries = tuple(
        Row(_hash=hot_keys.cuts[0][0], id=2 * n + 1) for n in range(MAX_SLICES)
    )
    sliced_df = replace(hot_keys, cuts=boundaries).with_slice(df, "slice")
    assert sliced_df.filter(f"slice <> least((id + 1) div 2, {MAX_SLICES})").isEmpty()


def test_timeline_aggregates_match_python_reference(spark, at_either_size):
    rng = random.Random(1)
    rows = [
        (
            choose_skewed_key(rng, "abcdefgh"),
            ts,
            rng.randrange(-9, 9) if rng.random() < non_null_rate else None,
        )
        for ts, non_null_rate in enumerate(
            [0.0] * 150 + [0.6] * 150 + [0.01] * 300 + [0.0] * 150
        )
    ]
    df = make_df(spark, {"key": "string", "at": "int", "x": "int"}, rows)
    result_df = Timeline(df, ["key"], ["at"]).scan(
        df, a=last_before("x"), b=first_after("x"), c=sum_before("x"), d=max_before("x")
    )

    def compute_expected_row(key, ts, x):
        non_null = [
            (t, value) for k, t, value in rows if k == key and value is not None
        ]
        preceding = [v for t, v in non_null if t < ts]
        following = [v for t, v in non_null if t > ts]
        previous_value = (preceding or [None])[-1]
        next_value = (following or [None])[0]
        return (
            key,
            ts,
            x,
            previous_value,
            next_value,
            sum(preceding),
            max(preceding, default=None),
        )

    assert to_multiset(result_df) == to_multiset(
        compute_expected_row(*row) for row in rows
    )


def test_timeline_scan_distributes_hot_key_across_tasks(spark, as_if_large):
    df = make_skewed_df(spark)

    def build_scan():
        return Timeline(df, ["key"], ["id"]).scan(df, earlier=sum_before("1"))

    assert max_task_share(spark, build_scan) < 0.12


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, as_if_large):
    df = make_skewed_df(spark).selectExpr(
        "key", "if(key = 'hot', 0, id) AS at", "id % 2 AS x"
    )
    timeline = Timeline(df, ["key"], ["at"])
    deduplicated_df = timeline.without_rivals(df, ["x"])
    assert "partial_max" in physical_plan(deduplicated_df)
    assert to_multiset(
        deduplicated_df.filter("key = 'hot'").select("at", "x")
    ) == to_multiset([(0, 1)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    df = make_skewed_df(spark, 3000).selectExpr(
        "if(id % 4 = 1, NULL, key) AS key", "id"
    )
    lookup_df = df.filter("id < 1500").groupBy("key").agg(F.max("id").alias("found"))
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_is_not_broadcast_when_uncompressed_size_exceeds_limit(spark):
    df = spark.range(10**7)
    broadcast_conf = {
        BROADCAST_INDEX_BYTES.name: "1000000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for width, is_broadcast in ((10, True), (10_000, False)):
        lookup_df = materialize(
            spark.range(1000).selectExpr("id", f"repeat('x', {width}) AS note")
        )
        with settings(spark, broadcast_conf):
            assert (
                "Broadcast" in physical_plan(lookup_join(df, lookup_df, ["id"]))
            ) == is_broadcast


def test_lookup_join_distributes_duplicate_rows_across_tasks(spark, as_if_large):
    df = make_skewed_df(spark).select("key")
    lookup_df = df.groupBy("key").count()
    assert max_task_share(spark, lambda: df.join(lookup_df, "key")) > 0.33
    assert max_task_share(spark, lambda: lookup_join(df, lookup_df, ["key"])) < 0.12


def test_salted_join_is_deterministic_after_partial_map_output_loss(spark, as_if_large):
    df = make_skewed_df(spark, 3000)
    joined_df = lookup_join(
        df.repartition(16, "id"), df.groupBy("key").count(), ["key"]
    )
    before = to_multiset(joined_df)
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    for shuffle_id in map(
        int, tracker.shuffleStatuses().keys().mkString(",").split(",")
    ):
        if tracker.getNumAvailableOutputs(shuffle_id):
            tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    assert to_multiset(joined_df) == before and before.total() == 3000


def test_salted_lookup_join_rejects_key_type_mismatch_and_full_join(spark, as_if_large):
    df = spark.range(3000).selectExpr("id % 2 AS key")
    with pytest.raises(ValueError, match="same types"):
        lookup_join(df, spark.range(2).selectExpr("int(id) AS key"), ["key"])
    with pytest.raises(ValueError, match="full"):
        lookup_join(df, df.distinct(), ["key"], "full")


def test_many_to_many_join_handles_skew_on_either_or_both_sides(spark, as_if_large):
    left_df = spark.range(300).selectExpr(
        "array(2, 3, id, id)[int(id % 4)] AS k", "id AS l"
    )
    right_df = spark.range(300).selectExpr(
        "array(2, 6, id, id)[int(id % 4)] AS k", "id AS r"
    )
    assert to_multiset(many_to_many_join(left_df, right_df, ["k"])) == to_multiset(
        left_df.join(right_df, "k")
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    stored_df = spark.range(200_000)
    batch_df = spark.range(0, 400_000, 100).selectExpr("int(id) AS id")
    large_filter_ids = {
        row.id
        for row in apply_bloom_filter(stored_df, batch_df, ["id"], 1 << 22).collect()
    }
    assert large_filter_ids >= set(range(0, 200_000, 100))
    assert len(large_filter_ids) < 2010
    small_filter_ids = {
        row.id
        for row in apply_bloom_filter(stored_df, batch_df, ["id"], 1000).collect()
    }
    assert (
        small_filter_ids >= set(range(0, 200_000, 100))
        and len(small_filter_ids) < 2000 + 0.01 * 200_000
    )


def test_max_row_per_key_breaks_ties_in_column_order(spark):
    columns = {"key": "int", "name": "string", "at": "int"}
    df = make_df(
        spark, columns, [(1, "z", 1), (1, "a", 2), (1, "b", 2), (2, None, None)]
    )
    assert to_multiset(max_row_per_key(df, ["key"], ["at"])) == to_multiset(
        [(1, "b", 2), (2, None, None)]
    )


def test_top_n_keeps_ties_and_applies_limit_before_shuffle(spark):
    df = make_df(
        spark, {"team": "int", "score": "int"}, [(1, 9), (1, 7), (1, 7), (1, 3), (2, 0)]
    )
    top_df = top_n_per_group(df, ["team"], "score", places=2)
    assert to_multiset(top_df) == to_multiset(
        [(1, 9, 1), (1, 7, 2), (1, 7, 2), (2, 0, 1)]
    )
    assert "2, Partial" in physical_plan(top_df)


def test_top_n_keeps_large_tie_and_distributes_it_across_tasks(spark, as_if_large):
    df = make_skewed_df(spark).selectExpr(
        "if(key = 'hot' OR id < 9, 'one', nullif(string(id % 5), '0')) AS team",
        "if(key = 'hot', 6, id div 7 + id % 9) AS score",
        "id",
    )
    ranked_df = df.selectExpr(
        "*", "rank() OVER (PARTITION BY team ORDER BY score DESC) AS place"
    )
    assert to_multiset(top_n_per_group(df, ["team"], "score", 3)) == to_multiset(
        ranked_df.filter("place <= 3")
    )
    assert (
        max_task_share(spark, lambda: top_n_per_group(df, ["team"], "score", 3)) < 0.3
    )


def test_row_numbers_are_contiguous_across_partitions(spark, without_coalescing):
    numbered_df, row_count = add_row_numbers(
        spark.range(5000).repartition(7), ["id"], "number"
    )
    assert row_count == 5000
    assert to_multiset(numbered_df) == to_multiset((n, n + 1) for n in range(5000))
