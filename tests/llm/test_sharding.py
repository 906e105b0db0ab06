"""Test shard balance, slot map versioning and minimal data movement during rebalancing."""

from collections import Counter, defaultdict
from dataclasses import replace
from zlib import crc32

import pytest

from innstar.llm import queries
from innstar.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    number_within_shards,
    rebalance,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import to_multiset, physical_plan


def make_documents(spark, text_expr="repeat(string(id), int(id % 40))"):
    return spark.range(20_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def max_shard_imbalance(rows, num_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert set(shard_sizes) == set(range(num_shards))
    return max(
        abs(size * num_shards / shard_sizes.total() - 1)
        for size in shard_sizes.values()
    )


def assert_contiguous(rows, column):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("shards, most_moved", [(8, 0), (9, 0.12), (6, 0.26)])
def test_rebalancing_minimizes_data_movement(spark, shards, most_moved):
    docs_df = make_documents(spark)
    old_map = rebalance(docs_df, SlotMap(), 8)
    new_map = rebalance(docs_df, old_map, shards)
    rows = assign_shards(docs_df, new_map).drop("text").collect()
    moved_slots = {slot for slot, _, _ in new_map.moves_since(old_map)}
    moved_bytes = sum(row.size for row in rows if row.virtual_slot in moved_slots)
    assert max_shard_imbalance(rows, shards) <= 0.01
    assert moved_bytes <= most_moved * sum(row.size for row in rows)


def test_only_oversized_groups_are_split_across_shards(spark):
    docs_df = make_documents(
        spark, "lpad(string(if(id % 3 = 0, 0, id % 5000)), 20, 'x')"
    )
    slot_map = rebalance(docs_df, SlotMap(), 8)
    assigned_df = assign_shards(docs_df, slot_map)
    assert (
        len(slot_map.scattered) == 1
        and max_shard_imbalance(assigned_df.collect(), 8) <= 0.01
    )
    assert not any(
        node in physical_plan(assigned_df) for node in ("Exchange", "Join", "Python")
    )


def test_store_retains_versions_and_rejects_stale_writes(spark, root):
    store = SlotMapStore(spark, root)
    old_map = SlotMap(slots=2, version=1, shards=1, shard_of_slot=(0, 0))
    new_map = replace(
        old_map, version=2, shards=2, shard_of_slot=(0, 1), scattered=(1,)
    )
    store.publish(old_map)
    store.publish(new_map)
    with pytest.raises(ValueError, match="does not follow"):
        store.publish(replace(old_map, version=2))
    assert (store.versions(), store.read(1), store.read()) == ([1, 2], old_map, new_map)


def test_edge_case_rows_get_contiguous_positions_and_are_written_intact(spark, root):
    docs_df = edge_case_documents(spark)
    slot_map = rebalance(docs_df, SlotMap(), 3)
    rows = number_within_shards(assign_shards(docs_df, slot_map), slot_map).collect()
    assert to_multiset(
        (row.doc_id, row.size, row.tie, row["a.b"]) for row in rows
    ) == to_multiset(
        (doc_id, len((text or "").encode()) + 1, "extra", "extra")
        for doc_id, text in edge_case_rows()
    )
    assert_contiguous(rows, "position")
    write_shards(docs_df, slot_map, root)
    written_df = spark.read.parquet(root).select("doc_id", "text", "shard")
    assert to_multiset(written_df) == to_multiset(
        (row.doc_id, row.text, row.shard) for row in rows
    )


def test_empty_input_distributes_slots_evenly(spark):
    empty_df = documents(spark, [])
    slot_map = rebalance(empty_df, SlotMap(), 8)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(8), 512)
    assert (
        number_within_shards(assign_shards(empty_df, slot_map), slot_map).collect()
        == []
    )


def test_report_balances_shards_and_colocates_identical_texts(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_parquet_rows(sample_dir, "documents")
    }
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text) + 1, crc32(text), "bytes") for doc_id, text in texts.items()
    )
    assert max_shard_imbalance(rows, 8) <= 0.01
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous(rows, "slot")
