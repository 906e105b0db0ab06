"""Test that SimHash components match those from an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from innstar.llm import queries, workers
from innstar.llm.golay import GolayHasher
from innstar.llm.simhash import (
    Fingerprinter,
    bucket_keys,
    drop_near_duplicates,
    fingerprint_components,
    simhash_components,
)
from innstar.sources.scratch import materialize
from tests.llm.brute_force import fingerprint, fingerprint_groups
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    read_parquet_rows,
    table,
)
from tests.support import to_multiset

HASHER = GolayHasher()


def compute_bucket_keys(fingerprints):
    positions, keys = zip(
        *bucket_keys(HASHER, fingerprints.view(np.int64)), strict=True
    )
    return np.concatenate(positions), np.concatenate(keys)


def test_words_one_bit_apart_share_a_codeword():
    # For each data word, the 11 low bits produce every syndrome exactly once.
    words = np.concatenate([(data << 11) + np.arange(2048) for data in (0, 1, 2741)])
    original_keys = set(zip(*HASHER.keys(words), strict=True))
    assert set(np.bincount(HASHER.keys(words)[0])) == {1, 6}
    for bit in range(23):
        shared_keys = original_keys.intersection(
            zip(*HASHER.keys(words ^ (1 << bit)), strict=True)
        )
        assert len({position for position, _ in shared_keys}) == len(words)


@pytest.mark.parametrize("seed", range(8))
def test_every_fingerprint_within_three_bits_shares_a_bucket(seed):
    flip_masks = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    neighbours = np.array(flip_masks, np.uint64) ^ np.uint64(
        random.Random(seed).getrandbits(64)
    )
    positions, keys = compute_bucket_keys(neighbours)
    assert len(np.unique(positions[np.isin(keys, keys[positions == 0])])) == len(
        neighbours
    )


def test_unrelated_fingerprints_rarely_collide():
    _, keys = compute_bucket_keys(
        np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64)
    )
    assert len(keys) - len(np.unique(keys)) < 100 and len(keys) < 40 * 20_000


@pytest.mark.parametrize("distance, block_rows", [(3, 16), (1, 1024)])
def test_components_match_brute_force_with_skewed_buckets(spark, distance, block_rows):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        base = fingerprints[0] if rng.random() < 0.4 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    signed_fingerprints = dict(
        zip(
            rng.sample(range(-99, 9999), len(fingerprints)),
            (fp - 2**63 for fp in fingerprints),
        )
    )
    fingerprints_df = table(
        spark,
        {"id": pa.int64(), "fingerprint": pa.int64()},
        signed_fingerprints.items(),
    )
    result_df = fingerprint_components(fingerprints_df, distance, block_rows).select(
        "id", "component_id"
    )
    assert to_multiset(result_df) == to_multiset(
        fingerprint_groups(signed_fingerprints, distance).items()
    )


def test_edge_case_rows_are_fingerprinted_and_deduplicated(spark):
    docs_df = edge_case_documents(spark)
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in edge_case_rows()]
    components = fingerprint_groups(
        {doc_id: value for doc_id, value in fingerprints if doc_id is not None}
    )
    actual = [
        (doc_id, bits % 2**64, component_id)
        for doc_id, bits, component_id in simhash_components(docs_df).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, value, components.get(doc_id)) for doc_id, value in fingerprints
    )
    assert [components[doc_id] for doc_id in (0, 1, 2, 3, 6, 7)] == [0, 0, 0, 0, 6, 6]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df) == to_multiset(
        row for row in to_multiset(docs_df) if components.get(row[0]) == row[0]
    )


def test_hot_id_keeps_one_row_if_canonical_and_none_otherwise(spark, at_either_size):
    retained_rows = [
        (1, "the first text"),
        (3, "rival b"),
        (4, "on its own"),
        *[(None, "no id")] * 60,
    ]
    dropped_rows = [(1, "the first text"), (2, "The first text"), (3, "rival a")] * 60
    docs_df = materialize(documents(spark, retained_rows + dropped_rows))
    assert to_multiset(drop_near_duplicates(docs_df).drop("lang")) == to_multiset(
        retained_rows
    )


def test_avoids_shuffling_text_when_few_ids_are_dropped(spark):
    docs_df = materialize(
        documents(spark, enumerate(["one text", "One text", "another"]))
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("length", [1, 5])
def test_shingles_span_block_boundaries_in_long_text(length):
    separator = " " * workers.BLOCK_LENGTH
    texts = [
        separator.join(f"w{n}" for n in range(num_words)) for num_words in (2, 5, 8)
    ]
    hasher = Fingerprinter(length)
    actual = hasher.of_all([text.encode() for text in texts]).to_pylist()
    assert [bits % 2**64 for bits in actual] == [
        fingerprint(text, length) for text in texts
    ]


def test_empty_input_returns_no_rows_and_distance_above_limit_is_rejected(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="up to 3 bits"):
        simhash_components(documents(spark, []), max_distance=4)


def test_report_matches_brute_force_with_hot_key_splitting(
    spark, sample_dir, as_if_large
):
    fingerprints = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in read_parquet_rows(sample_dir, "documents")
    }
    components = fingerprint_groups(fingerprints)
    assert to_multiset(queries.simhash_duplicates(spark, sample_dir)) == to_multiset(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
