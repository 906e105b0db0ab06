"""Test that sequence packing preserves all tokens, respects capacity and uses few sequences."""

import math
import random
from collections import Counter, defaultdict
from struct import pack
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from innstar.llm import queries
from innstar.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    widen_token_ids,
)
from innstar.llm.packing_plan import (
    pack_best_fit_decreasing,
    find_exact_fit_patterns,
    plan_sequences,
    sequence_count,
)
from innstar.llm.vocabulary import tokenizer_file
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import to_multiset, max_task_share

TOKENIZER_PATH = tokenizer_file("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


def reference_chunks(rows, capacity):
    encodings = REFERENCE_TOKENIZER.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        ids = [*encoding.ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), pack(
                f"<{len(chunk)}I", *chunk
            )


def count_best_fit_bins(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


def collect_and_check_sequences(rows, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    end_offsets = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id] <= capacity - row.length
        end_offsets[row.sequence_id] += row.length
        sequences[row.sequence_id].append(row)
    return sequences


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_plan_uses_each_chunk_once_and_is_no_worse_than_best_fit(counts):
    plan = plan_sequences(counts, 30)
    used_counts = Counter()
    for chunks, num_sequences, remaining in plan:
        assert num_sequences > 0 and 0 <= remaining == 30 - sum(chunks.elements())
        used_counts.update(
            {length: count * num_sequences for length, count in chunks.items()}
        )
    assert used_counts == counts
    assert sequence_count(plan) <= sequence_count(pack_best_fit_decreasing(counts, 30))
    assert sequence_count(pack_best_fit_decreasing(counts, 30)) == count_best_fit_bins(
        used_counts.elements(), 30
    )


@pytest.mark.parametrize(
    "lengths, first",
    [
        ([60, 40, 39], [60, 40]),
        ([60, 39, 25, 15], [60, 25, 15]),
        ([60, 39, 20, 17, 12, 11], [60, 17, 12, 11]),
        ([60, 39, 20, 20], [60, 20, 20]),
    ],
)
def test_exact_fit_fills_gap_with_up_to_three_available_chunks(lengths, first):
    assert find_exact_fit_patterns(Counter(lengths), 100)[0].pieces == Counter(first)


def test_exact_fit_uses_fewer_sequences_than_best_fit_at_scale():
    rng = random.Random(1)
    counts = Counter(min(int(rng.lognormvariate(5, 0.4)), 512) for _ in range(5000))
    counts = {length: count * 10**9 for length, count in counts.items()}
    lower_bound = sum(length * count for length, count in counts.items()) / 512
    num_sequences = sequence_count(plan_sequences(counts, 512))
    assert (
        num_sequences
        < 1.002 * lower_bound
        < sequence_count(pack_best_fit_decreasing(counts, 512))
    )


def test_edge_case_rows_are_packed_and_assembled_without_token_loss(spark):
    chunks_df = chunk_documents(
        edge_case_documents(spark), TOKENIZER_PATH, 1000, end_id=1, by_words=True
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'x' AS offset", "'x' AS lane"), 1000
    )
    rows = packed_df.collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        (*chunk, "x") for chunk in reference_chunks(edge_case_rows(), 1000)
    )
    assert to_multiset(
        assemble_sequences(packed_df).select("sequence_id", "ids")
    ) == to_multiset(
        (sequence_id, b"".join(row.ids for row in chunks))
        for sequence_id, chunks in collect_and_check_sequences(rows, 1000).items()
    )
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), TOKENIZER_PATH, 8, 1), 8
        ).collect()
        == []
    )


def test_two_byte_ids_widen_losslessly_and_overflow_is_rejected(spark):
    two_byte_df = chunk_documents(
        edge_case_documents(spark), TOKENIZER_PATH, 1000, 1, by_words=True, id_bytes=2
    )
    assert to_multiset(two_byte_df.withColumn("ids", widen_token_ids())) == to_multiset(
        reference_chunks(edge_case_rows(), 1000)
    )
    empty_ids_df = spark.sql("SELECT explode(array(X'', NULL)) AS ids")
    assert [row[0] for row in empty_ids_df.select(widen_token_ids()).collect()] == [
        b"",
        None,
    ]
    with pytest.raises(ValueError, match="cannot be stored in 2 bytes"):
        chunk_documents(
            documents(spark, []), TOKENIZER_PATH, 8, end_id=65_536, id_bytes=2
        )


def test_per_word_tokenization_matches_reference_on_random_text(spark):
    rng = random.Random(1)
    alphabet = "aWSst'.,?! \n\x1c\x00É\u030a1中İ\u0958<|"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(25))))
        for doc_id in range(5000)
    ]
    chunks_df = chunk_documents(
        documents(spark, rows), TOKENIZER_PATH, 16, end_id=1, by_words=True
    )
    assert to_multiset(chunks_df) == to_multiset(reference_chunks(rows, 16))


def test_whitespace_sensitive_tokenizer_requires_full_text(spark):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    docs_df = documents(spark, [(1, "a  b\n")])
    ids = [*Tokenizer.from_file(str(tokenizer_path)).encode("a  b\n").ids, 7]
    assert chunk_documents(docs_df, tokenizer_path, 8, 7).first().ids == pack(
        f"<{len(ids)}I", *ids
    )
    with pytest.raises(Exception, match="heeds white space"):
        chunk_documents(docs_df, tokenizer_path, 8, 7, by_words=True).collect()


def test_identical_chunks_do_not_cause_task_skew(spark):
    chunks_df = spark.range(9000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 7, id % 50 + 1) AS length",
    )
    assert max_task_share(spark, lambda: pack_chunks(chunks_df, 64)) < 0.12


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 9 + 1 AS length"
    )
    assert to_multiset(pack_chunks(chunks_df, 16)) == to_multiset(
        pack_chunks(chunks_df.repartition(5), 16)
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(chunks_df, 8)


def test_report_uses_minimum_number_of_sequences(spark, sample_dir):
    rows = queries.packed_documents(spark, sample_dir).collect()
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(sample_dir, "documents")
    ]
    expected = ((*chunk[:4], crc32(chunk[4])) for chunk in reference_chunks(docs, 4096))
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert len(collect_and_check_sequences(rows, 4096)) == math.ceil(
        sum(row.length for row in rows) / 4096
    )
