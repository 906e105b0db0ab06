"""Test that tree-based BPE encoding matches tiktoken and that decoding restores the text."""

import base64
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from innstar.llm import queries
from innstar.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from innstar.llm.vocabulary import merge_pairs, tokenizer_file
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    read_parquet_rows,
    table,
)
from tests.support import to_multiset, physical_plan

TOKENIZER_PATH = tokenizer_file("byte_bpe_multi_50k.tiktoken")
RANKS = {
    base64.b64decode(a): int(b)
    for a, b in map(bytes.split, TOKENIZER_PATH.read_bytes().splitlines())
}
CODEC = BytePairCodec(TOKENIZER_PATH.read_bytes())


def build_reference_tokenizer(pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=RANKS, special_tokens={}
    )


REFERENCE_TOKENIZER = build_reference_tokenizer()


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.text("aeths'l .1é中🫠\n\t\r\x1c\x85\xa0 \u200b\u3000", max_size=80))
def test_token_ids_match_tiktoken(text):
    assert CODEC.encode(text).tolist() == REFERENCE_TOKENIZER.encode_ordinary(text)


def test_supports_custom_split_pattern():
    pattern = r"\p{L}+ ?|\p{N}{1,2}|[^\p{L}\p{N}]+"
    text = "some 12345 words,  spaced oddly"
    codec = BytePairCodec(TOKENIZER_PATH.read_bytes(), pattern)
    assert codec.encode(text).tolist() == build_reference_tokenizer(
        pattern
    ).encode_ordinary(text)


@pytest.mark.parametrize("seed", range(10))
def test_join_is_exact_and_associative_for_any_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)}
    )
    tokens = [
        *(bytes([value]) for value in range(256)),
        *rng.sample(merged_tokens, len(merged_tokens)),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = BytePairCodec(
        b"\n".join(b"%s %d" % (base64.b64encode(t), r) for t, r in ranks.items())
    )

    def reference_encode(part):
        return tuple(ranks[token] for token in merge_pairs(part, ranks))

    for _ in range(100):
        parts = [bytes(rng.choices(b"ab", k=rng.randrange(30))) for _ in range(3)]
        a, b, c = map(reference_encode, parts)
        expected = reference_encode(b"".join(parts))
        assert (
            codec.join(codec.join(a, b), c)
            == codec.join(a, codec.join(b, c))
            == expected
        )


def test_edge_case_rows_round_trip(spark):
    rows = decode_ids(
        encode_texts(edge_case_documents(spark), TOKENIZER_PATH), TOKENIZER_PATH
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(edge_case_rows())
    for row in rows:
        assert row.ids == REFERENCE_TOKENIZER.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode() and row.score == "extra"
    assert (
        decode_ids(
            encode_texts(documents(spark, []), TOKENIZER_PATH), TOKENIZER_PATH
        ).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[], [RANKS[b"\xe4"]], None, [1, None], [-1], [10**6]]
    encoded_df = table(
        spark, {"ids": pa.list_(pa.int32())}, [(ids,) for ids in id_lists]
    )
    texts = [row.decoded for row in decode_ids(encoded_df, TOKENIZER_PATH).collect()]
    assert texts == [b"", b"\xe4", *[None] * 4]


def test_report_checksums_match_tiktoken(spark, sample_dir):
    def expected_row(doc):
        ids = REFERENCE_TOKENIZER.encode_ordinary(doc["text"])
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    report_df = queries.byte_bpe_round_trip(spark, sample_dir)
    assert to_multiset(report_df) == to_multiset(
        map(expected_row, read_parquet_rows(sample_dir, "documents"))
    )
    assert physical_plan(report_df).count(
        "apply("
    ) == 1 and "Exchange" not in physical_plan(report_df)
