"""Test that the token count of every prefix matches SentencePiece."""

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from innstar.llm import queries
from innstar.llm.token_counts import (
    PrefixCounter,
    token_count,
    tokens_in_prefix,
    truncate_to_token_budget,
    with_prefix_counts,
)
from innstar.llm.vocabulary import tokenizer_file
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    read_parquet_rows,
)
from tests.support import to_multiset, physical_plan

TOKENIZER_PATH = tokenizer_file("piece_bpe_32k.model")
COUNTER = PrefixCounter(TOKENIZER_PATH.read_bytes())
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(TOKENIZER_PATH))


def count(text):
    return len(REFERENCE_TOKENIZER.encode(text or ""))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.text("aeinths  ▁.;\r\n\t1é中🫠", max_size=60)
    | st.text(" a", max_size=60)
    | st.text()
)
def test_prefix_counts_match_encoding_each_prefix_separately(text):
    assert COUNTER.counts(text).tolist() == [
        count(text[:end]) for end in range(len(text) + 1)
    ]


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(spark):
    text = "Unbelievable international understanding, 🫠 and so on"
    counts = [count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    limits = range(-1, len(text) + 3)
    counts_df = with_prefix_counts(
        documents(spark, [(limit, text) for limit in limits]), TOKENIZER_PATH
    )
    result_df = counts_df.select(
        "doc_id",
        truncate_to_token_budget(counts_df.doc_id),
        tokens_in_prefix(counts_df.doc_id),
    )

    def find_longest_prefix(budget):
        return max(
            (text[:end] for end, n in enumerate(counts) if n <= budget), default=None
        )

    assert to_multiset(result_df) == to_multiset(
        (n, find_longest_prefix(n), count(text[: max(n, 0)])) for n in limits
    )


def test_counts_tokens_for_edge_case_rows(spark):
    counts_df = with_prefix_counts(edge_case_documents(spark), TOKENIZER_PATH)
    assert to_multiset(counts_df.select("doc_id", token_count(), "ids")) == to_multiset(
        (doc_id, count(text), "extra") for doc_id, text in edge_case_rows()
    )
    assert with_prefix_counts(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_report_counts_match_sentencepiece(spark, sample_dir):
    report_df = queries.document_token_counts(spark, sample_dir)
    assert to_multiset(report_df) == to_multiset(
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            num_tokens := count(doc["text"]),
            num_tokens > 4096,
        )
        for doc in read_parquet_rows(sample_dir, "documents")
    )
    assert "Exchange" not in physical_plan(report_df)
