"""Test text normalization, term matching and lexicon fitting, using made-up toxic terms."""

import random
import re
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innstar.llm import queries
from innstar.llm.folding import TextNormalizer
from innstar.llm.lexicon_fit import fit_lexicon
from innstar.llm.toxicity import Lexicon, Matcher, drop_toxic, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    table,
)
from tests.support import to_multiset

NORMALIZER = TextNormalizer()
LEXICON = Lexicon(
    {"snork": 2, "grub*": 1, "grubby snork": 4}, ("snork tube", "grubs*"), 0.5
)
MATCHER = Matcher(LEXICON)
WORDS = "snork snorkel unsnork tube grub grubby grubs grubstake x".split()
HARMLESS_SYLLABLES = "ka mo ti ne ru pa ve do"


def labels(spark, rows):
    return table(spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, rows)


@pytest.mark.parametrize(
    "disguise",
    [
        "SLOBEAT",
        "5l0b347",
        "$1obe@t",
        "ѕlοbеаt",
        "slóbéat",
        "ｓｌｏｂｅａｔ",
        "𝐬𝐥𝐨𝐛𝐞𝐚𝐭",
        "slo\u200bbeat",
    ],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert NORMALIZER(f"a\n{disguise}!!! b") == NORMALIZER("a slobeat b")


def test_strips_standalone_numbers_and_trailing_symbols():
    assert NORMALIZER("$455, word$$$ 1337!") == " word "


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(WORDS)))
def test_weights_match_regex_search(words):
    text = " ".join(words)
    phrase_matches = len(re.findall(r"\bgrubby snork\b", text))
    stem_matches = len(re.findall(r"\bgrub(?!s)", text)) - phrase_matches
    word_matches = len(re.findall(r"\bsnork\b(?! tube)", text))
    (actual,) = MATCHER.measure([text.encode()]).to_pylist()
    assert actual == {
        "weight": 4 * phrase_matches + stem_matches + 2 * word_matches,
        "words": max(len(words), 1),
    }


def test_scores_reflect_term_density_over_full_text(spark):
    texts = [
        "you 5n0rk",
        "a grub lies here",
        f"{LONG_TEXT} snork",
        LONG_TEXT + " snork" * 200,
    ]
    rows = (
        score_toxicity(documents(spark, enumerate(texts)), LEXICON)
        .drop("text")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 1, 0, 1]
    assert (
        rows[1].score == 0.7 and 0 < rows[2].score < rows[1].score < rows[0].score < 1
    )


def test_edge_case_rows_score_zero_and_are_retained(spark):
    docs_df = edge_case_documents(spark)
    scored_df = score_toxicity(docs_df, LEXICON).select("doc_id", "score", "predicted")
    assert to_multiset(scored_df) == to_multiset(
        (doc_id, 0.0, 0) for doc_id, _ in edge_case_rows()
    )
    assert to_multiset(drop_toxic(docs_df, LEXICON)) == to_multiset(docs_df)
    assert score_toxicity(documents(spark, []), LEXICON).collect() == []


def test_learns_terms_stems_and_exceptions_and_counts_duplicates_once(spark):
    rng = random.Random(1)
    examples = [
        (
            f"{random_text(rng, HARMLESS_SYLLABLES, 30)} snork {random_text(rng, HARMLESS_SYLLABLES, 3)}",
            1,
        )
        for _ in range(40)
    ]
    examples += [
        (
            f"{random_text(rng, HARMLESS_SYLLABLES, 30)} grub{random_text(rng, HARMLESS_SYLLABLES, 1)}",
            1,
        )
        for _ in range(40)
    ]
    examples += [
        (f"{random_text(rng, HARMLESS_SYLLABLES, 30)} snork tube", 0) for _ in range(5)
    ]
    examples += [(random_text(rng, HARMLESS_SYLLABLES, 30), 0) for _ in range(400)]
    examples += [("a wednesday snork", 1)] * 100 + [(None, 1), ("", 0), ("snork", None)]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels_df = labels(
        spark,
        [*((doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)), (None, 1)],
    )
    lexicon = fit_lexicon(docs_df, labels_df.union(labels_df))
    assert (
        set(lexicon.terms) == {"snork", "grub*"} and "snork tube" in lexicon.exceptions
    )
    unseen_texts = ["ka $nork mo", "ka grubzzz", "ka snork tube", "a wednesday"]
    scored_df = score_toxicity(documents(spark, enumerate(unseen_texts)), lexicon)
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0, 0]


@pytest.mark.parametrize("known", [[], [(4, 1), (5, 1)], [(0, 1), (1, 0), (13, 0)]])
def test_insufficient_labels_produce_empty_lexicon(spark, known):
    docs_df = edge_case_documents(spark)
    lexicon = fit_lexicon(docs_df, labels(spark, known))
    assert not lexicon.terms and drop_toxic(docs_df, lexicon).count() == len(
        edge_case_rows()
    )


def test_precision_and_recall_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_parquet_rows(data_dir / "sf0.1", "labels")
    }
    rows = queries.toxicity_scores(spark, str(data_dir / "sf0.1")).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    confusion_matrix = to_multiset(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )
