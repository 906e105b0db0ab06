"""Test language identification against a reference naive Bayes model and on held-out documents."""

import math
import random
from collections import Counter
from zlib import crc32

import pytest

from innstar.llm import queries
from innstar.llm.language_id import (
    BUCKETS,
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)
from tests.support import to_multiset

SYLLABLES = {"aa": "ka lo mi ta ne", "bb": "sch ung ta ei rü"}
RNG = random.Random(1)
TRAINING_ROWS = [
    (0, random_text(RNG, SYLLABLES[lang], 40), lang) for lang in ["aa"] * 9 + ["bb"] * 4
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*TRAINING_ROWS, (1, None, "cc"), (2, "zzz", None)])
    )


def count_ngrams(text):
    padded_words = [f" {word} " for word in text.lower().split()]
    ngrams = (
        w[start : start + n]
        for w in padded_words
        for n in (1, 2, 3)
        for start in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_scores_match_naive_bayes_posteriors_scaled_by_ngram_coverage(spark, model):
    texts_by_lang = {
        lang: [row[1] for row in TRAINING_ROWS if row[2] == lang] for lang in SYLLABLES
    }
    ngram_counts = {
        lang: count_ngrams(" ".join(texts_by_lang[lang])) for lang in SYLLABLES
    }

    def joint_score(text, lang):
        counts = ngram_counts[lang]
        likelihoods = (
            0.99 * counts[g] / counts.total() + 0.01 / BUCKETS
            for g in count_ngrams(text).elements()
        )
        return len(texts_by_lang[lang]) * math.prod(likelihoods)

    docs_df = documents(spark, enumerate(["ta", "Ta tata", "t", "e", "taei"]))
    for row in identify_languages(docs_df, model).collect():
        joint_scores = {lang: joint_score(row.text, lang) for lang in SYLLABLES}
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        posterior = max(joint_scores.values()) / sum(joint_scores.values())
        in_vocabulary = [
            ngram in ngram_counts[row.lang_pred]
            for ngram in count_ngrams(row.text).elements()
        ]
        assert row.score == pytest.approx(
            posterior * sum(in_vocabulary) / len(in_vocabulary), abs=1e-4
        )


def test_filters_out_unseen_languages(spark, model):
    texts = [
        random_text(RNG, syllables, 500)
        for syllables in (SYLLABLES["bb"], "да не ли жу", "中 文 字")
    ]
    filtered_df = filter_by_language(documents(spark, enumerate(texts)), model)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset([(0,)])


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{random_text(RNG, SYLLABLES['aa'], 50_000)} {random_text(RNG, SYLLABLES['bb'], 150_000)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs_df = edge_case_documents(spark)
    rows = identify_languages(docs_df, model).collect()
    assert model.languages == ("aa", "bb") and to_multiset(
        row[:2] for row in rows
    ) == to_multiset(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= has_letter
    filtered_df = filter_by_language(docs_df, model, min_score=0, languages=["aa"])
    assert filtered_df.schema == docs_df.schema
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        row[:1] for row in rows if row.lang_pred == "aa"
    )


def test_tie_resolves_to_first_language_and_scores_below_threshold(spark):
    docs_df = documents(spark, [(1, "same", lang) for lang in ("cc", "bb", "aa")])
    tied_model = fit_language_model(docs_df)
    predictions_df = identify_languages(docs_df, tied_model).select(
        "lang_pred", "score"
    )
    assert to_multiset(predictions_df) == to_multiset([("aa", 1 / 3)] * 3)
    assert filter_by_language(docs_df, tied_model).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "words"), (2, "12")])
    empty_model = fit_language_model(empty_df)
    predictions_df = identify_languages(docs_df, empty_model).select(
        "lang_pred", "score"
    )
    assert to_multiset(predictions_df) == to_multiset([("und", 0.0)] * 2)
    assert to_multiset(
        filter_by_language(docs_df, empty_model).select("doc_id")
    ) == to_multiset([(1,)])
    assert identify_languages(empty_df, empty_model).collect() == []


def test_rejects_too_many_distinct_languages(spark):
    docs_df = documents(spark, [(n, "text", str(n)) for n in range(MAX_LANGUAGES + 1)])
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(docs_df)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (n, crc32(b"%d" % n) % 5 == 0) for n in true_labels
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
