"""Tests for URL rules and language models, using a reference Witten-Bell. URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from innstar.llm import queries
from innstar.llm.markov import (
    MAX_BROADCAST_NGRAMS,
    BroadcastRatioScorer,
    JoinRatioScorer,
)
from innstar.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, fit_url_model
from tests.llm.corpus import (
    random_text,
    read_parquet_rows,
    table,
    with_clashing_columns,
)
from tests.support import to_multiset

MATCHED_URL_CASES = [
    (
        "https://A.Example.ORG/es/1?x=/#y",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    (
        "http://example.org/en/12#top",
        "example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", BLOCK),
    (
        "http://É.com/fr/" + "x" * 200_000,
        "É.com",
        "/fr/" + "x" * 200_000,
        "com/fr/",
        ALLOW,
    ),
]
UNMATCHED_URL_CASES = [
    ("http://example.org", "example.org", ""),
    ("http://example.org?/es/", "example.org", ""),
    ("http://example.org:80/es/", "example.org:80", "/es/"),
    ("http://borg/", "borg", "/"),
    ("example.org/es/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def pages(spark, urls):
    return table(spark, {"url": pa.string()}, [(url,) for url in urls])


def make_labelled_urls(spark, rows):
    return table(spark, {"url": pa.string(), "rejected": pa.bool_()}, rows)


@pytest.mark.parametrize("broadcast_grams", [MAX_BROADCAST_NGRAMS, 20])
def test_applies_longest_matching_rule_and_classifies_every_url(spark, broadcast_grams):
    pages_df = with_clashing_columns(
        pages(spark, [row[0] for row in MATCHED_URL_CASES + UNMATCHED_URL_CASES])
    )
    rows = filter_urls(
        pages_df, queries.URL_RULES, broadcast_grams=broadcast_grams
    ).collect()
    assert to_multiset(
        (r.url, r.host, r.path, r.rule, r.verdict) for r in rows if r.rule
    ) == to_multiset(MATCHED_URL_CASES)
    assert to_multiset(
        (r.url, r.host, r.path) for r in rows if not r.rule
    ) == to_multiset(UNMATCHED_URL_CASES)
    assert all(
        r.rule or r.verdict == (BLOCK if r.block_probability > 0.5 else ALLOW)
        for r in rows
    )


@pytest.mark.parametrize(
    ("broadcast_grams", "kind"),
    [
        (MAX_BROADCAST_NGRAMS, BroadcastRatioScorer),
        (10, JoinRatioScorer),
        (0, JoinRatioScorer),
    ],
)
def test_log_likelihood_ratio_matches_reference_witten_bell(
    spark, broadcast_grams, kind
):
    def extract_ngrams(url):
        symbols = [None] * 5 + [*url.encode(), None]
        return [(tuple(symbols[i - 5 : i]), symbols[i]) for i in range(5, len(symbols))]

    def mean_log_likelihood(url, train_urls):
        counts_by_context, total = defaultdict(Counter), 0
        for context, symbol in (
            ngram for train_url in train_urls for ngram in extract_ngrams(train_url)
        ):
            for start in range(6):
                counts_by_context[context[start:]][symbol] += 1
        for context, symbol in extract_ngrams(url):
            prob = 1 / 257
            for counts in filter(
                None, (counts_by_context[context[start:]] for start in range(5, -1, -1))
            ):
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
            total += math.log(prob)
        return total / len(extract_ngrams(url))

    allowed_urls = ["http://a.org/news", "http://b.org/né", "http://b.org/né", ""]
    blocked_urls = ["ftp://win.biz/$$"]
    labelled_urls = [(url, url in blocked_urls) for url in allowed_urls + blocked_urls]
    model = fit_url_model(
        make_labelled_urls(spark, [*labelled_urls, ("x", None)]),
        broadcast_grams=broadcast_grams,
    )
    test_urls = ["http://a.org/new", "ftp://b.biz/", "", "ü", "newsnewsnewsnews"]
    assert isinstance(model.ratio, kind)
    assert dict(
        model.ratio.added_to(pages(spark, test_urls), "url", "row").collect()
    ) == pytest.approx(
        {
            url: mean_log_likelihood(url, blocked_urls)
            - mean_log_likelihood(url, allowed_urls)
            for url in test_urls
        }
    )


def test_join_scorer_matches_broadcast_scorer_on_skewed_urls(
    spark, sample_dir, as_if_large
):
    urls = [page["url"] for page in read_parquet_rows(sample_dir, "pages")]
    skewed_df = pages(spark, urls + urls[:1] * len(urls))
    broadcast_rows, join_rows = (
        filter_urls(skewed_df, queries.URL_RULES, broadcast_grams=max_ngrams)
        .orderBy("url")
        .collect()
        for max_ngrams in (MAX_BROADCAST_NGRAMS, 200)
    )
    assert [(row.url, row.verdict) for row in join_rows] == [
        (row.url, row.verdict) for row in broadcast_rows
    ]
    assert [row.block_probability for row in join_rows] == pytest.approx(
        [row.block_probability for row in broadcast_rows], abs=1e-12
    )


def test_model_classifies_urls_with_no_matching_rule(spark):
    rng = random.Random(1)
    vocab_by_label = {ALLOW: "wiki news doc ref", BLOCK: "win cash bet xxx"}
    train_urls = [
        f"http://{label}.test/{random_text(rng, vocab_by_label[label], 3)}"
        for label in [*vocab_by_label] * 200
    ]
    held_out = {
        f"http://new.test/{random_text(rng, vocab_by_label[label], 3)}": label
        for label in [*vocab_by_label] * 50
    }
    rules = [Rule(label, f"{label}.test") for label in vocab_by_label]
    predictions_df = filter_urls(pages(spark, [*train_urls, *held_out]), rules).filter(
        "rule IS NULL"
    )
    assert to_multiset(predictions_df.select("url", "verdict")) == to_multiset(
        held_out.items()
    )


def test_predicts_base_rate_for_uninformative_urls(spark):
    rng = random.Random(1)
    rows = [(f"http://a.test/{rng.getrandbits(40)}", n % 4 == 0) for n in range(4000)]
    model = fit_url_model(make_labelled_urls(spark, rows))
    unseen_df = pages(
        spark, [f"http://a.test/{rng.getrandbits(40)}" for _ in range(100)]
    )
    probs = [
        row.block_probability
        for row in model.with_block_probability(unseen_df).collect()
    ]
    assert sum(probs) / 100 == pytest.approx(0.25, abs=0.05) and max(probs) < 0.5


def test_allows_all_urls_without_training_data(spark):
    (row,) = filter_urls(pages(spark, ["http://a.net/"]), []).collect()
    assert (row.rule, row.verdict, row.block_probability) == (None, ALLOW, 0.5)
    assert filter_urls(pages(spark, []), queries.URL_RULES).collect() == []


def test_url_verdicts_covers_every_page_and_model_agrees_with_rules(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        (p["page_id"],) for p in read_parquet_rows(sample_dir, "pages")
    )
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK)
        for row in rows
        if row.rule
    ]
    assert sum(agreements) >= 0.9 * len(agreements)
