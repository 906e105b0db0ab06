"""Rule-based URL filtering, with a character n-gram classifier for URLs that match no rule.

One Markov model is trained on accepted URLs and another on rejected URLs (see ``markov``). A URL's
length-normalised log-likelihood ratio is converted to a probability by a logistic calibration
fitted on held-out URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    expr,
    lit,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from innstar.llm.markov import (
    MAX_BROADCAST_NGRAMS,
    RatioScorer,
    count_ngrams,
    build_ratio_scorer,
)
from innstar.llm.workers import utf8
from innstar.sources.scratch import materialize, short_lived_tables

ALLOW, BLOCK = "allow", "block"
CALIBRATION_FOLDS = 5
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A log-likelihood ratio scorer with the logistic calibration that maps it to a probability."""

    ratio: RatioScorer
    slope: float
    intercept: float

    def with_block_probability(
        self, pages: DataFrame, url_col: str = "url"
    ) -> DataFrame:
        """Add a ``block_probability`` column. Null URLs are scored as empty strings."""
        output_col = "block_probability"
        probability = 1 / (1 + exp(-self.intercept - self.slope * col(output_col)))
        return self.ratio.added_to(pages, url_col, output_col).withColumn(
            output_col, probability
        )


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The host is parsed after the first '://', with A-Z lowercased. Host and path are empty if the
    URL is null or lacks that separator. Block rules take precedence among rules of equal length.
    If no rule matches, rule and verdict are null. The rules compile to a single expression, so
    keep the list short.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )
    rule_exprs = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    best_match = coalesce(*rule_exprs, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def fit_url_model(
    examples: DataFrame,
    url_col: str = "url",
    label_col: str = "rejected",
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> UrlModel:
    """Train and calibrate both models on rows with a non-null ``label_col`` (true if rejected).

    Calibration uses a fifth of the URLs as a holdout set, scored by models trained on the rest.
    N-grams are never pruned; ``broadcast_grams`` only controls how the models are applied. With no
    training examples, every probability is 0.5.
    """
    urls = examples.filter(col(label_col).isNotNull()).select(
        utf8(url_col).alias("text"),
        col(label_col).alias("is_rejected"),
        (pmod(xxhash64(url_col), lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
    )
    counts = materialize(
        count_ngrams(urls, ["is_rejected", "held_out"])
        .groupBy("gram")
        .agg(
            expr("sum(if(is_rejected, 0, n)) AS accepted"),
            expr("sum(if(is_rejected, n, 0)) AS rejected"),
            expr("sum(if(is_rejected OR held_out, 0, n)) AS trial_accepted"),
            expr("sum(if(is_rejected AND NOT held_out, n, 0)) AS trial_rejected"),
        )
    )
    train = counts.selectExpr(
        "gram", "trial_accepted AS accepted", "trial_rejected AS rejected"
    )
    holdout = urls.filter("held_out").selectExpr("string(text) AS url", "is_rejected")
    with short_lived_tables():
        scored = build_ratio_scorer(train, broadcast_grams).added_to(
            holdout, "url", "ratio"
        )
        histogram = scored.groupBy(F.round("ratio", 2), "is_rejected").count().collect()
    return UrlModel(
        build_ratio_scorer(counts, broadcast_grams),
        *_fit_logistic_calibration(histogram),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    threshold: float = 0.5,
    broadcast_grams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Add the ``apply_rules`` columns and ``block_probability``, with a ``verdict`` for every row.

    URLs that match a rule keep its verdict and serve as training data. The rest, including null
    and empty URLs, are blocked if their probability is strictly above ``threshold``. The full URL
    is scored. All rows are preserved, including duplicates. Existing columns with these names are
    overwritten.

    Models with more than ``broadcast_grams`` n-grams are applied using joins. In that case the
    pages are shuffled once, along with any of their columns selected downstream.
    """
    labeled = apply_rules(pages, rules, url_col)
    examples = labeled.select(url_col, col("verdict") == BLOCK).toDF("url", "rejected")
    model = fit_url_model(examples, broadcast_grams=broadcast_grams)
    scored = apply_rules(model.with_block_probability(pages, url_col), rules, url_col)
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def _fit_logistic_calibration(
    histogram: Sequence[tuple[float, bool, int]],
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method and a weak L2 penalty towards 1 and 0.

    The penalty keeps them finite when the holdout set is small, single-class or fully separable.
    """
    ratio, labels, counts = np.array(sorted(histogram), float).reshape(-1, 3).T
    features = np.column_stack([ratio, np.ones_like(ratio)])
    prior = np.array([1.0, 0.0])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + coefficients - prior
        hessian = (features.T * counts * probs * (1 - probs)) @ features + np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1])
