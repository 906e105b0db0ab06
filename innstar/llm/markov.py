"""Exact likelihood ratio scoring with two character language models of any size.

One Markov model is trained on accepted strings and one on rejected strings. Each predicts a byte
from up to five preceding bytes and interpolates lower orders with Witten-Bell smoothing, so the
effective order depends on the training data. A symbol's probability is its discounted probability
given the context, plus the context's backoff weight times its probability at the next lower order.

N-grams are never pruned. Models with few enough n-grams are broadcast. Larger ones stay in a
DataFrame and are applied through joins, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_divide,
)

from innstar.llm.workers import PerWorker, run_starts, struct_array, text_slices, utf8
from innstar.operators.skew import lookup_join
from innstar.sources.scratch import materialize

MODELS = ("accepted", "rejected")
MAX_NGRAM_LENGTH = 6
# A symbol is a byte value plus one, or the boundary marker at either end of a string. An n-gram
# packs its symbols into one integer, with the predicted symbol in the lowest bits.
SYMBOL_BITS = 9
BOUNDARY = 257
# An n-gram takes at most 64 bytes across both models, so a broadcast stays under 64 MB.
MAX_BROADCAST_NGRAMS = 1_000_000


class _SortedLookup(NamedTuple):
    """Lookup table backed by binary search over sorted integer keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(query_keys), default)
        indices = np.searchsorted(self.keys, query_keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


class _MarkovModel:
    def __init__(self, sorted_ngrams: np.ndarray, counts: np.ndarray):
        ngrams = sorted_ngrams[counts > 0]
        counts = counts[counts > 0]
        starts = run_starts(ngrams >> SYMBOL_BITS)
        num_successors = np.diff(starts, append=len(ngrams))
        totals = np.add.reduceat(counts + 1, starts)
        self._shares = _SortedLookup(ngrams, counts / np.repeat(totals, num_successors))
        self._left_over = _SortedLookup(
            ngrams[starts] >> SYMBOL_BITS, num_successors / totals
        )

    def log_probabilities(self, max_order_ngrams: np.ndarray) -> np.ndarray:
        probability = np.full(len(max_order_ngrams), 1 / BOUNDARY)
        for ngrams in _iter_ngram_orders(max_order_ngrams):
            probability *= self._left_over.get(ngrams >> SYMBOL_BITS, 1.0)
            probability += self._shares.get(ngrams, 0.0)
        return np.log(probability)


class BroadcastRatioScorer(NamedTuple):
    """Scorer that broadcasts both models to every worker to avoid a shuffle."""

    accepted: _MarkovModel
    rejected: _MarkovModel

    def added_to(self, df: DataFrame, text: str, output_col: str) -> DataFrame:
        """Add each text's rejected-to-accepted log-likelihood ratio, in nats per symbol."""
        scorer = PerWorker(df.sparkSession, BroadcastRatioScorer, *self)
        return df.withColumn(
            output_col,
            scorer.over_texts(BroadcastRatioScorer.per_symbol, text, "double"),
        )

    def per_symbol(self, texts: Sequence[bytes]) -> pa.Array:
        ngrams, inverse = np.unique(
            _extract_max_order_ngrams(texts), return_inverse=True
        )
        log_ratios = self.rejected.log_probabilities(
            ngrams
        ) - self.accepted.log_probabilities(ngrams)
        return pa.array(
            _sums_by_text(log_ratios[inverse], texts) / _symbol_counts(texts)
        )


class JoinRatioScorer(NamedTuple):
    """Scorer that keeps both models in a ``counts`` DataFrame and applies them through joins.

    Each distinct text is scored once, and the log ratio of each distinct n-gram is computed once.
    The log ratios of the ``broadcast_grams`` most frequent n-grams are broadcast. Only the
    remaining n-grams go through a shuffle join, so that join has no hot keys.
    """

    counts: DataFrame
    broadcast_grams: int

    def added_to(self, df: DataFrame, text: str, output_col: str) -> DataFrame:
        """Add each text's rejected-to-accepted log-likelihood ratio, in nats per symbol."""
        keyed_df = df.select(utf8(text).alias("text"), struct("*").alias("row"))
        ratios = self._per_symbol(materialize(keyed_df.select("text").distinct()))
        passthrough_cols = (
            name for name in df.columns if name.lower() != output_col.lower()
        )
        return lookup_join(keyed_df, ratios, ["text"]).select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            col("ratio").alias(output_col),
        )

    def _per_symbol(self, texts: DataFrame) -> DataFrame:
        log_ratios = materialize(_compute_log_ratios(self.counts, count_ngrams(texts)))
        hot_ngrams = log_ratios.orderBy(desc("n"), "gram").limit(self.broadcast_grams)
        lookup = PerWorker(
            texts.sparkSession,
            _SortedLookup,
            *_collect_sorted_by_ngram(hot_ngrams.select("gram", "gain")),
        )
        lookup_result = lookup.over_texts(
            _lookup_log_ratios, "text", "known double, rare array<long>"
        )
        partial_scores = materialize(
            texts.select(
                "text",
                monotonically_increasing_id().alias("serial"),
                lookup_result["known"].alias("known"),
                lookup_result["rare"].alias("rare"),
            )
        )
        rare_scores = (
            partial_scores.select("serial", explode("rare").alias("gram"))
            .join(log_ratios, "gram")
            .groupBy("serial")
            .agg(F.sum("gain").alias("rest"))
        )
        ratio_expr = "(known + coalesce(rest, 0)) / (length(text) + 1) AS ratio"
        return materialize(
            partial_scores.join(rare_scores, "serial", "left").selectExpr(
                "text", ratio_expr
            )
        )


RatioScorer = BroadcastRatioScorer | JoinRatioScorer


def count_ngrams(df: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Return partial counts ``n`` of each ``gram`` in binary ``text``, by the boolean ``flags``."""
    schema = ", ".join([*(f"{flag} boolean" for flag in flags), "gram long", "n long"])
    return df.select("text", *flags).mapInArrow(partial(_count_batches, flags), schema)


def build_ratio_scorer(
    counts: DataFrame, broadcast_grams: int = MAX_BROADCAST_NGRAMS
) -> RatioScorer:
    """Build a scorer from materialized ``accepted`` and ``rejected`` counts per ``gram``."""
    counts = counts.select("gram", *MODELS).filter("accepted + rejected > 0")
    if counts.count() > broadcast_grams:
        return JoinRatioScorer(counts, broadcast_grams)
    ngrams, *counts_by_model = _collect_sorted_by_ngram(counts)
    return BroadcastRatioScorer(
        *(_MarkovModel(ngrams, model_counts) for model_counts in counts_by_model)
    )


def _compute_log_ratios(counts: DataFrame, input_counts: DataFrame) -> DataFrame:
    """Return the log ratio (``gain``) and count (``n``) of each max-order n-gram in the input.

    Probabilities are interpolated from lower orders to higher ones. At most ``BOUNDARY`` n-grams
    share a context or a lower-order n-gram, so neither the window nor the joins can be skewed.
    """
    context_window = Window.partitionBy(shiftright("gram", SYMBOL_BITS))
    smoothing_cols = {}
    for model in MODELS:
        num_successors = count_if(col(model) > 0).over(context_window)
        total = F.sum(model).over(context_window) + num_successors
        smoothing_cols[f"{model}_share"] = coalesce(try_divide(model, total), lit(0.0))
        smoothing_cols[f"{model}_left_over"] = coalesce(
            try_divide(num_successors, total), lit(1.0)
        )
    smoothing_terms = materialize(
        counts.unionByName(input_counts, allowMissingColumns=True)
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in (*MODELS, "n")))
        .withColumns(smoothing_cols)
        .filter("n > 0")
        .drop(*MODELS)
    )

    def filter_by_order(order: int) -> DataFrame:
        return smoothing_terms.filter(
            col("gram").between(_suffix_mask(order - 1) + 1, _suffix_mask(order))
        )

    interpolated_cols = {
        model: expr(f"{model}_share + {model}_left_over * {model}") for model in MODELS
    }
    uniform_cols = dict.fromkeys(MODELS, lit(1 / BOUNDARY))
    probabilities = (
        filter_by_order(1).withColumns(uniform_cols).withColumns(interpolated_cols)
    )
    for order in range(2, MAX_NGRAM_LENGTH + 1):
        probabilities = (
            filter_by_order(order)
            .withColumn("shorter", col("gram").bitwiseAND(_suffix_mask(order - 1)))
            .join(
                probabilities.select(col("gram").alias("shorter"), *MODELS), "shorter"
            )
            .drop("shorter")
            .withColumns(interpolated_cols)
        )
    return probabilities.selectExpr("gram", "n", "ln(rejected) - ln(accepted) AS gain")


def _lookup_log_ratios(gains: _SortedLookup, texts: Sequence[bytes]) -> pa.StructArray:
    """Return each text's sum of log ratios found in ``gains``, along with its unmatched n-grams."""
    ngrams = _extract_max_order_ngrams(texts)
    log_ratios = gains.get(ngrams, np.nan)
    is_rare = np.isnan(log_ratios)
    offsets = np.append(0, _sums_by_text(is_rare, texts).cumsum()).astype(np.int32)
    return struct_array(
        known=_sums_by_text(np.nan_to_num(log_ratios), texts),
        rare=pa.ListArray.from_arrays(offsets, ngrams[is_rare]),
    )


def _count_batches(
    flags: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values in product((False, True), repeat=len(flags)):
            flag_values, filtered_batch = dict(zip(flags, values, strict=True)), batch
            for flag, value in flag_values.items():
                filtered_batch = filtered_batch.filter(
                    pc.equal(filtered_batch[flag], value)
                )
            for texts in text_slices(filtered_batch["text"]):
                max_order_ngrams, occurrences = np.unique(
                    _extract_max_order_ngrams(texts), return_counts=True
                )
                ngrams, inverse = np.unique(
                    list(_iter_ngram_orders(max_order_ngrams)), return_inverse=True
                )
                counts = np.bincount(
                    inverse.ravel(), np.tile(occurrences, MAX_NGRAM_LENGTH)
                )
                flag_cols = {
                    flag: np.full(len(ngrams), value)
                    for flag, value in flag_values.items()
                }
                yield pa.record_batch(
                    flag_cols | {"gram": ngrams, "n": counts.astype(np.int64)}
                )


def _collect_sorted_by_ngram(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().sort_by("gram").columns]


def _extract_max_order_ngrams(texts: Sequence[bytes]) -> np.ndarray:
    """Return one max-order n-gram for each byte of each text, plus one for its end boundary."""
    lengths = _symbol_counts(texts)
    byte_symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    symbols = np.insert(byte_symbols, (lengths - 1).cumsum(), BOUNDARY)
    positions = np.arange(len(symbols)) - np.repeat(lengths.cumsum() - lengths, lengths)
    ngrams = symbols.copy()
    for lag in range(1, MAX_NGRAM_LENGTH):
        ngrams |= np.where(positions >= lag, np.roll(symbols, lag), BOUNDARY) << (
            SYMBOL_BITS * lag
        )
    return ngrams


def _iter_ngram_orders(max_order_ngrams: np.ndarray) -> Iterator[np.ndarray]:
    return (
        max_order_ngrams & _suffix_mask(order)
        for order in range(1, MAX_NGRAM_LENGTH + 1)
    )


def _suffix_mask(num_symbols: int) -> int:
    """Return a bitmask that selects the last ``num_symbols`` symbols of an n-gram."""
    return (1 << (SYMBOL_BITS * num_symbols)) - 1


def _symbol_counts(texts: Sequence[bytes]) -> np.ndarray:
    return np.array([len(text) + 1 for text in texts])


def _sums_by_text(symbol_values: np.ndarray, texts: Sequence[bytes]) -> np.ndarray:
    lengths = _symbol_counts(texts)
    return np.add.reduceat(symbol_values, lengths.cumsum() - lengths)
