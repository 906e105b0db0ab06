"""Deterministic sampling based only on a seed and each row's key, so reruns are reproducible."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from innstar.operators.ranking import add_row_numbers
from innstar.operators.timeline import Timeline, sum_before
from innstar.sources.scratch import materialize

# Weights are scaled to integers that sum to at most this value, which matches the precision of a
# double. Integer sums do not depend on evaluation order, so the cumulative ranges have no gaps.
HASH_RANGE = 2**52
MIN_BUCKETS = 4096


def mark_exact_sample(
    df: DataFrame,
    key: str,
    seed: int,
    share: float | None = None,
    size: int | None = None,
) -> DataFrame:
    """Mark exactly ``size`` rows, or a ``share`` rounded to the nearest row, as ``chosen``.

    ``key`` must be unique. Every row has the same probability of being sampled.
    """
    if (share is None) == (size is None):
        raise ValueError("give either a share or a size")
    if share is not None and not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {share}")
    hashed = df.selectExpr("*", f"xxhash64({seed}L, {key}) AS _draw")
    numbered, row_count = add_row_numbers(hashed, ["_draw", key], "_turn")
    if size is None:
        size = math.floor(Fraction(str(share)) * row_count + Fraction(1, 2))
    return numbered.selectExpr(*df.columns, f"_turn <= {size} AS chosen")


def assign_by_weight(
    df: DataFrame, key: str, weights: DataFrame, category: str, seed: int
) -> DataFrame:
    """Assign each row a ``category`` from ``weights`` with probability proportional to ``weight``.

    Each category covers a range of the cumulative weight, and each key hashes into one range. The
    range join uses equal-width buckets, so a large weight cannot cause skew. The category is null
    only if no weight is positive and finite.
    """
    raw_weights = weights.selectExpr(category, "double(weight) AS _weight", "0 AS _all")
    valid_weights = materialize(
        raw_weights.filter("_weight > 0 AND _weight < double('inf')")
    )
    count, max_weight = valid_weights.selectExpr(
        "count(*)", "nvl(max(_weight), 1)"
    ).first()
    scaled = valid_weights.selectExpr(
        "*", f"ceil(_weight / {max_weight!r}D * {HASH_RANGE // max(count, 1)}) AS _held"
    )
    total = scaled.agg(F.sum("_held")).first()[0] or 1
    width = -(-total // max(count, MIN_BUCKETS))
    ranges = Timeline(scaled, ["_all"], [category, "_held"]).scan(
        scaled, _first=sum_before("_held")
    )
    bucket_sql = (
        f"explode(sequence(_first div {width}, (_first + _held - 1) div {width}))"
    )
    buckets = materialize(
        ranges.selectExpr(f"{bucket_sql} AS _bucket", "_first", "_held", category)
    )
    position_sql = (
        f"floor((xxhash64({seed}L, {key}) >>> 12) / {HASH_RANGE} * {total}) AS _ticket"
    )
    in_range = f"_ticket div {width} = _bucket AND _ticket >= _first AND _ticket < _first + _held"
    joined = df.selectExpr("*", position_sql).join(buckets, expr(in_range), "left")
    return joined.select(*df.columns, category)
