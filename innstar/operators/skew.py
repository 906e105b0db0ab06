"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It
does not help with windows, or when one side is an aggregate, as lookup tables usually are. Hot keys
are therefore detected from a sample, which affects only partitioning and never the results.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    reverse,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from innstar.session import MIN_SLICE_ROWS
from innstar.sources.sizes import fits_broadcast, is_small

# A slice is a fraction of an average partition, so a few can safely hash to the same partition.
SLICES_PER_PARTITION = 4
MAX_SLICES = 10_000
SAMPLED_ROWS_PER_SLICE = 20


@dataclass(frozen=True)
class Sample:
    """The ``rows`` sampled from a DataFrame, at a ``rate`` high enough to detect every hot key."""

    rows: DataFrame
    rate: float
    is_of_small_input: bool

    @classmethod
    def of(cls, probe: Probe) -> Sample:
        if isinstance(probe, Sample):
            return probe
        rate = min(SAMPLED_ROWS_PER_SLICE / MIN_SLICE_ROWS.of(probe.sparkSession), 1.0)
        return cls(probe.sample(rate, seed=1), rate, is_small(probe))

    def estimated_rows(self) -> int:
        """Estimate the input row count, erring on the high side if the sample is tiny."""
        return round((self.rows.count() + 1) / self.rate)


# Input for hot key detection: a DataFrame or an existing sample.
Probe = DataFrame | Sample


@contextmanager
def shared_sample(rows: DataFrame) -> Iterator[Sample]:
    """Yield a reusable sample, cached within the block so a large input is scanned at most once."""
    sample = Sample.of(rows)
    if not sample.is_of_small_input:
        sample.rows.persist()
    try:
        yield sample
    finally:
        sample.rows.unpersist()


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and the boundaries that split their rows into slices of roughly equal size.

    Each boundary in ``cuts`` is a key hash followed by values of the ``order`` columns. Boundaries
    are sorted, and there are at most ``MAX_SLICES`` of them regardless of data size.
    """

    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    cuts: tuple[Row, ...] = ()
    cut_type: StructType | None = None

    def __bool__(self) -> bool:
        return bool(self.cuts)

    @property
    def has_crowded_place(self) -> bool:
        """Whether more rows tie on key and order than fit in a slice; ties cannot be split."""
        return len(set(self.cuts)) < len(self.cuts)

    def contains(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hashes = ", ".join(
            f"{value}L" for value in sorted({bound[0] for bound in self.cuts})
        )
        return expr(f"xxhash64({', '.join(self.key)}) IN ({hashes})")

    def with_slice(self, rows: DataFrame, column: str) -> DataFrame:
        """Add a slice ID that increases in sort order within a hot key and is 0 for other keys.

        A binary search counts the boundaries at or before the row. Each step is a projection,
        because projections use codegen, whereas a higher-order function would be interpreted.
        """
        bounds = self._cut_array()
        slice_id = col(column)
        sort_key = struct(xxhash64(*self.key), *self.order).cast(self.cut_type)
        rows = rows.withColumns(
            {"_place": when(self.contains(), sort_key), column: lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate_id = slice_id + (1 << bit)
            reaches_bound = col("_place") >= try_element_at(bounds, candidate_id)
            rows = rows.withColumn(
                column, when(reaches_bound, candidate_id).otherwise(slice_id)
            )
        # The generator blocks predicate pushdown on the slice ID. A pushed-down filter would
        # inline every search step, tripling the expression size each time.
        return rows.drop("_place").withColumn(column, explode(array(slice_id)))

    def slice_range(self) -> tuple[Column, Column]:
        """Return the minimum and maximum possible slice ID for a hot key's rows."""
        hashes = self._cut_array()["_hash"]
        key_hash = xxhash64(*self.key)
        first = array_position(hashes, key_hash) - 1
        last = len(self.cuts) + 1 - array_position(reverse(hashes), key_hash)
        return first.cast("int"), last.cast("int")

    def _cut_array(self) -> Column:
        bounds_json = json.dumps([bound.asDict() for bound in self.cuts], default=str)
        return from_json(
            lit(bounds_json), ArrayType(self.cut_type), {"mode": "FAILFAST"}
        )

    def salt(
        self,
        rows: DataFrame,
        other: DataFrame,
        column: str,
        spread_by: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the hot keys in ``rows`` and replicate their matches in ``other`` for every salt.

        The salt is derived from the input partition ID, which separates even identical rows, and
        the ``spread_by`` columns, which separate rows within a partition. Unlike a random salt, it
        is stable across task retries.
        """
        num_salts = max(Counter(bound[0] for bound in self.cuts).values()) + 1
        is_hot = self.contains()
        offset = (
            f"pmod(xxhash64({', '.join(spread_by)}), {num_salts})" if spread_by else "0"
        )
        row_salt = when(
            is_hot, expr(f"int((spark_partition_id() + {offset}) % {num_salts})")
        ).otherwise(0)
        all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
        return rows.withColumn(column, row_salt), other.withColumn(column, all_salts)


def find_hot_keys(
    rows: Probe, key: Sequence[str], order: Sequence[str] = ()
) -> HotKeys:
    """Find the keys whose row count exceeds the target slice size, in one pass over ``rows``."""
    key, order = tuple(key), tuple(order)
    sample = Sample.of(rows)
    if sample.is_of_small_input:
        return HotKeys(key, order)
    spark = sample.rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_size = (
        min(partitions * SLICES_PER_PARTITION, MAX_SLICES // 2) * SAMPLED_ROWS_PER_SLICE
    )
    stride = min(SAMPLED_ROWS_PER_SLICE, MIN_SLICE_ROWS.of(spark))
    sort_keys = sample.rows.select(xxhash64(*key).alias("_hash"), *order).persist()
    try:
        subsample = sort_keys.sample(
            min(1.0, target_size / max(sort_keys.count(), 1)), seed=1_000_003
        )
        sorted_rows = subsample.orderBy(*sort_keys.columns).take(MAX_SLICES * stride)
    finally:
        sort_keys.unpersist()
    by_key = (list(group) for _, group in groupby(sorted_rows, lambda row: row[0]))
    bounds = [bound for group in by_key for bound in group[stride::stride]]
    return HotKeys(key, order, tuple(bounds), sort_keys.schema.toNullable())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    probe: Probe | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join to a lookup table with at most one row per key, handling key skew in ``rows``.

    A lookup read from small files is broadcast, after a size check unless ``rows`` is also small.
    Otherwise hot keys are salted. They are detected from ``probe`` if given, or else from ``rows``.
    ``spread_by`` columns make the salt finer-grained, but can then no longer be pruned from scans.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of salted lookup rows")
    if is_small(lookup) and (is_small(rows) or fits_broadcast(lookup)):
        return rows.join(broadcast(lookup), list(key), how)
    hot_keys = find_hot_keys(rows if probe is None else probe, key)
    if not hot_keys:
        return rows.join(lookup, list(key), how)
    _require_same_types(rows, lookup, key)
    rows, lookup = hot_keys.salt(rows, lookup, "_salt", spread_by)
    return rows.join(lookup, [*key, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    probes: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides."""
    hot_left, hot_right = (find_hot_keys(side, key) for side in probes or (left, right))
    _require_same_types(left, right, key)
    left_columns = left.columns
    right_columns = right.columns
    salt_columns = []
    if hot_left:
        left, right = hot_left.salt(left, right, "_left_salt", left_columns)
        salt_columns.append("_left_salt")
    if hot_right:
        right, left = hot_right.salt(right, left, "_right_salt", right_columns)
        salt_columns.append("_right_salt")
    return left.join(right, [*key, *salt_columns]).drop(*salt_columns)


def _require_same_types(left: DataFrame, right: DataFrame, key: Sequence[str]) -> None:
    """Reject mismatched join key types, which would hash differently and salt only one side."""
    if left.select(*key).dtypes != right.select(*key).dtypes:
        raise ValueError(
            f"the join columns {list(key)} must have the same types on both sides"
        )
