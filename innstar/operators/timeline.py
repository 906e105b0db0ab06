"""Skew-aware window functions over each key's ordered rows.

Without hot keys this is a plain window. A hot key is split into consecutive slices, each in its own
window partition. Results across slices are computed from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    sequence,
    when,
)

from innstar.operators.ranking import max_row_per_key
from innstar.operators.skew import Probe, find_hot_keys

_timeline_counter = count()


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of a SQL expression over the rows preceding or following the current row.

    The three SQL templates aggregate ``{x}`` over a ``{window}``, aggregate it over a whole slice
    with the sort key ``{place}``, and merge it with the result from the ``{other}`` slices.
    """

    value: str
    along_window: str
    over_slice: str
    with_other_slices: str


def last_before(value: str) -> WindowAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return WindowAggregate(
        value,
        "lag({x}) IGNORE NULLS OVER ({window})",
        "max_by({x}, if({x} IS NULL, NULL, {place}))",
        "coalesce({x}, {other})",
    )


def first_after(value: str) -> WindowAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return WindowAggregate(
        value,
        "lead({x}) IGNORE NULLS OVER ({window})",
        "min_by({x}, if({x} IS NULL, NULL, {place}))",
        "coalesce({x}, {other})",
    )


def sum_before(value: str) -> WindowAggregate:
    """Build an aggregate for the sum of all preceding values, or 0 if there are none."""
    return WindowAggregate(
        value,
        "coalesce(sum({x}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)",
        "sum({x})",
        "{x} + coalesce({other}, 0)",
    )


def max_before(value: str) -> WindowAggregate:
    """Build an aggregate for the maximum of all preceding values."""
    return WindowAggregate(
        value,
        "max({x}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "max({x})",
        "greatest({x}, {other})",
    )


class Timeline:
    """A window partitioned by ``key`` and sorted by ``order``, with hot keys found in ``probe``.

    It applies to any DataFrame with the same key and order columns. Keys must not be null.
    """

    def __init__(self, probe: Probe, key: Sequence[str], order: Sequence[str]):
        self.key = list(key)
        self.order = list(order)
        self.hot = find_hot_keys(probe, key, order)
        self._slice = f"_slice_{next(_timeline_counter)}"
        self._partition = [*self.key, self._slice] if self.hot else self.key

    def without_rivals(self, rows: DataFrame, tie_break: Sequence[str]) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the highest row by ``tie_break``.

        Calls to ``scan`` on the result, or on its projections and filters, share one shuffle and
        one sort. The result may include an extra slice column for that purpose.
        """
        if self.hot.has_crowded_place:
            return self._sliced(
                max_row_per_key(rows, [*self.key, *self.order], tie_break)
            )
        window = _window_spec_sql(self._partition, [*self.order, *tie_break])
        is_duplicate = " AND ".join(
            f"lead({name}) OVER ({window}) = {name}" for name in self.order
        )
        flagged = self._sliced(rows).selectExpr("*", f"{is_duplicate} AS _outdone")
        return flagged.filter("_outdone IS NOT TRUE").drop("_outdone")

    def scan(self, rows: DataFrame, **aggs: WindowAggregate) -> DataFrame:
        """Add a column for each window aggregate, named after its keyword."""
        window = _window_spec_sql(self._partition, self.order)
        window_exprs = [
            f"{agg.along_window.format(x=agg.value, window=window)} AS {name}"
            for name, agg in aggs.items()
        ]
        if not self.hot:
            return rows.selectExpr("*", *window_exprs)
        sliced = self._sliced(rows)
        # Safe to broadcast: there is one row per slice, and the number of slices is capped.
        other_slices = broadcast(self._other_slices(sliced, aggs))
        merge_exprs = (
            f"{agg.with_other_slices.format(x=name, other=f'_other_{name}')} AS {name}"
            for name, agg in aggs.items()
        )
        joined = sliced.selectExpr("*", *window_exprs).join(
            other_slices, self._partition, "left"
        )
        return joined.selectExpr(*rows.columns, *merge_exprs)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if not self.hot or self._slice in rows.columns:
            return rows
        return self.hot.with_slice(rows, self._slice)

    def _other_slices(
        self, sliced: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For every slice of a hot key, compute each aggregate over the key's other slices."""
        sort_key = f"struct({', '.join(self.order)})"
        summary_exprs = (
            f"{agg.over_slice.format(x=name, place=sort_key)} AS {name}"
            for name, agg in aggs.items()
        )
        summaries = (
            sliced.selectExpr(
                "*", *(f"{agg.value} AS {name}" for name, agg in aggs.items())
            )
            .filter(" OR ".join(f"{name} IS NOT NULL" for name in aggs))
            .filter(self.hot.contains())
            .groupBy(*self._partition)
            .agg(*map(expr, summary_exprs))
            .withColumnRenamed(self._slice, "_own")
        )
        # Slices without a summary row still need a result, so fill the gaps with nulls.
        first, last = self.hot.slice_range()
        summary_window = _window_spec_sql(self.key, ["_own"])
        slice_ids = sequence(
            coalesce(expr(f"lag(_own) OVER ({summary_window}) + 1"), first),
            when(expr(f"lead(_own) OVER ({summary_window}) IS NULL"), last).otherwise(
                col("_own")
            ),
        )
        window = _window_spec_sql(self.key, [self._slice])
        cross_slice_exprs = (
            agg.along_window.format(
                x=f"if({self._slice} = _own, {name}, NULL)", window=window
            )
            + f" AS _other_{name}"
            for name, agg in aggs.items()
        )
        return (
            summaries.withColumn("_covered", slice_ids)
            .withColumn(self._slice, explode("_covered"))
            .selectExpr(*self._partition, *cross_slice_exprs)
        )


def _window_spec_sql(partition: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition)} ORDER BY {', '.join(order)}"
