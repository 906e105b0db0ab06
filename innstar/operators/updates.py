"""Apply update requests to the current rows of a dimension.

Requests are matched on the dimension's key column and applied in the given ``order``, which must be
unique. Requests for unknown or inactive keys are ignored. An updated row has its change time set
to ``updated_at``, even if its values stay the same.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from innstar.functions.clock import timestamp_ntz_literal
from innstar.operators.timeline import Timeline, sum_before
from innstar.specs import HistoryDimension


def patch_attributes(
    current: DataFrame,
    requests: DataFrame,
    dimension: HistoryDimension,
    columns: Sequence[str],
    order: Sequence[str],
    updated_at: datetime,
) -> DataFrame:
    """Set each of ``columns`` to its latest requested value; null means no change."""
    sort_key = f"struct({', '.join(order)})"
    updates = (
        requests.filter(" OR ".join(f"{name} IS NOT NULL" for name in columns))
        .groupBy(dimension.key)
        .agg(
            *(
                expr(f"max_by({c}, if({c} IS NULL, NULL, {sort_key})) AS _new_{c}")
                for c in columns
            )
        )
    )
    assignments = {name: f"coalesce(_new_{name}, {name})" for name in columns}
    return _apply_updates(current, updates, dimension, assignments, updated_at)


def add_deltas(
    current: DataFrame,
    requests: DataFrame,
    dimension: HistoryDimension,
    column: str,
    delta: str,
    order: Sequence[str],
    updated_at: datetime,
    floor: Decimal | int | None = None,
) -> DataFrame:
    """Add each request's ``delta`` to ``column``, clamping to at least ``floor`` after each one.

    No loop is needed: the total adjustment equals the largest amount by which the unclamped
    running total would fall below the floor (Lindley, 1952).
    """
    deltas = requests.filter(f"{dimension.key} IS NOT NULL AND {delta} IS NOT NULL")
    deltas = deltas.select(dimension.key, delta, *order)
    aggs = [expr(f"sum({delta}) AS _total")]
    start = column
    if floor is not None:
        deltas = Timeline(deltas, [dimension.key], order).scan(
            deltas, _before=sum_before(delta)
        )
        aggs.append(expr(f"min(_before + {delta}) AS _lowest"))
        start = f"greatest({column}, {floor} - _lowest)"
    updates = deltas.groupBy(dimension.key).agg(*aggs)
    return _apply_updates(
        current, updates, dimension, {column: f"{start} + _total"}, updated_at
    )


def _apply_updates(
    current: DataFrame,
    updates: DataFrame,
    dimension: HistoryDimension,
    assignments: Mapping[str, str],
    updated_at: datetime,
) -> DataFrame:
    """Apply the SQL ``assignments`` to the active rows that have a match in ``updates``."""
    joined = current.join(
        updates.selectExpr("*", "true AS _requested"), dimension.key, "left"
    )
    is_updated = expr(f"_requested AND {dimension.active_flag or 'true'}")
    values = {name: expr(sql) for name, sql in assignments.items()}
    values[dimension.changed_at] = timestamp_ntz_literal(updated_at)
    columns = {
        name: when(is_updated, new).otherwise(col(name)) for name, new in values.items()
    }
    return joined.withColumns(columns).select(*current.columns)
