"""Dimensions that keep one row per key (slowly changing dimensions, type 1)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from innstar.operators.ranking import max_row_per_key
from innstar.specs import Dimension


def delivery_order(dimension: Dimension) -> list[str]:
    """Return the sort columns that rank a later delivery higher, even with an older change time."""
    return [*dimension.delivery, dimension.changed_at, *dimension.details]


def get_latest_delivered(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest row per key by delivery time, which is the row a type 1 dimension keeps."""
    return max_row_per_key(changes, [dimension.key], delivery_order(dimension))


def get_latest_changed(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest row per key by change time, which is the source system's current state."""
    order = [dimension.changed_at, *dimension.tie_break]
    return max_row_per_key(changes, [dimension.key], order).select(*dimension.columns)


def compute_upserts(
    existing: DataFrame | None, batch: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the batch rows to upsert, with ``action`` set to 'inserted' or 'updated'.

    Keys with unchanged attributes are skipped, and keys are never deleted.
    """
    key = dimension.key
    attributes = f"struct({', '.join(dimension.attributes)})"
    latest = get_latest_delivered(batch, dimension).select(key, *dimension.attributes)
    if existing is None:
        return latest.selectExpr("*", "'inserted' AS action")
    previous = existing.selectExpr(key, f"{attributes} AS _before")
    return (
        latest.join(previous, key, "left")
        .filter(f"NOT (_before <=> {attributes})")
        .selectExpr(
            *latest.columns, "if(_before IS NULL, 'inserted', 'updated') AS action"
        )
    )


def get_newer_rows(
    existing: DataFrame | None, batch: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the batch's latest row per key, if it is new or delivered after the existing row.

    Unlike ``compute_upserts``, this supports out-of-order batches, but requires storing both the
    delivery time and the change time for each key.
    """
    key = dimension.key
    sort_key = f"struct({', '.join(delivery_order(dimension))})"
    latest = get_latest_delivered(batch, dimension)
    if existing is None:
        return latest
    joined = latest.join(
        existing.selectExpr(key, f"{sort_key} AS _before"), key, "left"
    )
    return joined.filter(f"_before IS NULL OR {sort_key} > _before").drop("_before")
