"""Transformations from source events to warehouse fact rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from innstar.functions.calendar import date_key
from innstar.operators.keys import row_id
from innstar.operators.point_in_time import VersionIndex
from innstar.operators.skew import Probe
from innstar.specs import Fact


def fact_columns(fact: Fact) -> dict[str, str]:
    """Return a fact table's warehouse schema as a mapping of column names to SQL types."""
    return {
        **({fact.row_id: "bigint"} if fact.row_id else {}),
        **fact.lineage,
        **fact.types(*fact.measures),
        **{f"{date_col}_id": "int" for date_col in fact.dates},
        **{dimension.surrogate_key: "bigint" for dimension in fact.dimensions},
    }


def add_fact_keys(
    events: DataFrame,
    fact: Fact,
    histories: Mapping[str, VersionIndex],
    last_key: int = 0,
    probe: Probe | None = None,
) -> DataFrame:
    """Add date keys, a row id and the surrogate keys of the versions valid at each event's time.

    ``histories`` maps dimension names to version indexes. An event with no matching version
    gets a ``reason`` such as 'guest_id:no_version'. Existing row ids are preserved.
    """
    keyed = events
    probe = events if probe is None else probe
    for dimension in fact.dimensions:
        versions = histories[dimension.name]
        columns = [dimension.surrogate_key]
        keyed = versions.attach_to(keyed, fact.changed_at, columns, "left", probe)
    generated_cols = {f"{date_col}_id": date_key(date_col) for date_col in fact.dates}
    if fact.row_id and fact.row_id not in events.columns:
        generated_cols[fact.row_id] = row_id(last_key)
    missing_version_checks = "".join(
        f", if({dimension.surrogate_key} IS NULL, '{dimension.key}:no_version', NULL)"
        for dimension in fact.dimensions
    )
    reason = f"nullif(concat_ws(','{missing_version_checks}), '') AS reason"
    return keyed.withColumns(generated_cols).selectExpr("*", reason)
