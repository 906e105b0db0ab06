"""Dimensions that keep every version of a key (slowly changing dimensions, type 2).

All changes to a key are classified in a single pass, however many there are. In change time
order, each is assigned one of these actions:

    opened     an active row when no version is open
    changed    an active row with different attributes; closes one version and opens the next
    unchanged  an active row with the same attributes
    closed     an inactive row when a version is open
    ignored    an inactive row when no version is open
    ended      any row after a 'closed' one, unless the dimension allows keys to reopen
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from innstar.functions.clock import format_timestamp
from innstar.operators.keys import surrogate_key
from innstar.operators.ranking import max_row_per_key
from innstar.operators.skew import Probe, Sample
from innstar.operators.timeline import (
    WindowAggregate,
    Timeline,
    first_after,
    last_before,
    sum_before,
)
from innstar.specs import HistoryDimension

# The valid_to of a version that is still open.
OPEN_VALID_TO = "TIMESTAMP_NTZ '9999-12-31 23:59:59'"
VALIDITY_COLUMNS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_active": "boolean",
}
STARTS_VERSION = "action IN ('opened', 'changed')"


def build_history(changes: DataFrame, dimension: HistoryDimension) -> DataFrame:
    """Return one row per version: key, attributes, ``valid_from``, ``valid_to``, ``is_active``."""
    timeline = Timeline(changes, [dimension.key], [dimension.changed_at])
    classified = _add_action_and_validity(
        timeline, timeline.without_rivals(changes, dimension.tie_break), dimension
    )
    return classified.filter(STARTS_VERSION).select(
        dimension.key, *dimension.attributes, *VALIDITY_COLUMNS
    )


def classify_changes(changes: DataFrame, dimension: HistoryDimension) -> DataFrame:
    """Return each change with a per-key ``version_number``, ``action`` and ``changed_columns``."""
    timeline = Timeline(changes, [dimension.key], [dimension.changed_at])
    events = timeline.without_rivals(changes, dimension.tie_break)
    diff_sql = ", ".join(
        f"if({c} <=> _previous.{c}, NULL, '{c}')" for c in dimension.attributes
    )
    return _add_action_and_validity(
        timeline, events, dimension, _earlier=sum_before("1")
    ).selectExpr(
        dimension.key,
        dimension.changed_at,
        "_earlier + 1 AS version_number",
        "action",
        f"if(action = 'changed', concat_ws(',', {diff_sql}), NULL) AS changed_columns",
    )


def merge_changes(
    existing: DataFrame | None,
    batch: DataFrame,
    dimension: HistoryDimension,
    last_key: int = 0,
    probe: Probe | None = None,
) -> DataFrame:
    """Return the rows to merge into the existing history, along with the batch's rejected rows.

    New versions have the ``action`` 'added' and a surrogate key above ``last_key``. Expired
    versions have the action 'closed' and keep their key. Rows that would rewrite history have a
    ``reason`` instead: 'replayed' at the time of the key's last stored change, 'late' before it,
    and 'ended' after a final delete. ``probe`` may be a batch sample for hot key detection.
    """
    key = dimension.key
    changed_at = dimension.changed_at
    sk = dimension.surrogate_key
    events = batch.selectExpr(
        *dimension.schema, "false AS _stored", f"bigint(NULL) AS {sk}"
    )
    sample = Sample.of(batch if probe is None else probe)
    sort_keys = sample.rows.selectExpr(key, changed_at, "false AS _stored")
    timeline = Timeline(replace(sample, rows=sort_keys), [key], [changed_at, "_stored"])
    if existing is not None:
        events = events.unionByName(
            _get_latest_stored_changes(existing, dimension), allowMissingColumns=True
        )
    events = timeline.without_rivals(events, dimension.tie_break)
    merge_cases = f"""
        WHEN _stored THEN if({_is_active_sql(dimension)}, 'kept', 'closed')
        WHEN {changed_at} = _stored_at THEN 'replayed'
        WHEN {changed_at} < _stored_at THEN 'late'"""
    stored_at = first_after(f"if(_stored, {changed_at}, NULL)")
    is_rejected = "action IN ('replayed', 'late', 'ended')"
    return (
        _add_action_and_validity(
            timeline, events, dimension, merge_cases, _stored_at=stored_at
        )
        .filter(
            f"{STARTS_VERSION} OR {is_rejected} OR (action = 'kept' AND NOT is_active)"
        )
        .withColumn(sk, _existing_or_new_surrogate_key(sk, dimension, last_key))
        .selectExpr(
            sk,
            *dimension.schema,
            *VALIDITY_COLUMNS,
            f"CASE WHEN _stored THEN 'closed' WHEN {STARTS_VERSION} THEN 'added' END AS action",
            f"if({is_rejected}, action, NULL) AS reason",
        )
    )


def restate_changes(
    existing: DataFrame | None,
    batch: DataFrame,
    dimension: HistoryDimension,
    last_key: int = 0,
) -> DataFrame:
    """Return the rows to upsert into a history that is restated for late-arriving changes.

    This history stores every change with its ``action``, not only those that start a version,
    because a late row can turn either kind into the other. A reclassified change keeps its
    surrogate key. ``existing`` needs only the batch's keys. Only new or modified rows are returned;
    ``differs_from`` is the time from which they alter the valid version, or null if they do not.
    """
    key = dimension.key
    changed_at = dimension.changed_at
    sk = dimension.surrogate_key
    events = batch.select(*dimension.schema)
    if existing is not None:
        events = events.union(existing.select(*dimension.schema))
    timeline = Timeline(events, [key], [changed_at])
    classified = _add_action_and_validity(
        timeline, timeline.without_rivals(events, dimension.tie_break), dimension
    )
    if existing is None:
        classified = classified.selectExpr(
            "*", f"bigint(NULL) AS {sk}", "valid_from AS differs_from"
        )
    else:
        state = f"struct({', '.join(dimension.tie_break)}, action, valid_to, is_active)"
        previous = existing.selectExpr(key, changed_at, sk, f"{state} AS _before")
        unchanged = " AND ".join(
            f"{c} <=> _before.{c}" for c in (*dimension.attributes, "action")
        )
        end_diff = (
            "if(valid_to = _before.valid_to, NULL, least(valid_to, _before.valid_to))"
        )
        classified = (
            classified.join(previous, [key, changed_at], "left")
            .filter(f"NOT (_before <=> {state})")
            .selectExpr("*", f"if({unchanged}, {end_diff}, valid_from) AS differs_from")
        )
    keyed = classified.withColumn(
        sk, _existing_or_new_surrogate_key(sk, dimension, last_key)
    )
    return keyed.select(
        sk, *dimension.schema, *VALIDITY_COLUMNS, "action", "differs_from"
    )


def format_versions(
    versions: DataFrame,
    dimension: HistoryDimension,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Select ``before``, key, attributes, validity and ``after``, with ``valid_to`` as a string."""
    selected = versions.select(
        *before, dimension.key, *dimension.attributes, *VALIDITY_COLUMNS, *after
    )
    return selected.withColumn("valid_to", format_timestamp("valid_to"))


def _is_active_sql(dimension: HistoryDimension) -> str:
    return dimension.active_flag or "true"


def _existing_or_new_surrogate_key(
    sk: str, dimension: HistoryDimension, last_key: int
) -> Column:
    return coalesce(sk, surrogate_key([dimension.key, dimension.changed_at], last_key))


def _get_latest_stored_changes(
    versions: DataFrame, dimension: HistoryDimension
) -> DataFrame:
    """Return each key's latest stored change (a version start or a delete) as a source row."""
    flag = [f"is_active AS {dimension.active_flag}"] if dimension.active_flag else []
    return max_row_per_key(versions, [dimension.key], ["valid_from"]).selectExpr(
        dimension.surrogate_key,
        dimension.key,
        *dimension.attributes,
        *flag,
        f"if(is_active, valid_from, valid_to) AS {dimension.changed_at}",
        "true AS _stored",
    )


def _add_action_and_validity(
    timeline: Timeline,
    events: DataFrame,
    dimension: HistoryDimension,
    special_cases: str = "",
    **aggs: WindowAggregate,
) -> DataFrame:
    """Add each event's ``action`` and the validity columns of the version it would start.

    ``special_cases`` are WHEN clauses that take precedence; they may reference ``aggs`` by name.
    """
    changed_at = dimension.changed_at
    is_active = _is_active_sql(dimension)
    state = f"struct({is_active} AS _active, {', '.join(dimension.attributes)})"
    unchanged = " AND ".join(
        f"{name} <=> _previous.{name}" for name in dimension.attributes
    )
    classified = timeline.scan(events, _previous=last_before(state), **aggs).selectExpr(
        "*",
        f"""CASE {special_cases}
            WHEN NOT {is_active} THEN if(_previous._active, 'closed', 'ignored')
            WHEN _previous._active IS NOT TRUE THEN 'opened'
            WHEN {unchanged} THEN 'unchanged'
            ELSE 'changed'
        END AS _step""",
    )
    with_bounds = timeline.scan(
        classified,
        _deleted=last_before("if(_step = 'closed', true, NULL)"),
        _next=first_after(
            f"if(_step IN ('opened', 'changed', 'closed'), {changed_at}, NULL)"
        ),
    )
    return with_bounds.selectExpr(
        "*",
        (
            "_step AS action"
            if dimension.reopen
            else "if(_deleted, 'ended', _step) AS action"
        ),
        f"{changed_at} AS valid_from",
        f"coalesce(_next, {OPEN_VALID_TO}) AS valid_to",
        "_next IS NULL AS is_active",
    )
