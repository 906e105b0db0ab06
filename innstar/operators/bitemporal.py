"""Bitemporal comparison of the dimension version valid at fact creation vs. known at delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from innstar.operators.point_in_time import as_of_join
from innstar.operators.skew import lookup_join
from innstar.operators.timeline import Timeline, max_before, sum_before
from innstar.sources.scratch import materialize
from innstar.sources.sizes import reusable
from innstar.specs import Dimension, Fact


def find_early_arriving_facts(
    events: DataFrame, fact: Fact, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return events delivered before the dimension change in effect at their event time arrived.

    ``right_update`` is the time of that change. ``known_update`` is the time of the latest
    preceding change available when the event was delivered, or null if there was none.
    """
    key = dimension.key
    time_col = fact.changed_at
    delivered_col = fact.delivered_at
    changes = changes.selectExpr(
        key,
        f"{dimension.changed_at} AS _changed",
        f"{dimension.delivered_at} AS _known",
    )
    timeline = Timeline(changes, [key], ["_changed"])
    first_deliveries = timeline.without_rivals(
        changes.selectExpr("*", "_changed - _known AS _promptness"), ["_promptness"]
    )
    numbered = timeline.scan(first_deliveries, _position=sum_before("1"))
    numbered = reusable(numbered.select(*changes.columns, "_position"))
    states = numbered.selectExpr(
        key, "_changed AS valid_from", "struct(_changed, _known, _position) AS _right"
    )
    early_facts = materialize(
        as_of_join(events, states, key, time_col, "_right")
        .filter(f"_right._known > {delivered_col}")
        .selectExpr(
            *events.columns,
            "_right._changed AS right_update",
            "_right._position",
            f"{delivered_col} AS _known",
        )
    )
    join_keys = [key, "_position", "_known"]
    latest_known = _get_latest_known_changes(
        numbered, early_facts.select(*join_keys).distinct(), key
    )
    joined = lookup_join(early_facts, latest_known, join_keys, "left")
    return joined.select(*events.columns, "known_update", "right_update")


def _get_latest_known_changes(
    changes: DataFrame, queries: DataFrame, key: str
) -> DataFrame:
    """For each query, find the latest of its key's first ``_position`` changes known by ``_known``.

    One sort cannot satisfy both bounds, and checking every change of a key is quadratic. Instead,
    the first n changes are split into blocks using the binary representation of n: 13 becomes
    0-7, 8-11 and 12 (Fenwick, 1994). Each block is identified by its exclusive end position.
    Within a block only the delivery time bound remains, which a running maximum handles. Each
    row belongs to O(log n) blocks.
    """
    queries = queries.filter("_position > 0")
    bounds = queries.groupBy(key).agg(expr("max(_position) AS _reach"))

    def explode_blocks(df: DataFrame, bound_col: str, bit_value: int) -> DataFrame:
        bits = df.selectExpr(
            "*", f"explode(sequence(0, length(bin({bound_col})) - 1)) AS _bit"
        )
        return bits.filter(f"(_position >> _bit) & 1 = {bit_value}").selectExpr(
            "*",
            "((_position >> _bit) | 1) << _bit AS _block",
            f"{bit_value} = 1 AS _asks",
        )

    combined = explode_blocks(queries, "_position", 1).unionByName(
        explode_blocks(lookup_join(changes, bounds, [key]), "_reach", 0).filter(
            "_block <= _reach"
        ),
        allowMissingColumns=True,
    )
    timeline = Timeline(combined, [key, "_block"], ["_known", "_asks", "_position"])
    return (
        timeline.scan(combined, _latest=max_before("_changed"))
        .filter("_asks")
        .groupBy(key, "_position", "_known")
        .agg(expr("max(_latest) AS known_update"))
    )
