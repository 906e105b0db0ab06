"""Point-in-time joins that match each row to the version of its key valid at its timestamp.

An equi-join on the key with a time range condition compares each row with every version of its
key, however many there are. Both the broadcast index and the sort-based as-of join avoid this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from innstar.operators.skew import Probe, Sample, lookup_join
from innstar.operators.timeline import Timeline, last_before
from innstar.session import BROADCAST_INDEX_BYTES
from innstar.sources.sizes import is_small, reusable

# Maximum candidate versions per row before falling back to the sort-based as-of join.
MAX_CANDIDATES = 128
# Size of an index entry, excluding its key and attributes.
ENTRY_OVERHEAD_BYTES = 96
# Events with the same key and timestamp are spread over SALT_RANGE salts. Successive partitions
# are offset by SALT_RANGE / golden ratio, which distributes any number of partitions evenly.
SALT_RANGE = 65_536
SALT_STEP = 40_503


class VersionIndex:
    """A dimension's version history, with statistics computed once for point-in-time joins.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), or open-ended
    if ``is_active``. A key's versions must not overlap. ``probe`` is an optional DataFrame that is
    cheaper to profile. It must have a row with the key, attributes and ``valid_from`` of every
    version, and may contain extra rows.
    """

    def __init__(self, rows: DataFrame, key: str, probe: DataFrame | None = None):
        self.rows = rows
        self.key = key
        self._probe = rows if probe is None else probe
        self._shape = self._measure() if is_small(self._probe) else None

    def attach_to(
        self,
        events: DataFrame,
        time_col: str,
        columns: Sequence[str],
        how: str = "inner",
        probe: Probe | None = None,
    ) -> DataFrame:
        """Add ``columns`` from the version that is valid at each event's ``time_col``.

        Unmatched events are dropped by an inner join and get nulls from a left join.
        A small history is broadcast to avoid shuffling the events. Otherwise a sort-based as-of
        join is used, and ``probe`` may replace the events for hot key detection. Without a probe,
        large event inputs are materialized first so that detection does not recompute them.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a point-in-time join is inner or left, not {how}")
        fields = ", ".join(["if(is_active, NULL, valid_to) AS _end", *columns])
        states = self.rows.selectExpr(
            self.key, "valid_from", f"struct({fields}) AS _version"
        )
        is_valid = f"_version IS NOT NULL AND (_version._end IS NULL OR {time_col} < _version._end)"
        if weeks := self._indexed_weeks(columns):
            joined = _join_week_index(
                events, states, self.key, time_col, weeks, is_valid, how
            )
        else:
            if probe is None:
                events = probe = reusable(events)
            joined = as_of_join(
                events, states, self.key, time_col, "_version", (probe, self._probe)
            )
            joined = joined.filter(is_valid) if how == "inner" else joined
        version_exprs = (
            f"if({is_valid}, _version.{name}, NULL) AS {name}" for name in columns
        )
        return joined.selectExpr(*events.columns, *version_exprs)

    def attach_with_ends(
        self, events: DataFrame, time_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Inner join events to versions, treating ``valid_to`` as inclusive.

        An event exactly on a version boundary matches twice. ``at_end`` flags the extra match
        that ``attach_to`` would exclude.
        """
        in_range = self.attach_to(events, time_col, columns, probe=events)
        ends = self.rows.filter("NOT is_active").selectExpr(
            self.key, f"valid_to AS {time_col}", *columns
        )
        at_end = lookup_join(events, ends, [self.key, time_col]).selectExpr(
            "*", "true AS at_end"
        )
        return in_range.selectExpr("*", "false AS at_end").unionByName(at_end)

    def _measure(self) -> Row:
        """Compute version counts, their distribution by key and week, and maximum column widths."""
        varlen_cols = [
            name for name, dtype in self._probe.dtypes if dtype in ("string", "binary")
        ]
        widths = [
            f"max(octet_length({name})) AS width_of_{name}" for name in varlen_cols
        ]
        max_widths = [
            f"max(width_of_{name}) AS width_of_{name}" for name in varlen_cols
        ]
        per_week = (
            self._probe.filter(f"{self.key} IS NOT NULL AND valid_from IS NOT NULL")
            .groupBy(self.key, expr(f"{_week_number_sql('valid_from')} AS _week"))
            .agg(*map(expr, ["count(*) AS _starts", *widths]))
        )
        per_key = per_week.groupBy(self.key).agg(
            expr("sum(_starts) AS _versions"),
            expr("max(_starts) AS _starts"),
            expr("min(_week) AS _first"),
            expr("max(_week) AS _last"),
            *map(expr, max_widths),
        )
        return per_key.selectExpr(
            "count(*) AS key_count",
            "nvl(sum(_versions), 0) AS versions",
            "max(_versions) AS most_per_key",
            "max(_starts) AS most_per_week",
            "min(_first) AS first_week",
            "max(_last) AS last_week",
            *max_widths,
        ).first()

    def _indexed_weeks(self, columns: Sequence[str]) -> range | None:
        """Return the index's week buckets, or None if the history must not be broadcast.

        The index has one entry per version and overlapping week. A single bucket is enough when
        every key has few versions.
        """
        stats = self._shape
        if stats is None:
            return None
        if not stats.versions or stats.most_per_key <= MAX_CANDIDATES:
            weeks = range(1)
        elif stats.most_per_week <= MAX_CANDIDATES:
            weeks = range(stats.first_week, stats.last_week + 1)
        else:
            return None
        num_entries = stats.versions + stats.key_count * (len(weeks) - 1)
        widths = (
            stats.asDict().get(f"width_of_{name}") or 16
            for name in (self.key, *columns)
        )
        size_bytes = num_entries * (ENTRY_OVERHEAD_BYTES + sum(widths))
        return (
            weeks
            if size_bytes <= BROADCAST_INDEX_BYTES.of(self.rows.sparkSession)
            else None
        )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    probes: tuple[Probe, Probe] | None = None,
) -> DataFrame:
    """Add ``state_col`` to each event from its key's latest state at or before the event time.

    ``states`` has the columns ``key``, ``valid_from`` and ``state_col``, with one row per key and
    timestamp. Events and states are sorted together in one shuffle, and each state is
    forward-filled to subsequent events. ``probes`` optionally provides two inputs with the keys
    and timestamps of the events and states, respectively, that are cheaper to sample.
    """
    # States sort before events with the same timestamp. Salts are uniform for any partitioning,
    # so the sample can use its own random salts. They are also stable across task retries.
    hash_cols = ", ".join(
        f"`{name}`" for name, dtype in events.dtypes if "map<" not in dtype
    )
    salt = f"int(pmod(spark_partition_id() * {SALT_STEP}L + hash({hash_cols}), {SALT_RANGE})) AS _turn"
    state_sort_exprs = (key, f"valid_from AS {time_col}", "-1 AS _turn")
    combined = events.selectExpr("*", salt).unionByName(
        states.selectExpr(*state_sort_exprs, state_col), allowMissingColumns=True
    )
    event_sample, state_sample = map(Sample.of, probes or (events, states))
    sort_keys = event_sample.rows.selectExpr(
        key, time_col, f"int(rand(7919) * {SALT_RANGE}) AS _turn"
    ).union(state_sample.rows.selectExpr(*state_sort_exprs))
    both_small = event_sample.is_of_small_input and state_sample.is_of_small_input
    timeline = Timeline(
        Sample(sort_keys, event_sample.rate, both_small), [key], [time_col, "_turn"]
    )
    filled = timeline.scan(combined, _latest=last_before(state_col))
    return filled.filter("_turn >= 0").selectExpr(
        *events.columns, f"_latest AS {state_col}"
    )


def _join_week_index(
    events: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    weeks: range,
    is_valid: str,
    how: str,
) -> DataFrame:
    """Broadcast join on key and week bucket, clamping timestamps to the range of ``weeks``."""

    def week_bucket(time_expr: str) -> str:
        return (
            f"greatest(least({_week_number_sql(time_expr)}, {weeks[-1]}), {weeks[0]})"
        )

    buckets = f"explode(sequence({week_bucket('valid_from')}, {week_bucket('_version._end')})) AS _slot"
    index = states.selectExpr(
        f"{key} AS _key", buckets, "valid_from AS _start", "_version"
    )
    is_candidate = (
        f"{key} = _key AND {week_bucket(time_col)} = _slot AND _start <= {time_col}"
    )
    return events.join(broadcast(index), expr(f"{is_candidate} AND {is_valid}"), how)


def _week_number_sql(time_expr: str) -> str:
    return f"unix_date(date({time_expr})) div 7"
