"""Shard records through fixed virtual slots, using only built-in Spark functions.

Each record is hashed into one of a few thousand slots, and a small map assigns slots to shards.
The map is computed from the bytes per slot and is versioned. When the data drifts or the number of
shards changes, the map is updated, and only the reassigned slots need to be copied.

Records with the same group key (the text, by default) share a slot and therefore a shard. A slot
too skewed to balance is salted (``scattered``): its records are rehashed together with their ids.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from heapq import heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from innstar.llm.literals import array_literal
from innstar.operators.ranking import add_row_numbers
from innstar.sources.files import Folder
from innstar.sources.scratch import materialize

# Bounded because the driver collects one row per slot and the map is a literal in the query plan.
MAX_SLOTS = 1 << 18


@dataclass(frozen=True)
class SlotMap:
    """Hashing settings and the slot-to-shard assignment. Version 0 has no assignment yet."""

    slots: int = 4096
    key: str = "doc_id"
    text: str = "text"
    group: str = "text"
    version: int = 0
    shards: int = 0
    shard_of_slot: tuple[int, ...] = ()
    scattered: tuple[int, ...] = ()

    def __post_init__(self):
        if not 0 < self.slots <= MAX_SLOTS:
            raise ValueError(f"there must be between 1 and {MAX_SLOTS} slots")

    def size(self) -> Column:
        """Return a record's byte size including a separator, so null and empty texts count as 1."""
        return coalesce(octet_length(self.text), lit(0)).cast("long") + 1

    def slot(self) -> Column:
        base, salted = (
            pmod(xxhash64(*columns), lit(self.slots)).cast("int")
            for columns in ([self.group], [self.group, self.key])
        )
        return (
            when(base.isin(*self.scattered), salted).otherwise(base)
            if self.scattered
            else base
        )

    def moves_since(self, previous: SlotMap) -> list[tuple[int, int, int]]:
        """Return ``(slot, old_shard, new_shard)`` for each reassigned slot."""
        pairs = enumerate(zip(previous.shard_of_slot, self.shard_of_slot, strict=True))
        return [(slot, old, new) for slot, (old, new) in pairs if old != new]


class SlotMapStore:
    """Versioned slot map storage. Each version is one immutable file, published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, root)

    def versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json")) for name in self._folder.names("slot_maps")
        ]

    def read(self, version: int | None = None) -> SlotMap:
        """Read the given version, defaulting to the latest."""
        name = self._name(max(self.versions()) if version is None else version)
        fields = json.loads(self._folder.read_text(name))
        tuple_fields = {
            field: tuple(fields[field]) for field in ("shard_of_slot", "scattered")
        }
        return SlotMap(**fields | tuple_fields)

    def publish(self, slot_map: SlotMap) -> None:
        """Write the next version, rejecting a map that does not directly follow the latest."""
        if slot_map.version != max(self.versions(), default=0) + 1:
            raise ValueError(
                f"version {slot_map.version} does not follow the newest one"
            )
        self._folder.create_text(
            self._name(slot_map.version), json.dumps(asdict(slot_map))
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"slot_maps/{version:09d}.json"


def rebalance(
    df: DataFrame, slot_map: SlotMap, shards: int, tolerance: float = 0.01
) -> SlotMap:
    """Return the next map version, balancing the bytes of ``df`` across ``shards`` shards.

    Slots move only if their shard was removed or a shard is more than ``tolerance`` off the mean.
    Pass ``SlotMap()`` on the first run. With empty input, slots are assigned round-robin. Rows with
    the same group and id are never separated, so they limit the balance like one large record.
    """
    if not 0 < shards <= slot_map.slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    loads, splittable = _compute_slot_loads(df, slot_map)
    if skewed := set(_find_skewed_slots(loads, splittable, shards, tolerance)) - set(
        slot_map.scattered
    ):
        slot_map = replace(
            slot_map, scattered=tuple(sorted({*slot_map.scattered, *skewed}))
        )
        loads, _ = _compute_slot_loads(df, slot_map)
    layout = _ShardLayout(loads, shards, slot_map.shard_of_slot)
    layout.level(tolerance)
    return replace(
        slot_map,
        version=slot_map.version + 1,
        shards=shards,
        shard_of_slot=layout.shard_of_slot(),
    )


def assign_shards(df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``size``, ``virtual_slot`` and ``shard``, without a shuffle or a join.

    Null ids and texts are hashed like any other value, and texts are never split. All rows are
    kept, including duplicates, and existing columns with these names are replaced.
    """
    slotted_df = df.withColumns(
        {"size": slot_map.size(), "virtual_slot": slot_map.slot()}
    )
    shard = array_literal(slot_map.shard_of_slot)[col("virtual_slot")]
    return slotted_df.withColumn("shard", shard.cast("int"))


def number_within_shards(assigned_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``position`` in its shard, contiguous from 0 and ordered by slot and id.

    Tied rows get consecutive positions. No single task has to process a whole shard or slot.
    """
    sort_cols = ["shard", "virtual_slot", "id", "tie"]
    keyed_df = materialize(
        assigned_df.select(
            "shard",
            "virtual_slot",
            slot_map.key,
            monotonically_increasing_id(),
            struct("*"),
        ).toDF(*sort_cols, "record")
    )
    sizes = dict(keyed_df.groupBy("shard").count().collect())
    starts = list(
        accumulate((sizes.get(shard, 0) for shard in range(slot_map.shards)), initial=1)
    )
    numbered_df, _ = add_row_numbers(keyed_df, sort_cols, "number")
    columns = (name for name in assigned_df.columns if name.lower() != "position")
    return numbered_df.select(
        *(col("record")[name].alias(name) for name in columns),
        (col("number") - array_literal(starts)[col("shard")]).alias("position"),
    )


def write_shards(df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Each file holds a range of slots."""
    sort_cols = ["shard", "virtual_slot", slot_map.key]
    partitioned_df = assign_shards(df, slot_map).repartitionByRange(*sort_cols)
    partitioned_df.sortWithinPartitions(*sort_cols).write.partitionBy("shard").parquet(
        path
    )


def _compute_slot_loads(
    df: DataFrame, slot_map: SlotMap
) -> tuple[list[int], list[int]]:
    """Return the bytes per slot, and the slots that hold more than one record."""
    slot_stats = (
        df.groupBy(slot_map.slot()).agg(F.sum(slot_map.size()), F.count("*")).collect()
    )
    loads = [0] * slot_map.slots
    for slot, size, _ in slot_stats:
        loads[slot] = size
    return loads, [slot for slot, _, n_rows in slot_stats if n_rows > 1]


def _find_skewed_slots(
    loads: Sequence[int], splittable: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Return the largest slots, as many as must be salted for the rest to fit within tolerance."""
    mean = sum(loads) / shards
    skew_threshold = max(tolerance * mean, 2 * sum(loads) / len(loads))
    candidates = [slot for slot in splittable if loads[slot] > skew_threshold]
    candidates.sort(key=lambda slot: (-loads[slot], slot))

    def fits_without(count: int) -> bool:
        excluded = set(candidates[:count])
        remaining_loads = [
            0 if slot in excluded else load for slot, load in enumerate(loads)
        ]
        return (
            max(_ShardLayout(remaining_loads, shards).totals) <= (1 + tolerance) * mean
        )

    return candidates[: bisect_left(range(len(candidates)), True, key=fits_without)]


class _ShardLayout:
    """A slot-to-shard assignment. Unassigned slots go to the least loaded shard, largest first."""

    def __init__(self, loads: Sequence[int], shards: int, before: Sequence[int] = ()):
        self.totals = [0] * shards
        self._held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
        assigned = {slot: shard for slot, shard in enumerate(before) if shard < shards}
        for slot, shard in assigned.items():
            self._put(shard, loads[slot], slot)
        load_heap = sorted((total, shard) for shard, total in enumerate(self.totals))
        for slot in sorted(
            set(range(len(loads))) - set(assigned), key=lambda s: (-loads[s], s)
        ):
            if loads[slot]:
                total, shard = load_heap[0]
                heapreplace(load_heap, (total + loads[slot], shard))
            else:
                shard = slot % shards
            self._put(shard, loads[slot], slot)

    def level(self, tolerance: float) -> None:
        """Move slots to the least loaded shard until all are within tolerance or no move helps."""
        mean = sum(self.totals) / len(self.totals)
        while max(abs(total - mean) for total in self.totals) > tolerance * mean:
            target, *sources = sorted(
                range(len(self.totals)), key=self.totals.__getitem__
            )
            if not any(self._move_one(source, target) for source in reversed(sources)):
                return

    def shard_of_slot(self) -> tuple[int, ...]:
        pairs = (
            (slot, shard) for shard, slots in enumerate(self._held) for _, slot in slots
        )
        return tuple(shard for _, shard in sorted(pairs))

    def _move_one(self, source: int, target: int) -> bool:
        """Move the largest slot that does not leave the target shard larger than the source."""
        slots = self._held[source]
        n_movable = bisect_left(
            slots, ((self.totals[source] - self.totals[target]) // 2 + 1,)
        )
        if not n_movable or not slots[n_movable - 1][0]:
            return False
        load, slot = slots.pop(n_movable - 1)
        self.totals[source] -= load
        self._put(target, load, slot)
        return True

    def _put(self, shard: int, load: int, slot: int) -> None:
        insort(self._held[shard], (load, slot))
        self.totals[shard] += load
