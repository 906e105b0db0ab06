"""Row-by-row reference implementation of the loads. Slow, but simple and independent of Spark."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from innstar.specs import Fact, Feed, HistoryDimension, Scd1Dimension, Table

OPEN_VALID_TO = datetime(9999, 12, 31, 23, 59, 59)


def read(feed_dir: Path | str, table: Table) -> list[dict]:
    return pq.read_table(Path(feed_dir) / f"{table.name}.parquet").to_pylist()


def as_dicts(table: Table, rows: Iterable[Sequence]) -> list[dict]:
    return [dict(zip(table.schema, row)) for row in rows]


def valid(table: Table, rows: Iterable[dict]) -> list[dict]:
    non_null_rows = (row for row in rows if None not in row.values())
    return [
        row
        for row in non_null_rows
        if all(row[name] >= 0 for name in table.non_negative)
    ]


def select_values(row: dict, columns: Iterable[str]) -> tuple:
    return tuple(row[name] for name in columns)


@dataclass
class Version:
    key: object
    attributes: tuple
    start: datetime
    end: datetime = OPEN_VALID_TO

    def as_row(self) -> tuple:
        return (
            self.key,
            *self.attributes,
            self.start,
            self.end,
            self.end == OPEN_VALID_TO,
        )


class History:
    def __init__(self, dimension: HistoryDimension):
        self.dimension = dimension
        self.by_key: dict[object, list[Version]] = defaultdict(list)
        self.set_aside: list[tuple] = []

    def merge(self, batch: list[dict]) -> int:
        """Merge a batch of changes and return the total number of versions opened and closed."""
        dimension, count = self.dimension, 0
        sorted_rows = sorted(batch, key=lambda row: (row["load_dttm"], *row.values()))
        deduplicated = {
            (row[dimension.changed_at], row[dimension.key]): row for row in sorted_rows
        }
        for (changed_at, key), row in sorted(deduplicated.items()):
            versions = self.by_key[key]
            attributes = select_values(row, dimension.attributes)
            is_open = bool(versions) and versions[-1].end == OPEN_VALID_TO
            if versions:
                watermark = versions[-1].start if is_open else versions[-1].end
                if changed_at <= watermark or not (is_open or dimension.reopen):
                    reason = (
                        "late"
                        if changed_at < watermark
                        else "replayed" if changed_at == watermark else "ended"
                    )
                    self.set_aside.append((*row.values(), reason))
                    continue
            is_active = row[dimension.active_flag]
            if is_open and is_active and attributes == versions[-1].attributes:
                continue
            if is_open:
                versions[-1].end = changed_at
            if is_active:
                versions.append(Version(key, attributes, changed_at))
            count += is_open + is_active
        return count

    def version_at(self, key, as_of: datetime) -> Version | None:
        return next(
            (v for v in self.by_key.get(key, ()) if v.start <= as_of < v.end), None
        )

    def versions(self) -> list[Version]:
        return [version for versions in self.by_key.values() for version in versions]

    def rows(self) -> list[tuple]:
        return [version.as_row() for version in self.versions()]


class ReferenceWarehouse:
    """Expected warehouse state after one run per cutoff and a final run for the remaining rows."""

    def __init__(
        self, feed_dir: Path | str | None, tables: Sequence[Feed], *cutoffs: datetime
    ):
        self.histories = {
            t: History(t) for t in tables if isinstance(t, HistoryDimension)
        }
        self.overwritten: dict[object, tuple] = {}
        self.facts: dict[Fact, list[tuple[dict, list[Version]]]] = defaultdict(list)
        self.counts: list[tuple[int, str, int]] = []
        self.runs = 0
        bounds = [datetime.min, *cutoffs, datetime.max] if feed_dir else []
        for start, end in zip(bounds, bounds[1:]):
            self.run(
                {
                    t: [r for r in read(feed_dir, t) if start < r["load_dttm"] <= end]
                    for t in tables
                }
            )

    def run(self, batches: dict[Feed, list[dict]]) -> None:
        """Load the valid rows of each batch, dimensions first."""
        self.runs += 1
        for table in sorted(batches, key=lambda table: isinstance(table, Fact)):
            count = self._load(table, valid(table, batches[table]))
            self.counts.append((self.runs, table.name, count))

    def _load(self, table: Feed, batch: list[dict]) -> int:
        if isinstance(table, HistoryDimension):
            return self.histories[table].merge(batch)
        if isinstance(table, Scd1Dimension):
            previous = dict(self.overwritten)
            for row in sorted(
                batch, key=lambda r: (r["load_dttm"], r["last_update"], *r.values())
            ):
                self.overwritten[row[table.key]] = select_values(row, table.attributes)
            return sum(
                previous.get(key) != state for key, state in self.overwritten.items()
            )
        initial_count = len(self.facts[table])
        for row in batch:
            event_time = row[table.changed_at]
            versions = [
                self.histories[d].version_at(row[d.key], event_time)
                for d in table.dimensions
            ]
            if all(versions):
                self.facts[table].append((row, versions))
        return len(self.facts[table]) - initial_count


def connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
