"""Read facts joined to their dimensions, from a stored warehouse or directly from feeds."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from innstar.functions.calendar import date_from_key
from innstar.operators.point_in_time import VersionIndex
from innstar.operators.scd1 import get_latest_delivered
from innstar.operators.scd2 import build_history
from innstar.operators.skew import lookup_join, shared_sample
from innstar.plans.warehouse import Warehouse
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.specs import Dimension, Fact, HistoryDimension


class StarSchema(Protocol):
    """The interface that reports use to read a star schema."""

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return one row per version of an SCD2 dimension, or per key of an SCD1 dimension."""

    def facts(self, fact: Fact, *columns: str) -> DataFrame:
        """Return fact measures and dates, with ``columns`` of the referenced dimension versions."""

    def scan(self, fact: Fact) -> DataFrame:
        """Return the facts without joins, as a cheap input for hot key detection."""

    def described(
        self, fact: Fact, df: DataFrame, scan_df: DataFrame, *columns: str
    ) -> DataFrame:
        """Like ``facts``, but keep all columns of ``df``, which adds columns to ``scan_df``."""


class StoredStarSchema:
    """A warehouse snapshot as of its last completed run. Later loads are not visible."""

    def __init__(
        self, warehouse: Warehouse, after_run: int = 0, until_run: int | None = None
    ):
        """If ``after_run`` is given, include only facts from later runs."""
        self.warehouse = warehouse
        self.after_run = after_run
        self.until_run = warehouse.last_run() if until_run is None else until_run

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.warehouse.read(dimension, self.until_run)

    def facts(self, fact: Fact, *columns: str) -> DataFrame:
        scan_df = self.scan(fact)
        enriched_df = self.described(fact, scan_df, scan_df, *columns)
        return enriched_df.select(*fact.measures, *fact.dates, *columns)

    def described(
        self, fact: Fact, df: DataFrame, scan_df: DataFrame, *columns: str
    ) -> DataFrame:
        keys = [dimension.surrogate_key for dimension in fact.dimensions]
        with shared_sample(scan_df.select(*keys)) as sample:
            for key, (dimension, dim_columns) in zip(
                keys, _columns_by_dimension(fact, columns).items()
            ):
                if dim_columns:
                    versions = self.dimension(dimension).select(key, *dim_columns)
                    df = lookup_join(
                        df.drop(*dim_columns), versions, [key], probe=sample
                    )
        return df.withColumns(
            {name: date_from_key(f"{name}_id") for name in fact.dates}
        )

    def scan(self, fact: Fact) -> DataFrame:
        return self.warehouse.table(fact).read(self.after_run, self.until_run)


class FeedStarSchema:
    """An unmaterialized star schema, equivalent to one warehouse load of all delivered rows.

    This suits a single report: the point-in-time join adds dimension attributes directly, avoiding
    surrogate key generation and lookup. Facts also keep their creation time.
    """

    def __init__(self, feeds: FeedFolder):
        self.feeds = feeds
        self._versions: dict[HistoryDimension, VersionIndex] = {}

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension in self._versions:
            return self._versions[dimension].rows
        changes = self.feeds.valid(dimension)
        if isinstance(dimension, HistoryDimension):
            return build_history(changes, dimension)
        return get_latest_delivered(changes, dimension).select(
            dimension.key, *dimension.attributes
        )

    def facts(self, fact: Fact, *columns: str) -> DataFrame:
        scan_df = self.scan(fact)
        enriched_df = self.described(fact, scan_df, scan_df, *columns)
        return enriched_df.select(
            *fact.measures, *fact.dates, *columns, fact.changed_at
        )

    def described(
        self, fact: Fact, df: DataFrame, scan_df: DataFrame, *columns: str
    ) -> DataFrame:
        df = df.filter(fact.is_valid)
        indexes = run_concurrently(self.feeds.spark, self.versions, fact.dimensions)
        for index, dim_columns in zip(
            indexes, _columns_by_dimension(fact, columns).values()
        ):
            attributes = [name for name in dim_columns if name != index.key]
            df = index.attach_to(df, fact.changed_at, attributes, probe=scan_df)
        return df

    def scan(self, fact: Fact) -> DataFrame:
        return self.feeds.read(fact)

    def versions(self, dimension: HistoryDimension) -> VersionIndex:
        """Return a dimension's version index for joins, using its raw feed for statistics."""
        if dimension not in self._versions:
            raw = self.feeds.read(dimension).withColumnRenamed(
                dimension.changed_at, "valid_from"
            )
            self._versions[dimension] = VersionIndex(
                self.dimension(dimension), dimension.key, raw
            )
        return self._versions[dimension]


def _columns_by_dimension(
    fact: Fact, columns: Sequence[str]
) -> dict[HistoryDimension, list[str]]:
    """Group ``columns`` by the first of the fact's dimensions that provides each one."""
    dimension_columns, remaining = {}, list(columns)
    for dimension in fact.dimensions:
        available = (dimension.key, *dimension.attributes)
        dimension_columns[dimension] = [name for name in remaining if name in available]
        remaining = [name for name in remaining if name not in available]
    if remaining:
        raise ValueError(f"no dimension of {fact.name} has {', '.join(remaining)}")
    return dimension_columns
