"""Source tables that are delivered as Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from innstar.functions.clock import TimeRange
from innstar.sources.files import Folder
from innstar.specs import Feed, Table, to_ddl


class Source(Protocol):
    """A data source for the staging layer."""

    # Whether rows are immutable and carry a delivery timestamp, unlike database rows.
    keeps_deliveries: bool

    def read(self, table: Table, time_range: TimeRange | None = None) -> DataFrame:
        """Read the table's declared columns, optionally filtered to ``time_range``."""


@dataclass(frozen=True)
class FeedFolder:
    """A folder containing one ``<table>.parquet`` file or subfolder per table.

    Set ``delivered_by`` to read the feeds as of that time.
    """

    spark: SparkSession
    path: str
    delivered_by: datetime | None = None

    keeps_deliveries = True

    def read(self, table: Table, time_range: TimeRange | None = None) -> DataFrame:
        """Read the table's declared columns, optionally filtered to ``time_range``."""
        reader = self.spark.read.schema(to_ddl(table.schema))
        df = self._delivered(reader.parquet(f"{self.path}/{table.name}.parquet"), table)
        return time_range.select(df) if time_range else df

    def valid(self, table: Table, time_range: TimeRange | None = None) -> DataFrame:
        """Read the rows that pass the table's validation checks."""
        return self.read(table, time_range).filter(table.is_valid)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        if not Folder(self.spark, self.path).has(f"{table.name}.parquet"):
            raise FileNotFoundError(f"{self.path} has no {table.name}.parquet")
        reader = self.spark.readStream.schema(to_ddl(table.schema))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files more than a week older than the latest one.
        reader = reader.option("maxFileAge", "36500d")
        # A glob pattern can match a single file, whereas a plain path must be a folder.
        return self._delivered(
            reader.parquet(f"{self.path}/{{{table.name}.parquet}}"), table
        )

    def _delivered(self, df: DataFrame, table: Table) -> DataFrame:
        if isinstance(table, Feed) and table.delivered_at:
            return TimeRange(table.delivered_at, until=self.delivered_by).select(df)
        return df
