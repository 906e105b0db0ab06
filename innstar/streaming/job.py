"""Base class for streaming jobs: checkpointing, triggers and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from innstar.sources.feeds import FeedFolder
from innstar.sources.tables import AppendTable, UpsertTable


class StreamJob(ABC):
    """Incrementally loads the files that arrive in a feed folder into a target table.

    Micro-batch n maps to run n + 1 of the table. On restart, Spark replays the uncommitted batch
    with the same ID and files, and it is skipped if the load log shows that it succeeded.
    The job must therefore be the table's only writer, and its checkpoint is stored with the table.
    """

    output_mode = "append"

    def __init__(self, feeds: FeedFolder, table: AppendTable | UpsertTable):
        self.feeds = feeds
        self.table = table

    @abstractmethod
    def source(self, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, run_number: int) -> None:
        """Write one micro-batch to the target table."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 hour', or else with availableNow."""
        writer = (
            self.source(files_per_batch)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def drain(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all pending files and return the target table."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the target table."""
        return self.table.read().drop("run_number")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        last_run = self.table.log.last_run([self.table.name])
        if batch_id == last_run:
            self.apply(batch_df, batch_id + 1)
        elif batch_id + 1 == last_run:
            # Consume the replayed batch: a stateful query commits its state only when it is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.table.name} has {last_run} runs, but its checkpoint is at batch {batch_id}"
            )
