"""Daily front desk batch job, whose output is loaded like any other source data."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from innstar import hotel
from innstar.bookings import latest_bookings
from innstar.frontdesk import edits, settlement
from innstar.functions.clock import TimeRange, timestamp_ntz_literal
from innstar.operators.key_filter import prefilter_single_pass
from innstar.operators.scd1 import get_latest_changed
from innstar.operators.validation import cast_to_schema
from innstar.plans.end_to_end import load_and_publish
from innstar.plans.warehouse import Warehouse
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import Load
from innstar.sources.scratch import materialize, create_scratch_folder
from innstar.sources.sizes import reusable
from innstar.sources.tables import TableSet
from innstar.specs import Dimension, Table, to_ddl

APPLIED_REQUESTS = Table(name="applied_requests", columns={"request_id": "bigint"})
BILLED_BOOKINGS = Table(name="billed_bookings", columns={"booking_id": "string"})
CHANGED_FEEDS = {
    table.name for table in (*hotel.DIMENSIONS, hotel.STAYS, hotel.REVENUE)
}


def front_desk_to_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the end-to-end pipeline before and after the front desk batch job.

    Returns the KPIs and the counts of cancelled bookings and dimension versions after each run.
    """
    root = create_scratch_folder(spark)
    desk = FrontDesk(spark, source_dir, root=root)
    warehouse = Warehouse(spark, root, hotel.FEEDS)

    def load_and_summarize() -> DataFrame:
        kpis = load_and_publish(spark, desk, root, hotel.RUN_TIME, hotel.AGES_AS_OF)
        states = warehouse.read(hotel.BOOKING_STATES)
        dfs_by_metric = {
            "cancelled_bookings": states.filter("status = 'cancelled'"),
            "guest_versions": warehouse.read(hotel.GUESTS),
            "room_versions": warehouse.read(hotel.ROOMS),
            "maintenance_type_versions": warehouse.read(hotel.MAINTENANCE_TYPES),
        }
        counts = (
            df.agg(count("*")).scalar().alias(name)
            for name, df in dfs_by_metric.items()
        )
        return kpis.select(lit(warehouse.last_run()).alias("run_number"), "*", *counts)

    before_df = load_and_summarize()
    desk.work(hotel.RUN_TIME)
    return before_df.union(load_and_summarize())


@dataclass(frozen=True)
class FrontDesk(FeedFolder):
    """A source that unions a feed folder with the front desk rows stored under ``root``.

    Pass it to loads in place of a ``FeedFolder``. The feed folder itself is never modified.
    """

    root: str = field(kw_only=True)

    @property
    def ledger(self) -> TableSet:
        """Output tables of the daily runs. Rows that overflow the target schema are quarantined."""
        return TableSet(self.spark, self.root, "front_desk")

    def read(self, table: Table, time_range: TimeRange | None = None) -> DataFrame:
        feed_df = super().read(table, time_range)
        if table.name not in CHANGED_FEEDS:
            return feed_df
        ledger_df = self._delivered(self._written(table), table)
        return feed_df.union(time_range.select(ledger_df) if time_range else ledger_df)

    def work(self, run_time: datetime) -> Load:
        """Apply new change requests, then bill at the updated prices and settle waiting bookings.

        All new and updated rows are published together with the timestamp ``run_time``. Reruns
        skip requests that were already applied and bookings that were already billed.
        """

        def process_batch(load: Load) -> int:
            requests = self._unless_in(
                APPLIED_REQUESTS, self.read(hotel.CHANGE_REQUESTS)
            )
            requests, arrivals = materialize(requests), self.valid(hotel.ARRIVALS)
            # Settlement and billing both need the waiting bookings and the updated prices.
            shared_dfs = [
                self._current(hotel.BOOKING_STATES).filter("status = 'waiting'")
            ]
            shared_dfs += [
                edits.apply_price_adjustments(self._current(t), requests, t, run_time)
                for t in edits.PRICE_FLOORS
            ]
            waiting_df, *price_dfs = run_concurrently(self.spark, reusable, shared_dfs)
            guests = self._current(
                hotel.GUESTS,
                edits.filter_requests_for_dimension(requests, hotel.GUESTS),
            )
            updated_dfs = {
                hotel.GUESTS: edits.patched_guests(guests, requests, run_time),
                **dict(zip(edits.PRICE_FLOORS, price_dfs)),
                hotel.BOOKING_STATES: settlement.settle(waiting_df, arrivals, run_time),
            }
            unbilled_df = self._unless_in(BILLED_BOOKINGS, arrivals)
            rooms = updated_dfs[hotel.ROOMS]
            bills = settlement.bill(
                unbilled_df,
                waiting_df,
                latest_bookings(self, unbilled_df),
                rooms,
                run_time,
            )
            timestamped_dfs = (
                df.dropna(subset=table.changed_at) for table, df in updated_dfs.items()
            )
            bills, *changed_dfs = run_concurrently(
                self.spark, materialize, [bills, *timestamped_dfs]
            )
            outputs = {
                APPLIED_REQUESTS.name: requests.select("request_id"),
                BILLED_BOOKINGS.name: bills.select("booking_id"),
            }
            for table, df in (
                dict(zip(updated_dfs, changed_dfs)) | settlement.postings(bills)
            ).items():
                valid_df, outputs[f"{table.name}_quarantine"] = cast_to_schema(
                    df, table
                )
                outputs[table.name] = valid_df.withColumn(
                    table.delivered_at, timestamp_ntz_literal(run_time)
                )
            return self.ledger.write(load, outputs)

        return self.ledger.release(process_batch)

    def _current(self, table: Dimension, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, with its change timestamp set to null.

        Updated rows can then be identified by a non-null timestamp. If given, ``keys_df``
        prefilters by key, though the result may still include other keys.
        """
        df = self.valid(table)
        if keys_df is not None:
            df = prefilter_single_pass(df, keys_df, [table.key])
        return get_latest_changed(df, table).withColumn(
            table.changed_at, timestamp_ntz_literal(None)
        )

    def _written(self, table: Table) -> DataFrame:
        return self.ledger.read_appended(table.name, to_ddl(table.schema))

    def _unless_in(self, processed_table: Table, df: DataFrame) -> DataFrame:
        return df.join(
            self._written(processed_table), list(processed_table.columns), "left_anti"
        )
