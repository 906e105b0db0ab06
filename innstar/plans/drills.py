"""Crash recovery and concurrency drills for validating a new cluster or file system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from innstar.plans.stage import BatchSource, Stage
from innstar.plans.warehouse import LAYER, Warehouse
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import Load, LoadLog
from innstar.specs import Feed


class Interrupted(Exception):
    """Raised to simulate a job crash."""


class CrashingLog(LoadLog):
    """A load log that crashes after a table is written but before its success is recorded."""

    def __init__(self, spark: SparkSession, root: str, layer: str, table_name: str):
        super().__init__(spark, root, layer)
        self.table_name = table_name

    def record(self, load: Load) -> None:
        if load.status == "success" and load.table_name == self.table_name:
            raise Interrupted(f"stopped before logging {self.table_name}")
        super().record(load)


def load_with_crashes(
    spark: SparkSession, root: str, tables: Sequence[Feed], stage: BatchSource
) -> None:
    """Run one warehouse load, crashing and restarting after each table is written.

    ``tables`` must be in load order. Each restart recovers using only the stored tables and log.
    """
    for table in tables:
        log = CrashingLog(spark, root, LAYER, table.name)
        try:
            Warehouse(spark, root, tables, log).load(stage)
        except Interrupted:
            continue
        return
    Warehouse(spark, root, tables).load(stage)


def load_while_staging(
    feeds: FeedFolder, stage: Stage, warehouse: Warehouse, hours: Sequence[datetime]
) -> None:
    """Load the warehouse while the stage commits a run for each of ``hours``, then load it again.

    The first load must ignore the new batches, and the second must pick them all up.
    """
    tables = list(warehouse.tables.values())
    read_started = Event()

    class SignalingStage:
        """A stage wrapper that signals when the warehouse starts reading its selected runs."""

        last_run = stage.last_run

        def read(self, table: Feed, after_run: int, until_run: int) -> DataFrame:
            read_started.set()
            return stage.read(table, after_run, until_run)

    def load_warehouse() -> None:
        try:
            warehouse.load(SignalingStage())
        finally:
            read_started.set()

    def stage_hourly() -> None:
        read_started.wait()
        for hour in hours:
            stage.load(
                replace(feeds, delivered_by=hour), tables, hour, hour, by_delivery=True
            )

    run_concurrently(stage.spark, lambda job: job(), [load_warehouse, stage_hourly])
    warehouse.load(stage)
