"""Monthly revenue mart, refreshed incrementally from each load's new facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innstar import hotel
from innstar.marts.refresh import LAYER
from innstar.plans.star import StoredStarSchema
from innstar.plans.warehouse import Warehouse
from innstar.sources.load_log import Load, LoadLog
from innstar.sources.tables import UpsertTable

GRAIN = {"month_start": "date", "category_name": "string"}
MEASURES = {"postings": "bigint", "revenue": "decimal(22,2)"}


class MonthlyRevenue:
    """Postings and revenue per calendar month and room category, stored under ``root``.

    Facts are append-only and never change version, so they can be aggregated incrementally.
    """

    def __init__(self, spark: SparkSession, root: str):
        load_log = LoadLog(spark, root, LAYER)
        self.table = UpsertTable(
            load_log, "monthly_revenue", GRAIN | MEASURES, list(GRAIN)
        )

    def refresh(self, warehouse: Warehouse) -> Load:
        """Add facts from all revenue runs since the last refresh. No-op if there are none."""
        if warehouse.is_restated(hotel.REVENUE):
            raise ValueError(
                "revenue that restated histories may correct cannot be added up"
            )
        latest_run = warehouse.log.last_run([hotel.REVENUE.name])

        def upsert_totals(load: Load) -> int:
            star = StoredStarSchema(
                warehouse, after_run=load.source_run, until_run=latest_run
            )
            load.source_run = latest_run
            new_facts = star.facts(hotel.REVENUE, "category_name").selectExpr(
                "trunc(date, 'month') AS month_start",
                "category_name",
                "1L AS postings",
                "amount AS revenue",
            )
            totals = self.table.added_up(new_facts, dict.fromkeys(MEASURES, "sum"))
            return self.table.write(load, totals)["accepted"]

        return self.table.log.run(self.table.name, latest_run, upsert_totals)

    def read(self) -> DataFrame:
        """Return the mart, with ``last_run`` identifying the run that last updated each row."""
        return self.table.read().withColumnRenamed("run_number", "last_run")
