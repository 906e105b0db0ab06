"""Seed the price dimension tables for a new installation."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from innstar import hotel
from innstar.functions.clock import timestamp_ntz_literal
from innstar.operators.frames import union_all
from innstar.operators.ranking import max_row_per_key
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import Load
from innstar.sources.scratch import create_scratch_folder
from innstar.sources.tables import TableSet
from innstar.specs import HistoryDimension, to_ddl

# Default last_update for seed rows, and default additional_info for maintenance types.
OPENING_TIME = datetime(2024, 1, 1)
DEFAULT_NOTE = "no info"

NAME_COLUMNS = {hotel.ROOMS: "category_name", hotel.MAINTENANCE_TYPES: "type"}

# Default room category and maintenance type prices for hotels without their own price list.
STANDARD_PRICES = {
    hotel.ROOMS: {
        "standard": 100,
        "deluxe": 150,
        "suite": 250,
        "executive suite": 400,
        "family room": 200,
        "studio": 180,
        "city view": 300,
        "mountain view": 280,
    },
    hotel.MAINTENANCE_TYPES: {
        "cosmetic repairs": 200,
        "floor repairs": 70,
        "plumbing maintenance": 60,
        "textile replacement": 50,
        "cleaning and disinfection": 50,
        "lock replacement": 25,
        "appliance replacement": 150,
        "furniture renovation": 250,
        "interior design": 70,
    },
}


def seed_dimensions(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Seed a new installation with the initial names and prices of an existing one."""
    root = root or create_scratch_folder(spark)
    feeds = FeedFolder(spark, source_dir)
    tables = TableSet(spark, root, "opening_lists")
    seed(
        tables,
        {
            table: get_earliest_active_records(feeds.valid(table), table)
            for table in NAME_COLUMNS
        },
    )
    seeded_df = union_all(
        tables.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS business_key",
            f"{name_col} AS name",
            "*",
        )
        for table, name_col in NAME_COLUMNS.items()
    )
    return seeded_df.select(
        "table_name",
        "business_key",
        "name",
        "current_price",
        "additional_info",
        "last_update",
        "is_active_in_source",
    )


def get_earliest_active_records(
    changes_df: DataFrame, dimension: HistoryDimension
) -> DataFrame:
    """Return the earliest active record for each business key."""
    age = timestamp_ntz_literal(OPENING_TIME) - col(dimension.changed_at)
    active_df = changes_df.filter(dimension.active_flag).withColumn("age", age)
    return max_row_per_key(
        active_df, [dimension.key], ["age", *dimension.tie_break]
    ).drop("age")


def build_standard_price_lists(
    spark: SparkSession,
) -> dict[HistoryDimension, DataFrame]:
    """Build the default price lists with new UUID keys, for use with ``seed``."""
    return {
        table: spark.createDataFrame(
            [
                (str(uuid.uuid4()), name, Decimal(price))
                for name, price in prices.items()
            ],
            to_ddl(table.types(table.key, NAME_COLUMNS[table], "current_price")),
        )
        for table, prices in STANDARD_PRICES.items()
    }


def seed(
    tables: TableSet,
    price_lists: Mapping[HistoryDimension, DataFrame],
    at: datetime = OPENING_TIME,
) -> Load:
    """Publish price lists (key, name, price) as source tables. Repeated calls are no-ops."""
    defaults = {
        "additional_info": lit(DEFAULT_NOTE),
        "is_active_in_source": lit(True),
        "last_update": timestamp_ntz_literal(at),
    }
    dfs = {
        t.name: df.withColumns(defaults).select(*t.columns)
        for t, df in price_lists.items()
    }
    return tables.publish(dfs, run_number=1)
