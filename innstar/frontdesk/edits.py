"""Apply change requests to the guest and price tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from innstar import hotel
from innstar.operators.frames import union_all
from innstar.operators.scd1 import get_latest_changed
from innstar.operators.updates import add_deltas, patch_attributes
from innstar.operators.validation import cast_to_schema
from innstar.session import run_concurrently
from innstar.sources.feeds import FeedFolder
from innstar.sources.scratch import materialize, create_scratch_folder
from innstar.sources.tables import TableSet, replace_table
from innstar.specs import Dimension, HistoryDimension

REQUEST_ORDER = ("requested_at", "request_id")
EDITABLE_GUEST_COLUMNS = ("last_name", "country_of_residence")
# Minimum price after an adjustment. Maintenance prices have no floor.
PRICE_FLOORS = {hotel.ROOMS: 80, hotel.MAINTENANCE_TYPES: None}


def patch_guest_attributes(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    at: datetime = hotel.RUN_TIME,
) -> DataFrame:
    """Apply requested last name and country changes to active guests and write the guest table."""
    root = root or create_scratch_folder(spark)
    feeds = FeedFolder(spark, source_dir)
    table = hotel.GUESTS
    current_df = get_latest_changed(feeds.valid(table), table)
    patched_df = patched_guests(current_df, feeds.read(hotel.CHANGE_REQUESTS), at)
    return replace_table(patched_df, root, table.name)


def adjust_prices(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    at: datetime = hotel.RUN_TIME,
) -> DataFrame:
    """Write both price tables with the requested adjustments; return the old and new prices.

    If a new price overflows its column type, the old row is kept and the new one is quarantined.
    """
    feeds = FeedFolder(spark, source_dir)

    def adjust_table(table: HistoryDimension) -> DataFrame:
        current_df = get_latest_changed(feeds.valid(table), table).selectExpr(
            "*", "struct(*) AS old"
        )
        return materialize(
            apply_price_adjustments(
                current_df, feeds.read(hotel.CHANGE_REQUESTS), table, at
            )
        )

    adjusted_dfs = dict(
        zip(PRICE_FLOORS, run_concurrently(spark, adjust_table, PRICE_FLOORS))
    )
    outputs = {}
    for table, df in adjusted_dfs.items():
        valid_df, overflow_df = cast_to_schema(df, table)
        outputs[table.name] = valid_df.unionByName(overflow_df.select("old.*"))
        outputs[f"{table.name}_quarantine"] = overflow_df.drop("old")
    TableSet(spark, root or create_scratch_folder(spark), "prices").publish(outputs)
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS business_key",
            "old.current_price AS old_price",
            "CAST(current_price AS decimal(22,2)) AS new_price",
            "last_update",
        )
        for table, df in adjusted_dfs.items()
    )


def patched_guests(
    current_df: DataFrame, requests: DataFrame, at: datetime
) -> DataFrame:
    """Apply guest change requests to the current guest rows."""
    guest_requests = filter_requests_for_dimension(requests, hotel.GUESTS)
    return patch_attributes(
        current_df,
        guest_requests,
        hotel.GUESTS,
        EDITABLE_GUEST_COLUMNS,
        REQUEST_ORDER,
        at,
    )


def apply_price_adjustments(
    current_df: DataFrame, requests: DataFrame, table: HistoryDimension, at: datetime
) -> DataFrame:
    """Apply requested price deltas to a table's current rows, widening the price column type."""
    price_requests = filter_requests_for_dimension(requests, table)
    floor = PRICE_FLOORS[table]
    return add_deltas(
        current_df,
        price_requests,
        table,
        "current_price",
        "price_delta",
        REQUEST_ORDER,
        at,
        floor,
    )


def filter_requests_for_dimension(
    requests: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return a dimension's change requests, with ``business_key`` renamed to its key column."""
    dimension_requests = requests.filter(col("table_name") == dimension.name)
    return dimension_requests.withColumnRenamed("business_key", dimension.key)
