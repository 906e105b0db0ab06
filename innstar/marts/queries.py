"""Predefined mart queries over a directory of source feeds.

Each ``mart_`` function returns one mart as it would look after a single full load. It reads only
the feeds and columns that the mart needs and does not persist a warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from innstar import hotel
from innstar.functions.calendar import Calendar
from innstar.marts.monthly_revenue import MonthlyRevenue
from innstar.marts.views import HotelViews
from innstar.operators.frames import union_all
from innstar.plans.stage import VirtualStage
from innstar.plans.warehouse import Warehouse
from innstar.sources.feeds import FeedFolder
from innstar.sources.scratch import create_scratch_folder


def incremental_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load revenue in three runs, incrementally refreshing the monthly revenue mart after each."""
    root = create_scratch_folder(spark)
    feeds = FeedFolder(spark, source_dir)
    warehouse = Warehouse(spark, root, [hotel.ROOMS, hotel.REVENUE])
    mart = MonthlyRevenue(spark, root)
    stage = VirtualStage(feeds, (hotel.NEW_YEAR, hotel.MID_YEAR, None))
    warehouse.merge(hotel.ROOMS, feeds.valid(hotel.ROOMS), run_number=1)
    for run in (1, 2, 3):
        warehouse.merge(hotel.REVENUE, stage.read(hotel.REVENUE, run - 1, run), run)
        mart.refresh(warehouse)
    return mart.read()
