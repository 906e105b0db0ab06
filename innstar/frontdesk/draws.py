"""Reproducible random sampling of bookings, for spot checks and what-if analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from innstar import hotel
from innstar.bookings import current_states
from innstar.operators.ranking import add_row_numbers
from innstar.operators.sampling import assign_by_weight, mark_exact_sample
from innstar.operators.scd1 import get_latest_changed
from innstar.sources.feeds import FeedFolder

# Demand weights for room categories sorted by name. The weights cycle if there are more categories.
ROOM_WEIGHTS = (3.0, 3.0, 1.5, 4.0, 4.0, 4.0, 4.0, 2.0)


def sample_exact_share(
    spark: SparkSession, source_dir: str, fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Return the waiting bookings, with an exact fraction flagged as ``chosen``."""
    waiting_df = current_states(FeedFolder(spark, source_dir)).filter(
        "status = 'waiting'"
    )
    candidates = waiting_df.select("booking_id", "expected_length_of_stay")
    return mark_exact_sample(candidates, "booking_id", seed, share=fraction)


def assign_weighted_category(
    spark: SparkSession, source_dir: str, seed: int = 42
) -> DataFrame:
    """Randomly assign each booking an active room category, weighted by demand."""
    feeds = FeedFolder(spark, source_dir)
    active_rooms = get_latest_changed(feeds.valid(hotel.ROOMS), hotel.ROOMS).filter(
        hotel.ROOMS.active_flag
    )
    ranked_rooms, _ = add_row_numbers(
        active_rooms, ["category_name", "room_category_id"], "place"
    )
    weight = get(
        lit(list(ROOM_WEIGHTS)), expr(f"int((place - 1) % {len(ROOM_WEIGHTS)})")
    )
    bookings = feeds.valid(hotel.BOOKING_STATES).select("booking_id").distinct()
    weights = ranked_rooms.withColumn("weight", weight)
    return assign_by_weight(bookings, "booking_id", weights, "room_category_id", seed)
