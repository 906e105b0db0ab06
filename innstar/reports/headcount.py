"""Reports on distinct guests: approximate counts by period and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from innstar import hotel
from innstar.operators.components import component_roots
from innstar.operators.skew import lookup_join
from innstar.sources.feeds import FeedFolder
from innstar.sources.load_log import Load, LoadLog
from innstar.sources.scratch import materialize, create_scratch_folder
from innstar.sources.sizes import reusable
from innstar.sources.tables import UpsertTable
from innstar.streaming.job import StreamJob

# A sketch has 2 ** 15 registers: 32 KiB, for a standard error of 0.6%.
SKETCH_BITS = 15


def approx_active_guests(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Count bookings and estimate distinct guests per month, per year and overall.

    Later runs with the same ``root`` incrementally merge new files into the stored sketches.
    """
    return GuestSketchStream(
        FeedFolder(spark, source_dir), root or create_scratch_folder(spark)
    ).drain()


def guest_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each guest ID to a person ID so that returning guests are not counted as new."""
    return resolve_persons(FeedFolder(spark, source_dir).valid(hotel.GUESTS))


class GuestSketches:
    """Monthly HyperLogLog sketches of the guests who made bookings, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        schema = {"month": "date", "bookings": "bigint", "sketch": "binary"}
        log = LoadLog(spark, root, "reports")
        self.table = UpsertTable(log, "guest_sketches", schema, ["month"])

    def add(self, bookings: DataFrame, run_number: int) -> Load:
        """Merge a batch of bookings into the stored sketches by creation month."""
        batch_sketches = bookings.groupBy(
            expr("trunc(date(created_at), 'month') AS month")
        ).agg(
            expr("count(*) AS bookings"),
            # Hash the IDs first because the sketch ignores empty strings.
            expr(f"hll_sketch_agg(xxhash64(guest_id), {SKETCH_BITS}) AS sketch"),
        )
        agg_funcs = {"bookings": "sum", "sketch": "hll_union_agg"}
        return self.table.store(
            run_number, lambda: self.table.added_up(batch_sketches, agg_funcs)
        )

    def estimates(self) -> DataFrame:
        """Roll up the sketches into one estimate per ``period``: '2024-03', '2024', 'all', etc."""
        periods = (
            "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
        )
        return (
            self.table.read()
            .selectExpr("bookings", "sketch", f"explode({periods}) AS period")
            .groupBy("period")
            .agg(
                expr("sum(bookings) AS bookings"),
                expr("hll_sketch_estimate(hll_union_agg(sketch)) AS guests"),
            )
        )


class GuestSketchStream(StreamJob):
    """Streaming job that merges each bookings file into the sketches exactly once."""

    def __init__(self, feeds: FeedFolder, root: str):
        self.sketches = GuestSketches(feeds.spark, root)
        super().__init__(feeds, self.sketches.table)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.feeds.stream(hotel.BOOKINGS, files_per_batch).filter(
            hotel.BOOKINGS.is_valid
        )

    def apply(self, batch: DataFrame, run_number: int) -> None:
        self.sketches.add(batch, run_number)

    def read(self) -> DataFrame:
        return self.sketches.estimates()


def resolve_persons(guests: DataFrame) -> DataFrame:
    """Map each ``guest_id`` to its cluster's minimum ID (``person_id``) and size (``id_count``).

    IDs match if they ever shared a first name, last name and date of birth, ignoring case and
    surrounding spaces. Matching is transitive, so a person is tracked across last name changes.

    Each identity is represented by its minimum ID, which avoids generating all ID pairs. Only IDs
    with multiple shared identities form transitive links, so only those go through the iterative
    connected components search.
    """
    members = materialize(_shared_identities(guests))
    nodes = members.groupBy("guest_id").agg(expr("min(least_id) AS node"))
    roots = component_roots(
        lookup_join(members, nodes, ["guest_id"]).select("least_id", "node")
    )
    with_roots = lookup_join(nodes, roots, ["node"], "left")
    persons = reusable(
        with_roots.selectExpr("guest_id", "nvl(root, node) AS person_id")
    )
    cluster_sizes = persons.groupBy("person_id").agg(expr("count(*) AS id_count"))
    matched_guests = lookup_join(persons, cluster_sizes, ["person_id"])
    all_guests = (
        guests.select("guest_id").distinct().join(matched_guests, "guest_id", "left")
    )
    return all_guests.selectExpr(
        "guest_id",
        "nvl(person_id, guest_id) AS person_id",
        "nvl(id_count, 1) AS id_count",
    )


def _shared_identities(guests: DataFrame) -> DataFrame:
    """Pair each ``guest_id`` with the ``least_id`` of every identity it shares with another ID."""
    match_keys = ["first_name", "last_name", "date_of_birth"]
    normalized = guests.filter(
        "trim(first_name) <> '' AND trim(last_name) <> ''"
    ).selectExpr(
        "guest_id",
        "lower(trim(first_name)) AS first_name",
        "lower(trim(last_name)) AS last_name",
        "date_of_birth",
    )
    duplicates = (
        normalized.groupBy(*match_keys)
        .agg(expr("min(guest_id) AS least_id"), expr("max(guest_id) AS greatest_id"))
        .filter("least_id < greatest_id")
    )
    return (
        lookup_join(normalized, duplicates, match_keys)
        .select("guest_id", "least_id")
        .distinct()
    )
