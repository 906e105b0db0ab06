"""End-to-end test from the front-desk jobs through to the data marts."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from innstar import hotel
from innstar.frontdesk import edits, settlement
from innstar.frontdesk.desk import front_desk_to_marts
from innstar.marts import queries as marts
from innstar.plain_sql import plain_sql
from tests.row_by_row import ReferenceWarehouse, read, valid
from tests.support import assert_result_schema, to_multiset, connect_duckdb

OVERFLOW_LIMITS = {"int": 2**31, hotel.MONEY: 10**10}


def expected_kpis(reference: ReferenceWarehouse) -> tuple:
    def get_column_values(fact, name):
        return [row[name] for row, _ in reference.facts[fact]]

    ratings = get_column_values(hotel.STAYS, "rating")
    statuses = [s for s, _ in reference.overwritten.values()]
    stay_rate = Decimal(100 * statuses.count("checked_in")) / len(statuses)
    return (
        sum(get_column_values(hotel.REVENUE, "amount")),
        len(ratings),
        sum(ratings) / len(ratings),
        len(set(get_column_values(hotel.BOOKINGS, "guest_id"))),
        stay_rate.quantize(Decimal("0.001"), ROUND_HALF_UP),
    )


def expected_frontdesk_rows(folder: str) -> dict:
    """Return the expected feed rows per table, using the plain SQL of the four front-desk jobs."""
    sentinel_time = datetime(2222, 2, 2)

    def render_sql(query):
        return plain_sql(query).replace("2026-01-02", str(sentinel_time))

    with connect_duckdb(folder) as connection:

        def fetch_changed_rows(sql):
            rows = connection.sql(sql).to_arrow_table().to_pylist()
            return [row for row in rows if sentinel_time in row.values()]

        connection.execute(f"CREATE TABLE prices AS {render_sql(edits.adjust_prices)}")
        rooms_subquery = "(SELECT business_key, new_price FROM prices) r(room_category_id, current_price)"
        billing_sql = render_sql(settlement.bill_stays)
        bills = fetch_changed_rows(
            billing_sql.replace("JOIN current_rooms", f"JOIN {rooms_subquery}")
        )
        rows_by_table = {
            hotel.GUESTS: fetch_changed_rows(render_sql(edits.patch_guest_attributes)),
            hotel.BOOKING_STATES: fetch_changed_rows(
                render_sql(settlement.settle_bookings)
            ),
            hotel.STAYS: bills,
            hotel.REVENUE: [bill | {"amount": bill["total_paid"]} for bill in bills],
        }
        prices = {
            row["business_key"]: row["new_price"]
            for row in fetch_changed_rows("FROM prices")
        }
    for table in edits.PRICE_FLOORS:
        changes = valid(table, read(folder, table))
        changes.sort(
            key=lambda row: (row["last_update"], row["load_dttm"], *row.values())
        )
        latest_by_key = {
            row[table.key]: row for row in changes if row[table.key] in prices
        }
        rows_by_table[table] = [
            row | {"current_price": prices[key]} for key, row in latest_by_key.items()
        ]
    return {
        table: [
            {
                name: hotel.RUN_TIME if dtype == hotel.TIME else row[name]
                for name, dtype in table.schema.items()
            }
            for row in table_rows
            if all(
                row[name] < OVERFLOW_LIMITS[dtype]
                for name, dtype in table.columns.items()
                if dtype in OVERFLOW_LIMITS
            )
        ]
        for table, table_rows in rows_by_table.items()
    }


def test_front_desk_changes_propagate_to_marts(spark, awkward_dir):
    reference = ReferenceWarehouse(awkward_dir, hotel.FEEDS)

    def summarize_run(run):
        cancelled_count = sum(
            status == "cancelled" for status, _ in reference.overwritten.values()
        )
        version_counts = (
            len(history.versions()) for history in reference.histories.values()
        )
        return run, *expected_kpis(reference), cancelled_count, *version_counts

    baseline = summarize_run(1)
    reference.run(expected_frontdesk_rows(awkward_dir))
    result_df = front_desk_to_marts(spark, awkward_dir)
    assert (
        to_multiset(result_df) == to_multiset([baseline, summarize_run(2)])
        and summarize_run(2)[1] > baseline[1]
    )
    assert_result_schema(result_df, front_desk_to_marts)
