"""A synthetic hotel dataset with three guests, five bookings and hand-computed expected marts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from innstar import hotel
from innstar.specs import Feed
from tests.support import write_feed_file

ROWS = {
    hotel.GUESTS: """
        g1, Ana, Oak, f, 1990-06-15, German, Germany, true,  2024-01-01
        g1, Ana, Oak, f, 1990-06-15, German, France,  true,  2024-07-01
        g2, Bo,  Elm, m, 2000-02-29, French, France,  true,  2024-01-01
        g3, Cy,  Fir, m, 1960-03-01, Indian, India,   true,  2024-01-01
        g3, Cy,  Fir, m, 1960-03-01, Indian, India,   false, 2025-01-01""",
    hotel.ROOMS: """
        r1, standard, 100, true, 2024-01-01
        r2, suite,    250, true, 2024-01-01
        r2, suite,    270, true, 2025-01-01""",
    hotel.MAINTENANCE_TYPES: """
        m1, locks,  25, no info, 2024-01-01, true
        m2, floors, 70, no info, 2024-01-01, true""",
    hotel.BOOKING_STATES: """
        b1, waiting,    2, 2024-05-01
        b1, checked_in, 2, 2024-05-31
        b2, checked_in, 2, 2024-06-01
        b3, checked_in, 1, 2025-06-02
        b4, cancelled,  1, 2024-12-06
        b5, checked_in, 2, 2024-12-06""",
    hotel.BOOKINGS: """
        g1, r1, 2024-05-31, 2024-06-02, business, b1, 2024-05-01
        g2, r1, 2024-06-01, 2024-06-03, tourism,  b2, 2024-05-02
        g1, r2, 2025-06-02, 2025-06-03, business, b3, 2025-05-01
        g3, r1, 2024-12-06, 2024-12-07, other,    b4, 2024-11-01
        g1, r2, 2024-12-06, 2024-12-08, tourism,  b5, 2024-11-02""",
    hotel.STAYS: """
        b1, 0, 0, 5, 200, 2, 2024-06-02
        b2, 0, 1, 2, 300, 3, 2024-06-03
        b3, 0, 0, 4, 270, 1, 2025-06-03
        b5, 1, 0, 3, 500, 2, 2024-12-08""",
    hotel.REVENUE: """
        r1, 2024-06-02, 200, 2024-06-02
        r1, 2024-06-03, 300, 2024-06-03
        r2, 2025-06-03, 270, 2025-06-03
        r2, 2024-12-08, 500, 2024-12-08""",
    hotel.EXPENSES: """
        r1, 2024-06-10, 25, m1, 2024-06-10, true
        r1, 2024-06-11, 70, m2, 2024-06-11, false
        r2, 2024-03-05, 25, m1, 2024-03-05, true""",
}

# Rows are separated by semicolons, and month names are shown without their padding.
EXPECTED_MARTS = {
    "avg_rating": "3.5",
    "revenue_and_stays_prct_by_room_type": "standard 39.370 500.00 50.000 2;"
    "suite 60.630 770.00 50.000 2",
    "revenue_and_stays_prct_by_month": "June 60.630 770.00 75.000 3;"
    "December 39.370 500.00 25.000 1",
    "repeat_booking_percentage": "50.00",
    "stay_rate": "80.000",
    "active_guests_number": "3",
    "total_revenue": "1270.00",
    "total_stays": "4",
    "revenue_expenses_by_month": "June 770.00 95.00",
    "avg_stays_by_season": "Spring 1.00; Summer 1.40; Winter 1.00",
    "avg_stays_by_month": "May 1.00; June 1.40; December 1.00",
    "revenue_prct_by_season": "Summer 770.00 60.630; Winter 500.00 39.370",
    "avg_stays_weekend_and_non_weekend": "1.75 1.20",
    "revenue_expenses_by_room_month": "June standard 500.00 95.00",
    "unscheduled_maintenance_by_room_mtype": "standard locks 25.00 1; suite locks 25.00 1",
    "unscheduled_maintenance_by_type": "locks 50.00 2",
    "maintenance_sum_by_type": "locks 50.00; floors 70.00",
    "most_popular_room_by_month": "May standard 1; June standard 5; June suite 2; December suite 3",
    "room_preferences_by_nationality": "French standard 1; German standard 1; German suite 2;"
    "Indian standard 1",
    "avg_stays_and_bill_by_country": "France 1.67 356.667; Germany 2.00 200.000",
    "age_distribution": "25 1; 35 1",
    "most_common_nationality_for_room": "standard French; standard German; suite German",
    "bad_rating_percentage_by_room": "standard 0.5",
    "room_choice_by_visit_purpose": "business standard 1; business suite 1; tourism standard 1;"
    "tourism suite 1",
    "most_common_purpose_for_country": "France business 1; France tourism 2; Germany business 1",
    "avg_stay_by_purpose": "business 1.5; tourism 2.0",
    "most_common_month_by_purpose": "business June 2; tourism June 1; tourism December 1",
}

PARSERS = {
    "string": str,
    "int": int,
    "boolean": "true".__eq__,
    "date": date.fromisoformat,
    hotel.TIME: datetime.fromisoformat,
    hotel.MONEY: Decimal,
}


def parse_rows(table: Feed) -> list[tuple]:
    """Parse the table's rows, using each row's change timestamp as its load timestamp."""
    rows = []
    for line in ROWS[table].strip().splitlines():
        cells = zip(table.columns.items(), line.split(","), strict=True)
        row = {name: PARSERS[dtype](cell.strip()) for (name, dtype), cell in cells}
        rows.append((*row.values(), row[table.changed_at]))
    return rows


def write_feeds_for_year(feed_dir: Path | str, year: int) -> None:
    for table in ROWS:
        write_feed_file(
            feed_dir, table, [row for row in parse_rows(table) if row[-1].year == year]
        )
