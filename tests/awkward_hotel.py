"""A small hotel dataset full of edge cases and invalid rows. All names and values are synthetic.

Values come from short lists, so that ties, conflicting rows and boundary values are common. Keys
are skewed: the first in each list gets a third of the rows. Each table is split across files.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from innstar import hotel
from innstar.plans.queries import USER_ACTIVITY
from innstar.specs import Table
from tests.support import write_feed_file

ALL_TABLES = (
    *hotel.FEEDS,
    hotel.REVENUE_TEXT,
    hotel.ARRIVALS,
    hotel.CHANGE_REQUESTS,
    hotel.LOAD_LOGS,
    USER_ACTIVITY,
)
MICROSECOND = timedelta(microseconds=1)

TIMES = [
    *(datetime(2024, 1, 1) + timedelta(days=37 * n, hours=n) for n in range(20)),
    hotel.NEW_YEAR,
    hotel.NEW_YEAR + MICROSECOND,
    hotel.MID_YEAR - MICROSECOND,
    hotel.MID_YEAR,
    hotel.RUN_TIME,
    datetime(2031, 5, 5, 5, 5, 5, 500_000),
    # DST transitions in New York: the first time does not exist and the second is ambiguous.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
DAYS = [
    *(date(2024, 1, 29) + timedelta(days=31 * n) for n in range(22)),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2027, 12, 31),
    date(2028, 1, 1),
    date(1500, 3, 1),
    date(9999, 12, 30),
]
COUNTS = [0, 0, 1, 1, 2, 3, 5, 14, 2_147_483_647]
PRICES = [
    Decimal(text) for text in ("0", "0.01", "79.99", "100", "100.05", "9999999999.99")
]
WORDS = ["", " ", "suite", "Suite", "suite ", "studio", "é", "é", "～", "\U0001f3e8"]

KEYS = {
    "guest_id": ["", *(f"g{n}" for n in range(1, 60))],
    "room_category_id": [f"r{n}" for n in range(7)],
    "maintenance_type_id": [f"m{n}" for n in range(5)],
    "booking_id": [f"b{n}" for n in range(90)],
    "user_id": list(range(-2, 6)),
}
VALUES = {
    "first_name": ["Ana", " ana", "ÅSA", "åsa ", "", "Bo", "Cy", "Di"],
    "last_name": ["Oak", "oak", " ", *(f"Name{n}" for n in range(25))],
    "gender": ["f", "m"],
    "date_of_birth": [
        date(2000, 2, 29),
        date(2000, 2, 28),
        date(1900, 1, 1),
        date(2071, 5, 17),
    ],
    "nationality": WORDS,
    "country_of_residence": WORDS[:4],
    "category_name": WORDS[2:7],
    "type": WORDS[:4],
    "additional_info": ["", "two\nlines", 'it\'s "quoted"'],
    "status": [
        "waiting",
        "waiting",
        "checked_in",
        "checked_in",
        "cancelled",
        "Waiting",
        "",
    ],
    "visit_purpose": WORDS,
    "is_active_in_source": [True] * 60 + [False],
    "rating": [0, 1, 2, 3, 4, 5, 99],
    "price_delta": [Decimal(text) for text in ("-60", "-0.01", "0", "25.50", "40")],
    "event_type": ["view", "click", "View"],
    "value": [0.0, -0.0, 1.5, 2.5, float("inf"), float("nan")],
}
VALUES_BY_TYPE = {
    "timestamp_ntz": TIMES,
    "date": DAYS,
    "int": COUNTS,
    "bigint": COUNTS,
    "decimal(12,2)": PRICES,
    "boolean": [True, False],
}

TEXT_ROOMS = [" r0", "", "r1", "r2", None]
TEXT_DAYS = [
    *["2024-02-29", " 2024-03-01 ", "0001-01-01", "9999-12-31", "1582-10-10"] * 4,
    *[
        "2023-02-29",
        "0000-01-01",
        "2024-3-1",
        "2024-03",
        "2024-03-01\n",
        "\t2024-03-01",
    ],
    *["01/03/2024", "２０２４-03-01", "2024-03-01 00:00:00", "", None],
]
TEXT_AMOUNTS = [
    *["0", "-0.00", "+7", " 1.005 ", "0012.5", "9999999999.994", "0.004" + "9" * 50]
    * 3,
    *[
        "9999999999.995",
        "-0.001",
        "-1",
        "1.",
        ".5",
        "1e2",
        "1,50",
        "NaN",
        "9" * 50,
        "",
        None,
    ],
]
TEXT_TIMES = [
    *["2024-03-10 02:30:00", "2024-03-01T23:59:59.999999", " 0001-01-01 00:00:00.5 "]
    * 6,
    *["2024-03-01 24:00:00", "2024-03-01 10:00:60", "2024-03-01 10:00", "2024-03-01"],
    *[
        "2024-03-01 10:00:00Z",
        "2024-03-01 10:00:00.1234567",
        "2024-02-30 10:00:00",
        None,
    ],
]


def choose_skewed_key(rng: random.Random, keys: Sequence):
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)


def random_rows(
    table: Table, count: int, seed: int, error_rate: float = 0.015
) -> list[tuple]:
    """Generate feed rows, injecting nulls and negative or unknown values at ``error_rate`` each."""
    rng = random.Random(f"{table.name} {seed}")

    def random_value(name: str):
        if name in KEYS:
            value = choose_skewed_key(rng, KEYS[name])
        else:
            value = rng.choice(VALUES.get(name) or VALUES_BY_TYPE[table.schema[name]])
        if name not in table.columns or rng.random() >= 2 * error_rate:
            return value
        if rng.random() < 0.5:
            return None
        if name in table.non_negative:
            return -value
        return (
            f"only in {table.name}"
            if isinstance(value, str) and name in KEYS
            else value
        )

    rows: list[dict] = []
    for _ in range(count):
        # Most rows are exact or near duplicates of an earlier row.
        template = rng.choice(rows) if rows and rng.random() < 0.55 else {}
        resampled = {
            name for name, dtype in table.schema.items() if dtype == hotel.TIME
        }
        resampled = {name for name in sorted(resampled) if rng.random() < 0.6}
        resampled.update(rng.sample(list(table.schema), rng.randrange(2)))
        copied = template.keys() - resampled
        rows.append(
            {
                name: template[name] if name in copied else random_value(name)
                for name in table.schema
            }
        )
    return [tuple(row.values()) for row in rows]


def write_edge_case_feeds(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    sizes = {hotel.ROOMS: 90, hotel.MAINTENANCE_TYPES: 60}
    tables = {
        t: random_rows(t, sizes.get(t, 300), seed)
        for t in (*hotel.FEEDS, USER_ACTIVITY)
    }
    arrivals = random_rows(hotel.ARRIVALS, 120, seed)
    tables[hotel.ARRIVALS] = [
        (row_id, *row[1:]) for row_id, row in enumerate(arrivals, -3)
    ]
    tables[hotel.REVENUE_TEXT] = [
        (line_id, *map(rng.choice, (TEXT_ROOMS, TEXT_DAYS, TEXT_AMOUNTS, TEXT_TIMES)))
        for line_id in range(600)
    ]
    tables[hotel.CHANGE_REQUESTS] = [
        _random_change_request(rng, row_id) for row_id in range(240)
    ]
    tables[hotel.LOAD_LOGS] = _random_log_entries(rng)
    for table, rows in tables.items():
        for part in range(3):
            write_feed_file(folder, table, rows[part::3])


def _random_change_request(rng: random.Random, request_id: int) -> tuple:
    target = rng.choice([hotel.GUESTS, hotel.ROOMS, hotel.MAINTENANCE_TYPES])
    change_columns = ("last_name", "country_of_residence", "price_delta")
    return (
        request_id,
        rng.choice([target.name] * 9 + [None]),
        choose_skewed_key(rng, [*KEYS[target.key], "unknown", None]),
        *(
            rng.choice(VALUES[name]) if rng.random() < 0.6 else None
            for name in change_columns
        ),
        rng.choice(TIMES[:3]),
    )


def _random_log_entries(rng: random.Random) -> list[tuple]:
    entries = []
    for layer in ("stage", "dwh"):
        for table in hotel.FEEDS[1:]:
            for start in rng.sample(TIMES[:16], rng.randrange(1, 5)):
                for status in rng.sample(
                    ["started", "success", "failed", "SUCCESS"], 2
                ):
                    end = rng.choice([start + timedelta(days=90, microseconds=7), None])
                    entry = (
                        table.name,
                        layer,
                        start,
                        end,
                        status,
                        rng.randrange(9),
                        status,
                    )
                    entries += [entry] * rng.randrange(1, 3)
    return entries
