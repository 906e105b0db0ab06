"""Helpers for tests that only need room categories and revenue. Times are given as day numbers."""

from decimal import Decimal

from innstar import hotel
from tests.support import day

TABLES = [hotel.ROOMS, hotel.REVENUE]


def room(key, changed_day, active=True):
    return key, "suite", Decimal(100), active, day(changed_day), day(changed_day)


def make_posting(amount, created, delivered=None, key="r1"):
    return (
        key,
        day(1).date(),
        Decimal(amount),
        created and day(created),
        day(delivered or created),
    )


def collect_amounts(df):
    return sorted(int(row.amount) for row in df.collect())
