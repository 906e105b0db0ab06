"""Tests for publishing marts from a stored warehouse and running the pipeline from the CLI."""

from dataclasses import replace
from datetime import date

import pytest

from innstar import cli, hotel
from innstar.marts import queries
from innstar.marts.monthly_revenue import MonthlyRevenue
from innstar.plans.queries import build_warehouse
from innstar.plans.warehouse import Warehouse
from innstar.specs import Table
from tests import mini_hotel
from tests.support import to_multiset


@pytest.fixture(scope="module")
def mini(spark, tmp_path_factory) -> tuple[str, str]:
    """Load the mini hotel (2024 step by step, 2025 end to end); return its feed and store paths."""
    source_dir, root = (
        str(tmp_path_factory.mktemp(name)) for name in ("feeds", "store")
    )
    mini_hotel.write_feeds_for_year(source_dir, 2024)
    for command in (["stage", source_dir, root], ["warehouse", root], ["marts", root]):
        cli.main(command)
    mini_hotel.write_feeds_for_year(source_dir, 2025)
    cli.main(
        ["run", source_dir, root, "--run-time", "2026-01-02", "--as-of", "2026-02-28"]
    )
    return source_dir, root


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_dir) -> Warehouse:
    return build_warehouse(spark, awkward_dir, hotel.FEEDS)


def test_extending_calendar_appends_only_missing_dates(spark, root):
    warehouse = Warehouse(spark, root, hotel.FEEDS)
    warehouse.create_calendar(hotel.CALENDAR)
    initial_files = set(warehouse.calendar().inputFiles())
    for _ in range(2):
        cli.main(["calendar", root, "2029-01-01", "2029-12-31"])
    warehouse.create_calendar(hotel.CALENDAR)
    extended_calendar = replace(hotel.CALENDAR, last=date(2029, 12, 31))
    assert warehouse.calendar_days() == extended_calendar
    assert to_multiset(warehouse.calendar()) == to_multiset(
        extended_calendar.table(spark)
    )
    assert len(set(warehouse.calendar().inputFiles()) - initial_files) == 1


def test_monthly_mart_refresh_applies_each_pending_run_once(spark, mini, root):
    mart = MonthlyRevenue(spark, root)
    warehouse = Warehouse(spark, mini[1], hotel.FEEDS)
    mart.refresh(warehouse)
    mart.refresh(warehouse)
    assert to_multiset(
        mart.read().selectExpr("string(month_start)", "postings", "revenue")
    ) == to_multiset(
        [("2024-06-01", 2, 500), ("2024-12-01", 1, 500), ("2025-06-01", 1, 270)]
    )


def test_status_and_check_commands(spark, mini, capsys):
    cli.main(["status", mini[1]])
    assert "maintenance_expense_fact" in capsys.readouterr().out
    cli.main(["check", mini[1]])
    assert (
        "booking_fact guest_sk:known: 0 violations in 5 rows" in capsys.readouterr().out
    )
