"""The hotel data model: eight source feeds, auxiliary inputs, and default job dates."""

from dataclasses import replace
from datetime import date, datetime

from innstar.functions.calendar import Calendar
from innstar.specs import Fact, HistoryDimension, Scd1Dimension, Table, TextFeed

MONEY = "decimal(12,2)"
TIME = "timestamp_ntz"

CALENDAR = Calendar(date(2020, 1, 1), date(2027, 12, 31))

# Job results never depend on the system clock. These defaults apply unless the caller overrides
# them: the run start time, the as-of date for age calculations, and the cutoffs used to split a
# backlog of source data into runs.
RUN_TIME = datetime(2026, 1, 2)
AGES_AS_OF = date(2026, 2, 28)
NEW_YEAR = datetime(2025, 1, 1)
MID_YEAR = datetime(2025, 7, 1)

GUESTS = HistoryDimension(
    name="guests_dim",
    columns={
        "guest_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "date_of_birth": "date",
        "nationality": "string",
        "country_of_residence": "string",
        "is_active_in_source": "boolean",
        "last_update": TIME,
    },
    changed_at="last_update",
    key="guest_id",
    attributes=(
        "first_name",
        "last_name",
        "gender",
        "date_of_birth",
        "nationality",
        "country_of_residence",
    ),
    surrogate_key="guest_sk",
    active_flag="is_active_in_source",
)

ROOMS = HistoryDimension(
    name="room_category_dim",
    columns={
        "room_category_id": "string",
        "category_name": "string",
        "current_price": MONEY,
        "is_active_in_source": "boolean",
        "last_update": TIME,
    },
    non_negative=("current_price",),
    changed_at="last_update",
    key="room_category_id",
    attributes=("category_name", "current_price"),
    surrogate_key="room_category_sk",
    active_flag="is_active_in_source",
)

MAINTENANCE_TYPES = HistoryDimension(
    name="room_maintenance_type_dim",
    columns={
        "maintenance_type_id": "string",
        "type": "string",
        "current_price": MONEY,
        "additional_info": "string",
        "last_update": TIME,
        "is_active_in_source": "boolean",
    },
    non_negative=("current_price",),
    changed_at="last_update",
    key="maintenance_type_id",
    attributes=("type", "current_price", "additional_info"),
    surrogate_key="maintenance_type_sk",
    active_flag="is_active_in_source",
)

BOOKING_STATES = Scd1Dimension(
    name="booking_dim",
    columns={
        "booking_id": "string",
        "status": "string",
        "expected_length_of_stay": "int",
        "last_update": TIME,
    },
    non_negative=("expected_length_of_stay",),
    changed_at="last_update",
    key="booking_id",
    attributes=("status", "expected_length_of_stay"),
)

BOOKINGS = Fact(
    name="booking_fact",
    columns={
        "guest_id": "string",
        "room_category_id": "string",
        "checkin_date": "date",
        "checkout_date": "date",
        "visit_purpose": "string",
        "booking_id": "string",
        "created_at": TIME,
    },
    changed_at="created_at",
    dimensions=(GUESTS, ROOMS),
    dates=("checkin_date", "checkout_date"),
)

STAYS = Fact(
    name="stay_fact",
    columns={
        "booking_id": "string",
        "days_late": "int",
        "days_extend": "int",
        "rating": "int",
        "total_paid": MONEY,
        "total_nights": "int",
        "created_at": TIME,
    },
    non_negative=("days_late", "days_extend", "rating", "total_paid", "total_nights"),
    changed_at="created_at",
    row_id="stay_id",
)

REVENUE = Fact(
    name="revenue_fact",
    columns={
        "room_category_id": "string",
        "date": "date",
        "amount": MONEY,
        "created_at": TIME,
    },
    non_negative=("amount",),
    changed_at="created_at",
    dimensions=(ROOMS,),
    dates=("date",),
)

EXPENSES = Fact(
    name="maintenance_expense_fact",
    columns={
        "room_category_id": "string",
        "date": "date",
        "amount": MONEY,
        "maintenance_type_id": "string",
        "created_at": TIME,
        "is_unscheduled": "boolean",
    },
    non_negative=("amount",),
    changed_at="created_at",
    dimensions=(ROOMS, MAINTENANCE_TYPES),
    dates=("date",),
)

DIMENSIONS = (GUESTS, ROOMS, MAINTENANCE_TYPES, BOOKING_STATES)
FACTS = (BOOKINGS, STAYS, REVENUE, EXPENSES)
FEEDS = (*DIMENSIONS, *FACTS)

# Revenue records delivered as raw strings.
REVENUE_TEXT = TextFeed(
    name="revenue_text",
    columns={"line_id": "bigint", **dict.fromkeys(REVENUE.columns, "string")},
    line_id="line_id",
)
REVENUE_WITH_TEXT = replace(REVENUE, text_feed=REVENUE_TEXT)
FEEDS_WITH_TEXT = tuple(
    REVENUE_WITH_TEXT if table is REVENUE else table for table in FEEDS
)

# Arrivals reported by the front desk. The highest arrival_id per booking takes precedence.
ARRIVALS = Table(
    name="arrivals",
    columns={
        "arrival_id": "bigint",
        "booking_id": "string",
        "days_late": "int",
        "days_extend": "int",
        "rating": "int",
    },
    non_negative=("arrival_id", "days_late", "days_extend", "rating"),
)

# Pending dimension updates. table_name and business_key identify the target record.
CHANGE_REQUESTS = Table(
    name="change_requests",
    columns={
        "request_id": "bigint",
        "table_name": "string",
        "business_key": "string",
        "last_name": "string",
        "country_of_residence": "string",
        "price_delta": MONEY,
        "requested_at": TIME,
    },
)

# An exported load log: one row when a load starts and one when it ends.
LOAD_LOGS = Table(
    name="load_logs",
    columns={
        "table_name": "string",
        "layer": "string",
        "start_time": TIME,
        "end_time": TIME,
        "status": "string",
        "records_processed": "bigint",
        "error_message": "string",
    },
)
