"""Tests that each query with a plain SQL equivalent matches DuckDB's result for that SQL."""

import pytest

import innstar
from innstar.catalog import discover_queries
from innstar.plain_sql import plain_sql
from tests.support import assert_result_schema, assert_matches_sql, physical_plan

QUERIES = {
    name: query for name, query in discover_queries().items() if plain_sql(query)
}

# Together, these queries cover every operator with a separate code path for very large tables.
SIZE_DEPENDENT_QUERIES = [
    "adjust_prices",
    "booking_status_transitions",
    "inclusive_end_revenue",
    "late_dimension_rekey",
    "scd2_incremental_merge",
    "scd2_row_actions",
    "stage_booking_fact",
    "stay_detail_table",
    "stream_to_warehouse",
    "text_feed_to_warehouse",
    "top_guests_by_country",
]
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, plain_sql(QUERIES[name]))
    assert_result_schema(result_df, QUERIES[name])
    assert not [node for node in UNSCALABLE_NODES if node in physical_plan(result_df)]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, plain_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_skew_handling(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, plain_sql(QUERIES[name])
    )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_missed_rows",
        "column_quality_profile",
        "departure_list",
        "fact_load_balance",
        "stage_backlog",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, feeds, name):
    assert_matches_sql(
        QUERIES[name](spark, feeds.path), feeds.path, plain_sql(QUERIES[name])
    )
