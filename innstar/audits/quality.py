"""Reports on data quality issues in the source feeds and their impact on loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from innstar import hotel
from innstar.operators.frames import union_all
from innstar.operators.validation import (
    IS_ORPHAN,
    deduplicate_deliveries,
    parse_text_rows,
    rejected_rows,
    with_reason,
)
from innstar.plans.star import FeedStarSchema
from innstar.sources.feeds import FeedFolder, Source
from innstar.sources.load_log import LoadLog
from innstar.sources.scratch import create_scratch_folder
from innstar.sources.tables import AppendTable, replace_table
from innstar.specs import Fact, Table


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows, nulls, negative values and distinct values per column of the eight feeds."""
    feeds = FeedFolder(spark, source_dir)
    return union_all(profile_columns(feeds.read(table), table) for table in hotel.FEEDS)


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fact foreign key values that have no matching dimension row."""
    return find_orphan_keys(FeedFolder(spark, source_dir), hotel.FACTS)


def fact_load_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each fact table's orphaned, invalid, unmatched and loaded source rows."""
    star = FeedStarSchema(FeedFolder(spark, source_dir))
    return union_all(reconcile_row_counts(star, fact) for fact in hotel.FACTS)


def rejected_rows_report(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Write the distinct invalid stays with their failed validation rules and occurrence counts."""
    root = root or create_scratch_folder(spark)
    report = rejected_rows(FeedFolder(spark, source_dir).read(hotel.STAYS), hotel.STAYS)
    return replace_table(report, root, "stay_fact_quarantine")


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop duplicate and redelivered booking rows, as an optional step before staging."""
    return deduplicate_deliveries(
        FeedFolder(spark, source_dir).read(hotel.BOOKINGS), hotel.BOOKINGS
    )


def validate_text_rows(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Parse text revenue postings into typed columns and list any invalid fields."""
    root = root or create_scratch_folder(spark)
    lines = FeedFolder(spark, source_dir).read(hotel.REVENUE_TEXT)
    target = store_typed_lines(
        LoadLog(spark, root, "reports"), lines, "line_id", hotel.REVENUE
    )
    return target.batches().selectExpr(
        "line_id",
        "reason IS NULL AS is_valid",
        "nvl(reason, '') AS faults",
        *hotel.REVENUE.columns,
    )


def store_typed_lines(
    log: LoadLog, lines: DataFrame, id_col: str, table: Table
) -> AppendTable:
    """Append new lines that parse against ``table``'s schema; quarantine the rest as raw text."""
    id_schema = dict(lines.select(id_col).dtypes)
    raw_schema = {f"{name}_text": "string" for name in table.columns}
    target = AppendTable(
        log, f"{table.name}_lines", id_schema | table.columns, id_schema | raw_schema
    )
    new_lines = lines.join(target.batches().select(id_col), id_col, "left_anti")
    parsed_df = parse_text_rows(new_lines, table).selectExpr(
        id_col,
        *(f"if(faults = '', typed.{name}, NULL) AS {name}" for name in table.columns),
        *(f"{name} AS {name}_text" for name in table.columns),
        "nullif(faults, '') AS reason",
    )
    target.store(log.last_run([target.name]) + 1, lambda: parsed_df)
    return target


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Profile the table in one pass, returning one row per column. Distinct counts are exact."""

    def build_profile_expr(name: str, dtype: str) -> str:
        is_numeric = dtype.endswith("int") or dtype.startswith(
            ("decimal", "double", "float")
        )
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            {f"count_if({name} < 0)" if is_numeric else "0L"} AS negative_count,
            count(DISTINCT {name}) AS distinct_count)"""

    profile_exprs = ", ".join(
        build_profile_expr(name, dtype) for name, dtype in table.columns.items()
    )
    return df.selectExpr(f"array({profile_exprs}) AS profiles").selectExpr(
        f"'{table.name}' AS table_name", "inline(profiles)"
    )


def find_orphan_keys(source: Source, facts: Sequence[Fact]) -> DataFrame:
    """Return the row count and first and last load times per fact, foreign key and orphan value."""

    def find_orphans(fact: Fact, parent: Table, key: str) -> DataFrame:
        load_time_col = fact.delivered_at or fact.changed_at
        key_stats = (
            source.read(fact)
            .filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(
                expr("count(*) AS fact_rows"),
                expr(f"min({load_time_col}) AS first_load_dttm"),
                expr(f"max({load_time_col}) AS last_load_dttm"),
            )
        )
        return key_stats.join(
            source.read(parent).select(key).distinct(), key, "left_anti"
        ).selectExpr(
            f"'{fact.name}' AS table_name",
            f"'{key}' AS column_name",
            f"string({key}) AS key_value",
            f"* EXCEPT ({key})",
        )

    return union_all(
        find_orphans(fact, dim, dim.key) for fact in facts for dim in fact.dimensions
    )


def reconcile_row_counts(star: FeedStarSchema, fact: Fact) -> DataFrame:
    """Return one row of counts, assigning each source row to the first matching load outcome."""
    parents = {
        dimension.key: star.feeds.read(dimension) for dimension in fact.dimensions
    }
    source_df = star.scan(fact)
    validated_df = with_reason(source_df, fact, parents).selectExpr(
        "*", "true AS matched"
    )
    for dimension in fact.dimensions:
        validated_df = (
            star.versions(dimension)
            .attach_to(
                validated_df, fact.changed_at, ["valid_from"], "left", probe=source_df
            )
            .withColumn("matched", expr("matched AND valid_from IS NOT NULL"))
            .drop("valid_from")
        )
    return validated_df.selectExpr(
        f"'{fact.name}' AS table_name",
        "count(*) AS source_rows",
        f"count_if({IS_ORPHAN}) AS orphan_rows",
        f"count_if(NOT {IS_ORPHAN}) AS invalid_rows",
        "count_if(reason IS NULL AND NOT matched) AS unmatched_rows",
        "count_if(reason IS NULL AND matched) AS loaded_rows",
    )
