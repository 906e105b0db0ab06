"""Row validation. No rows are dropped: invalid rows get a ``reason``, valid rows a null one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from innstar.functions.text import parse_strictly
from innstar.operators.key_filter import prefilter_by_keys
from innstar.operators.skew import Sample, lookup_join, shared_sample
from innstar.sources.scratch import materialize
from innstar.sources.sizes import is_small
from innstar.specs import Feed, Table

# True for a row whose reason includes a missing parent.
IS_ORPHAN = "contains(reason, ':orphan')"


def with_reason(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame] | None = None,
    checks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a ``reason`` column listing all failed checks, e.g. 'guest_id:orphan,rating:negative'.

    ``parents`` maps foreign key columns to the tables they reference. Any parent row matches,
    even an inactive or invalid one; a null key is an orphan. ``checks`` extend or override the
    table's checks. With ``parents``, ``df`` is evaluated more than once and must be deterministic.
    """
    fk_checks = {f"{key}:orphan": f"_known_{key}" for key in parents or {}}
    all_checks = {**fk_checks, **table.checks, **(checks or {})}
    errors = ", ".join(
        f"if(NOT ({check}), '{error}', NULL)" for error, check in all_checks.items()
    )
    flagged = _add_parent_exists_flags(df, parents) if parents else df
    return flagged.selectExpr(
        *df.columns, f"nullif(concat_ws(',', {errors}), '') AS reason"
    )


def _add_parent_exists_flags(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    flagged = df
    with shared_sample(df.select(*parents)) as sample:
        for key, parent in parents.items():
            keys = prefilter_by_keys(
                parent.select(key), df, [key], probe=sample
            ).distinct()
            if is_small(keys) or is_small(df):
                flagged, has_parent = (
                    _add_key_exists_flag(flagged, keys, sample),
                    "_listed IS NOT NULL",
                )
            else:
                # Shuffle only the keys to find the missing ones, which can usually be broadcast.
                missing_keys = materialize(
                    df.select(key).distinct().join(keys, key, "left_anti")
                )
                flagged = _add_key_exists_flag(flagged, missing_keys, sample)
                has_parent = f"_listed IS NULL AND `{key}` IS NOT NULL"
            flagged = flagged.withColumn(f"_known_{key}", expr(has_parent)).drop(
                "_listed"
            )
    return flagged


def _add_key_exists_flag(df: DataFrame, keys: DataFrame, sample: Sample) -> DataFrame:
    return lookup_join(
        df, keys.selectExpr("*", "true AS _listed"), keys.columns, "left", sample
    )


def cast_to_schema(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split into rows cast to the table's schema and uncastable rows, kept as is with a reason."""
    flagged = df.selectExpr("*", f"{overflow_reasons_sql(table)} AS reason")
    valid = flagged.filter("reason IS NULL").selectExpr(
        *(
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
    )
    return valid, flagged.filter("reason IS NOT NULL")


def overflow_reasons_sql(table: Table) -> str:
    """SQL for the columns whose values are too large for the table, such as 'amount:overflow'."""
    errors = ", ".join(
        f"if({name} IS NOT NULL AND try_cast({name} AS {dtype}) IS NULL, '{name}:overflow', NULL)"
        for name, dtype in table.columns.items()
    )
    return f"nullif(concat_ws(',', {errors}), '')"


def rejected_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the distinct invalid rows with their ``reasons`` and number of ``copies``."""
    invalid = df.filter(f"({table.is_valid}) IS NOT TRUE")
    counts = invalid.groupBy(*table.columns).agg(expr("count(*) AS copies"))
    return with_reason(counts, table).selectExpr(
        *table.columns, "reason AS reasons", "copies"
    )


def deduplicate_deliveries(df: DataFrame, table: Feed) -> DataFrame:
    """Deduplicate rows ignoring delivery time; keep the earliest and count ``copies``.

    Loads never do this automatically, because identical facts can be separate sales.
    """
    earliest = [F.min(name).alias(name) for name in table.delivery]
    return df.groupBy(*table.columns).agg(*earliest, expr("count(*) AS copies"))


def parse_text_rows(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``typed`` struct with the table's columns parsed from string columns of the same name.

    ``faults`` lists any columns that are null, malformed or violate a non-negative constraint.
    It is empty for valid rows.
    """
    values = [
        parse_strictly(name, dtype, name in table.non_negative).alias(name)
        for name, dtype in table.columns.items()
    ]
    errors = ", ".join(
        f"if(typed.{name} IS NULL, '{name}', NULL)" for name in table.columns
    )
    return df.withColumn("typed", struct(*values)).selectExpr(
        "*", f"concat_ws(',', {errors}) AS faults"
    )
