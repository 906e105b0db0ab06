"""Deduplication, top-N ranking and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    rank,
    spark_partition_id,
    struct,
)

from innstar.operators.skew import lookup_join
from innstar.sources.scratch import materialize
from innstar.sources.sizes import is_small


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties by the other columns in order.

    Partial aggregation keeps one candidate per key and task, so hot keys do not skew the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*key_cols, *order_by)),
    ]
    max_df = df.groupBy(*key_cols).agg(
        expr(f"max(struct({', '.join(sort_cols)})) AS _best")
    )
    return max_df.selectExpr(
        *(name if name in key_cols else f"_best.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str, places: int = 1
) -> DataFrame:
    """Return each group's top ``places`` rows, including ties, with their rank as ``place``.

    Ties are unbounded, so large groups are never shuffled to a single partition. Each input
    partition selects its local candidates, and global ranks are derived from the top value counts.
    """
    measure_desc = desc(measure)
    group_window = Window.partitionBy(*group_cols).orderBy(measure_desc)
    if is_small(df):
        return df.withColumn("place", rank().over(group_window)).filter(
            f"place <= {places}"
        )
    local_window = Window.partitionBy(*group_cols, "_origin").orderBy(measure_desc)
    candidates = materialize(
        df.withColumn("_origin", spark_partition_id())
        .withColumn("_rank", rank().over(local_window))
        .filter(f"_rank <= {places}")
        .select(*df.columns)
    )
    rows_before = F.sum("_tied").over(group_window) - col("_tied")
    value_ranks = (
        candidates.groupBy(*group_cols, measure)
        .agg(expr("count(*) AS _tied"))
        .withColumn("_rank", F.row_number().over(group_window))
        .filter(f"_rank <= {places}")
        .select(
            struct(*group_cols, measure).alias("_value"),
            (rows_before + 1).alias("_place"),
        )
        .filter(f"_place <= {places}")
    )
    keyed = candidates.withColumn("_value", struct(*group_cols, measure))
    ranked = lookup_join(keyed, value_ranks, ["_value"], spread_by=df.columns)
    return ranked.selectExpr(*df.columns, "int(_place) AS place")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Number rows from 1 by a unique ``order_by`` key. Return the DataFrame and its row count.

    Each range partition is numbered locally, then offset by the sizes of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() AS {name}",
        )
    )
    stats = sorted(
        materialized.groupBy("_range").agg(F.min(name), count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    total = 0
    for partition_id, first_id, row_count in stats:
        offsets[partition_id] = total + 1 - first_id
        total += row_count
    row_number = expr(
        f"{name} + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return materialized.withColumn(name, row_number).drop("_range"), total
