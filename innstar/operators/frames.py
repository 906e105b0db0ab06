"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, column: str, names: Iterable[str]) -> DataFrame:
    """Return one row per name, to union with data before grouping so empty groups are preserved.

    Names are inserted as SQL string literals without escaping.
    """
    literals = ", ".join(f"'{name}'" for name in names)
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode(array({literals})) AS {column}"
    )
