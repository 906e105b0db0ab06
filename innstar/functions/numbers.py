"""Exact decimal sums and ratios. Arguments are column names or SQL expressions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def money_sum(amount: str) -> Column:
    """Sum monetary amounts as ``decimal(22,2)``, so re-aggregating does not widen the type."""
    return expr(f"CAST(sum({amount}) AS decimal(22,2))")


def rounded_ratio(
    numerator: str, denominator: str, precision: int, scale: int
) -> Column:
    """Return a ratio as ``decimal(precision, scale)``, rounded half away from zero; null for x / 0.

    Decimal division already rounds, and double rounding can give the wrong result near a tie.
    Integer division avoids this by truncating to one extra decimal place before the final rounding.
    """
    factor = 10 ** (scale + 1)
    truncated = (
        f"CAST({numerator} AS decimal(28,2)) * {factor} div nullif({denominator}, 0)"
    )
    return expr(
        f"CAST(({truncated}) * {1 / Decimal(factor):f} AS decimal({precision},{scale}))"
    )


def percentage(part: str, total: str, scale: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero; null for x / 0."""
    return rounded_ratio(f"({part}) * 100", total, scale + 3, scale)
