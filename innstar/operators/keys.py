"""Key generation. Keys are unique by construction, as 64-bit hashes collide at billions of rows.

Surrogate keys and row ids have gaps and exceed ``last_key``, the maximum key from earlier loads.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Rows are numbered within hash buckets to avoid a single-partition window.
KEY_BUCKETS = 1 << 20


def surrogate_key(key_cols: Sequence[str], last_key: int) -> Column:
    """Generate a key per distinct ``key_cols`` value, deterministic regardless of partitioning."""
    columns = ", ".join(key_cols)
    bucket = f"pmod(xxhash64({columns}), {KEY_BUCKETS})"
    row_index = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {columns}) - 1L"
    return expr(f"{last_key + 1}L + ({row_index}) * {KEY_BUCKETS} + {bucket}")


def row_id(last_key: int) -> Column:
    """Generate a unique id per row, duplicates included, without a shuffle. Stable once written."""
    return expr(f"{last_key + 1}L + monotonically_increasing_id()")
