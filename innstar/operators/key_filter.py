"""Prefiltering of a large table by a batch's join keys to reduce shuffle volume.

Keys are stored in a blocked Bloom filter (Putze, Sanders and Singler, 2007), where each sets three
bits of one 64-bit word. Its size is capped, so it can be broadcast even when the keys cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from innstar.operators.skew import Probe, Sample
from innstar.session import KEY_FILTER_WORDS
from innstar.sources.scratch import materialize
from innstar.sources.sizes import is_small

# The false positive rate is under 1% at 4 keys per word. At 32 it is 50%, too high to be useful.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 32
# Minimum ratio of table rows to batch rows for prefiltering to be worthwhile.
MIN_REDUCTION_FACTOR = 8


def prefilter_by_keys(
    table: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    table_rows: int | None = None,
    probe: Probe | None = None,
) -> DataFrame:
    """Return a superset of the table rows whose key occurs in the batch.

    Returns ``table`` itself if filtering is not worth the cost. That check avoids scanning the
    table if ``table_rows`` is given, and avoids scanning the batch if ``probe`` is a sample of it.
    """
    if is_small(table) or table_rows == 0:
        return table
    num_keys = Sample.of(batch if probe is None else probe).estimated_rows()
    num_words = _bloom_filter_words(table.sparkSession, num_keys)
    if not num_words or num_keys * MIN_REDUCTION_FACTOR > (table_rows or table.count()):
        return table
    return materialize(apply_bloom_filter(table, batch, key_cols, num_words))


def prefilter_single_pass(
    table: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter like ``prefilter_by_keys``, for results that are read only once.

    Skipping materialization makes filtering worthwhile at smaller reduction factors.
    """
    if is_small(table):
        return table
    num_words = _bloom_filter_words(
        table.sparkSession, Sample.of(batch).estimated_rows()
    )
    return apply_bloom_filter(table, batch, key_cols, num_words) if num_words else table


def apply_bloom_filter(
    table: DataFrame, batch: DataFrame, key_cols: Sequence[str], num_words: int
) -> DataFrame:
    """Filter the table with a Bloom filter of the batch's keys, without shuffling the table."""
    key_hash = f"xxhash64({', '.join(key_cols)})"
    word_index = f"pmod({key_hash}, {num_words}) AS _word"
    mask = " | ".join(
        f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    batch_keys = batch.select(*key_cols).to(table.select(*key_cols).schema.toNullable())
    bloom = batch_keys.groupBy(expr(word_index)).agg(expr(f"bit_or({mask}) AS _set"))
    joined = table.selectExpr("*", word_index, f"{mask} AS _bits").join(
        broadcast(bloom), "_word"
    )
    return joined.filter("_set & _bits = _bits").select(*table.columns)


def _bloom_filter_words(spark: SparkSession, num_keys: int) -> int | None:
    """Return the filter size in words, or None if the keys would saturate the largest filter."""
    max_words = KEY_FILTER_WORDS.of(spark)
    if num_keys > max_words * MAX_KEYS_PER_WORD:
        return None
    return min(num_keys // KEYS_PER_WORD + 1024, max_words)
