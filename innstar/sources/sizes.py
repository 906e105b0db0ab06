"""DataFrame size estimation and conditional materialization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, octet_length

from innstar.session import BROADCAST_INDEX_BYTES, SMALL_INPUT_BYTES
from innstar.sources.scratch import materialize

# Spark's default size estimate for inputs without statistics, such as database tables.
UNKNOWN_SIZE = 2**63 - 1
# Memory overhead per row and per value in a broadcast table.
ROW_OVERHEAD_BYTES = 48
VALUE_OVERHEAD_BYTES = 16


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files without triggering a Spark job."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        inputs.apply(i).computeStats().sizeInBytes() for i in range(inputs.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's total input is known to fit in a single task."""
    return input_bytes(rows) <= SMALL_INPUT_BYTES.of(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the in-memory size, which can far exceed file size, allows broadcasting."""
    data_bytes = octet_length(
        concat_ws("", *(rows[c].cast("string") for c in rows.columns))
    )
    overhead = ROW_OVERHEAD_BYTES + VALUE_OVERHEAD_BYTES * len(rows.columns)
    estimated_bytes = rows.agg(F.sum(data_bytes + overhead)).first()[0] or 0
    return estimated_bytes <= BROADCAST_INDEX_BYTES.of(rows.sparkSession)


def is_from_files(rows: DataFrame) -> bool:
    return input_bytes(rows) < UNKNOWN_SIZE


def ensure_repeatable(rows: DataFrame) -> DataFrame:
    """Ensure repeatable reads by materializing ``rows`` unless it is already file-backed."""
    return rows if is_from_files(rows) else materialize(rows)


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse unless its input is small."""
    return rows if is_small(rows) else materialize(rows)
