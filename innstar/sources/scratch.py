"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor, and is removed by the end of the application.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from innstar.sources.files import TemporaryFolder, compressed_writer

_job_scratch_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_by_job", default=None
)
_local_folder: str | None = None


def allow_local_scratch(folder: Path | str) -> None:
    """Set the fallback scratch folder for local-mode sessions with no checkpoint directory."""
    global _local_folder
    _local_folder = Path(folder).absolute().as_uri()


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch root, which must be accessible to all executors."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if _local_folder and (sc.master == "local" or sc.master.startswith("local[")):
        return _local_folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the scratch root and return its path."""
    return _create_temp_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back so that it is computed only once.

    Unlike caching, this survives executor loss, and it gives the optimizer the actual size.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark)
    if (temp_folders := _job_scratch_folders.get()) is not None:
        temp_folders.append(folder)
    compressed_writer(rows).parquet(f"{folder.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables materialized in the block on exit so that streams do not accumulate them."""
    temp_folders: list[TemporaryFolder] = []
    token = _job_scratch_folders.set(temp_folders)
    try:
        yield
    finally:
        _job_scratch_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def lasting_tables() -> Iterator[None]:
    """Retain tables materialized in the block until application exit, bypassing job cleanup."""
    token = _job_scratch_folders.set(None)
    try:
        yield
    finally:
        _job_scratch_folders.reset(token)


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder(spark))
