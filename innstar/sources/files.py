"""File system utilities that use the Spark session's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses Zstandard unless the session configures a codec.

    String keys dominate table size and compress poorly with Snappy, Spark's default.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


class Folder:
    """A folder on any file system that Spark can write to. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subfolder's sorted non-hidden entries, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._locate(subfolder))
            if self.has(subfolder)
            else []
        )
        if not len(entries):
            return []
        # Fetch all paths as one '{path,path}' string to avoid a slow JVM call per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        parent, _, filename = name.rpartition("/")
        temp_path = self._locate(f"{parent}/_{filename}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._locate(name)):
            raise OSError(f"could not create {self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/innstar-{uuid.uuid4().hex}")
        if self.has("") or not self._system.mkdirs(self._locate("")):
            raise OSError(f"could not make a new folder {self.path}")
        self._system.deleteOnExit(self._locate(""))

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        if self._system.delete(self._locate(""), True):
            self._system.cancelDeleteOnExit(self._locate(""))
