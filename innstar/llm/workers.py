"""Utilities for processing text in Spark's Python workers with bounded memory."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from typing import AnyStr, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

Tool = TypeVar("Tool")

# Maximum size of a model or vocabulary broadcast to the executors.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# By default Spark sends up to 64 MiB of text per batch, and both the JVM and Python hold copies.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
# Target byte size and maximum row count of each slice of texts converted to Python objects.
SLICE_BYTES = 1024 * 1024
SLICE_ROWS = 4096
# Approximate block size, in bytes or characters, for splitting long text into words.
BLOCK_LENGTH = 65_536
_REST_OF_WORD = re.compile(rb"\S*")
# Longer words rarely repeat and could make the cache use a lot of memory even with few entries.
MAX_CACHE_KEY_LENGTH = 64


class PerWorker(Generic[Tool]):
    """Lazily creates an object with ``build(*arguments)`` and caches it in each Python worker.

    The constructor also caps the session's Arrow batch size, unless it is already configured.
    """

    def __init__(self, spark: SparkSession, build: Callable[..., Tool], *arguments):
        payload = cloudpickle.dumps((build, arguments))
        if len(payload) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"a model of {len(payload)} bytes is too large to broadcast"
            )
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
        self._sent = spark.sparkContext.broadcast({"recipe": payload})

    def get(self) -> Tool:
        cache = self._sent.value
        if "tool" not in cache:
            build, arguments = pickle.loads(cache["recipe"])
            cache["tool"] = build(*arguments)
        return cache["tool"]

    def over_texts(
        self,
        method: Callable[[Tool, list[bytes]], pa.Array],
        text: Column | str,
        return_type: str,
    ) -> Column:
        """Apply ``method`` to batches of UTF-8 texts as an Arrow UDF returning ``return_type``."""

        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in text_slices(batch):
                    yield method(self.get(), texts)

        return arrow_udf(process_batches, return_type)(utf8(text))


class BoundedCache(dict):
    """Caches up to ``capacity`` results of ``compute``.

    When full, it evicts the newest half, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Sized):
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 2):
                    self.popitem()
            self[key] = value
        return value

    def joined(self, word_lists: Iterable[list]) -> bytes:
        """Look up each word in order and concatenate the results, which must be bytes."""
        return b"".join(
            [b"".join(map(self.__getitem__, words)) for words in word_lists]
        )


class CharacterMap:
    """Maps characters to code points using ``rule``, called once per distinct character."""

    _UNSEEN = 0xFFFFFFFF

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._table = np.full(0x110000, self._UNSEEN, np.uint32)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        mapped = self._table.take(code_points)
        if mapped.max(initial=0) < self._UNSEEN:
            return mapped
        for code_point in np.unique(code_points[mapped == self._UNSEEN]):
            self._table[code_point] = self._rule(chr(code_point))
        return self._table.take(code_points)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8 with replacement characters, since Spark strings may contain malformed bytes."""
    return text.decode(errors="replace")


def word_blocks(
    text: AnyStr, word_pattern: re.Pattern = _REST_OF_WORD
) -> Iterator[AnyStr]:
    """Split text into blocks of about ``BLOCK_LENGTH``, breaking after a ``word_pattern`` match."""
    start = 0
    while len(text) - start > BLOCK_LENGTH:
        end = word_pattern.match(text, start + BLOCK_LENGTH).end()
        yield text[start:end]
        start = end
    yield text[start:]


def row_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Group rows of the given sizes into slices of about ``SLICE_BYTES``, never splitting a row."""
    weights = np.maximum(sizes, SLICE_BYTES // SLICE_ROWS)
    starts = run_starts(
        (np.cumsum(weights, dtype=np.int64) - weights) // SLICE_BYTES
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    for row_slice in row_slices(text_sizes(texts)):
        yield texts[row_slice].to_pylist()


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. Requires at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
