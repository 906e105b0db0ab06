"""Tests that executor-side code uses bounded memory and runs without the package installed."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from innstar.llm import workers
from innstar.llm.toxicity import Lexicon, Matcher, score_toxicity
from innstar.llm.workers import (
    SLICE_BYTES,
    SLICE_ROWS,
    BoundedCache,
    PerWorker,
    row_slices,
)


def test_cache_respects_capacity_and_retains_earliest_keys():
    cache = BoundedCache(str.upper, capacity=10)
    assert [cache[f"w{n}"] for n in range(100)] == [f"W{n}" for n in range(100)]
    assert (
        cache["x" * 1000]
        and len(cache) <= 10
        and "w0" in cache
        and "x" * 1000 not in cache
    )


def test_slices_cover_all_rows_within_size_limits():
    sizes = np.array([0] * 10_000 + [5 * SLICE_BYTES] + [SLICE_BYTES // 3] * 10)
    slices = list(row_slices(sizes))
    assert np.array_equal(np.concatenate([sizes[s] for s in slices]), sizes)
    assert all(
        len(sizes[s]) <= SLICE_ROWS and sizes[s][:-1].sum() < SLICE_BYTES
        for s in slices
    )
    assert list(row_slices(sizes[:0])) == []


def test_arrow_batch_size_is_bounded(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    PerWorker(spark, dict)
    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "lpad(string(id), 50000) AS text"
    )
    assert (
        texts_df.select(F.max(batch_bytes("text"))).first()[0]
        < 1.1 * workers.BATCH_BYTES
    )


def test_rejects_model_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(workers, "MAX_BROADCAST_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        PerWorker(spark, bytes, b"x" * 101)


def test_scoring_tolerates_invalid_utf8(spark):
    # The leading 0xFF byte is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'FF20736E6F726B') AS text")
    assert (
        score_toxicity(docs_df, Lexicon({"snork": 1})).select("predicted").first()[0]
        == 1
    )


def test_task_code_runs_without_package_installed():
    script = (
        "import pickle, sys; sys.modules['innstar'] = None;"
        "build, lexicon = pickle.load(sys.stdin.buffer);"
        "print(build(lexicon).measure([b'sn0rk'])[0]['weight'])"
    )
    payload = cloudpickle.dumps((Matcher, Lexicon({"snork": 2})))
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload).strip()
        == b"2.0"
    )
