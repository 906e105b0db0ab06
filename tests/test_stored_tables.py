"""Tests for the load log and the tables that use it as a commit log."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from innstar.operators.run_log import runs
from innstar.plans.drills import Interrupted, CrashingLog
from innstar.session import MAX_CHANGE_BATCHES, run_concurrently
from innstar.sources.load_log import LoadLog
from innstar.sources.scratch import materialize, create_scratch_folder, shared_folder
from innstar.sources.tables import AppendTable, UpsertTable, TableSet
from tests.support import to_multiset, day, make_df, settings

COLUMNS = {"key": "bigint", "value": "bigint"}


def fail(*_):
    raise OSError("disk full")


def test_load_log_records_start_and_outcome(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path / "a folder, oddly named"), "stage")
    assert log.events().isEmpty()
    log.run("things", 1, lambda load: 7)
    with pytest.raises(OSError):
        log.run("things", 2, fail)
    events_df = log.events().select(
        "run_number", "status", "records_processed", "error_message"
    )
    assert to_multiset(events_df) == to_multiset(
        [
            (1, "started", None, None),
            (1, "success", 7, None),
            (2, "started", None, None),
            (2, "failed", 0, "OSError: disk full"),
        ]
    )
    assert to_multiset(
        runs(log.events()).select("status", "load_micros")
    ) == to_multiset(
        [("success", log.last_success("things").load_micros), ("failed", None)]
    )


def test_watermark_advances_only_on_success(spark, root):
    def make_load_fn(watermark_day):
        def load_fn(load):
            load.watermark = day(watermark_day)
            return 0 if watermark_day != 3 else fail()

        return load_fn

    log = LoadLog(spark, root, "stage")
    assert log.last_success("things").watermark is None
    log.run("things", 1, make_load_fn(1))
    log.run("things", 2, make_load_fn(2))
    with pytest.raises(OSError):
        log.run("things", 3, make_load_fn(3))
    with pytest.raises(Interrupted):
        CrashingLog(spark, root, "stage", "things").run("things", 4, make_load_fn(4))
    assert log.last_success("things").watermark == day(2)
    assert log.run("things", 1, fail).watermark == day(1)


def test_out_of_order_run_is_rejected(spark, root):
    log = LoadLog(spark, root, "dwh")
    log.run("things", 3, lambda load: 0)
    with pytest.raises(ValueError, match="beyond run 2"):
        log.run("things", 2, lambda load: 0)


def test_concurrent_writer_that_commits_second_fails(spark, root):
    log = LoadLog(spark, root, "dwh")
    with pytest.raises(RuntimeError, match="another job"):
        log.run(
            "things",
            1,
            lambda load: log.run("things", 1, lambda load: 5).records_processed,
        )
    assert list(log.successes("things")) == [1]


def test_uncommitted_batch_is_invisible_and_retry_is_idempotent(spark, root):
    df = make_df(spark, COLUMNS, [(1, 1), (1, 1)])
    table = AppendTable(LoadLog(spark, root, "dwh"), "things", COLUMNS)
    crashing_table = AppendTable(
        CrashingLog(spark, root, "dwh", "things"), "things", COLUMNS
    )
    with pytest.raises(Interrupted):
        crashing_table.store(1, lambda: df)
    assert list(Path(table.path).rglob("*.parquet")) and table.read().isEmpty()
    table.store(1, lambda: df)
    table.store(1, lambda: df)
    assert to_multiset(table.read()) == to_multiset([(1, 1, 1), (1, 1, 1)])


def test_upsert_table_supports_time_travel_across_snapshots(spark, root):
    table = UpsertTable(LoadLog(spark, root, "dwh"), "things", COLUMNS, ["key"])
    batches = [[0, 1, 2, 3], [1, 4], [], [1, 2], [2, 5], [0], [5]]
    expected_states = [{}]
    with settings(spark, {MAX_CHANGE_BATCHES.name: "3"}):
        for run, keys in enumerate(batches, start=1):
            table.store(
                run, lambda: make_df(spark, COLUMNS, [(key, -run) for key in keys])
            )
            expected_states.append(
                expected_states[-1] | {key: (key, -run, run) for key in keys}
            )
    for run, state in enumerate(expected_states):
        assert to_multiset(table.read(until_run=run)) == to_multiset(state.values())
    last_load = table.log.last_success("things")
    assert (last_load.snapshot_run, last_load.change_runs) == (5, [5, 6, 7])


def test_large_table_read_is_filtered_to_batch_keys(spark, root, as_if_large):
    table = UpsertTable(LoadLog(spark, root, "dwh"), "things", COLUMNS, ["key"])
    batch_df = make_df(spark, COLUMNS, [(5, 0), (6, 0), (-1, 0)])
    assert table.read_for(batch_df, "key") is None
    table.store(1, lambda: spark.range(20_000).selectExpr("id AS key", "1 AS value"))
    table.store(2, lambda: make_df(spark, COLUMNS, [(5, 2), (7, 2)]))
    assert to_multiset(table.read_for(batch_df, "key")) == to_multiset(
        [(5, 2, 2), (6, 1, 1)]
    )


def test_table_set_is_published_atomically(spark, root):
    tables = TableSet(spark, root, "pair")
    with pytest.raises(LookupError):
        tables.read("a")
    tables.publish({"a": spark.range(1), "b": spark.range(0)})
    with pytest.raises(OSError):
        tables.publish({"a": spark.range(5), "b": fail})
    assert to_multiset(tables.row_counts()) == to_multiset([("a", 1), ("b", 0)])
    tables.publish({"a": spark.range(2), "b": spark.range(3)})
    assert (tables.read("a").count(), tables.read_appended("a").count()) == (2, 3)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    assert first_dir != second_dir and first_dir.startswith(shared_folder(spark))


def test_load_cleans_up_only_its_own_intermediate_tables(spark, root):
    def load_fn(load):
        scratch_files.extend(
            run_concurrently(
                spark, lambda n: materialize(spark.range(n)).inputFiles(), [1, 2]
            )
        )
        return 0

    scratch_files = []
    existing_df = materialize(spark.range(3))
    LoadLog(spark, root, "dwh").run("things", 1, load_fn)
    assert not any(Path(urlparse(files[0]).path).exists() for files in scratch_files)
    assert existing_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    def run_count_job(n):
        completed_counts.append(spark.range(n).count() or fail())

    completed_counts = []
    with pytest.raises(OSError):
        run_concurrently(spark, run_count_job, range(4))
    assert sorted(completed_counts) == [1, 2, 3]
