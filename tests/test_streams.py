"""Streaming results are independent of input batching, ordering, duplicates and restarts."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from flowsieve.plans.monitoring import stream_unique_alerts
from flowsieve.sources import filesystem
from flowsieve.sources.model_store import load_classifier
from flowsieve.sources.storage import create_small_table
from flowsieve.sources.tables import stream_table
from flowsieve.streaming import sinks
from flowsieve.streaming.monitor import DONE_MARKER, FlowMonitor
from flowsieve.streaming.runner import UNTIL_CAUGHT_UP
from tests import brute_force, made_up
from tests.brute_force import group_by
from tests.comparing import assert_same_rows, collect_rows, read_table_rows


def _crash_after_first_write(monkeypatch, action):
    original_append = sinks.BatchFolder.append

    def append_and_crash(self, rows, batch_id):
        original_append(self, rows, batch_id)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(sinks.BatchFolder, "append", append_and_crash)
        action()


def test_file_status_counts_include_duplicates(run, data_dir):
    model = brute_force.saved_models(data_dir)[-1]
    expected = []
    for file_name, rows in group_by(
        read_table_rows(data_dir, "flow_feed"), "file_name"
    ).items():
        scored = list(filter(brute_force.is_complete, rows))
        n_alerts = sum(map(model.flags, scored))
        expected.append((file_name, len(rows), len(scored), n_alerts, n_alerts > 0, 0))
    assert_same_rows(run("monitor_file_status", data_dir), expected)


def test_monitor_writes_batch_status_exactly_once_after_alerts(
    spark, tmp_path, monkeypatch
):
    input_dir = made_up.write_tables(tmp_path, 1, flow_feed=[made_up.flow(0)])
    monitor = FlowMonitor(
        spark, load_classifier(spark, input_dir), str(tmp_path / "out")
    )

    def process_available():
        feed_df = stream_table(spark, input_dir, "flow_feed", max_batch_bytes=1)
        monitor.start(feed_df, UNTIL_CAUGHT_UP).awaitTermination()

    process_available()
    assert [path.name for path in tmp_path.glob("out/alerts/[!.]*")] == [DONE_MARKER]

    made_up.add_part_file(input_dir, "flow_feed", [made_up.flow(1, True)] * 2)
    _crash_after_first_write(monkeypatch, process_available)
    assert monitor.alerts.read().count() == 2
    assert_same_rows(collect_rows(monitor.batch_status()), [(0, 0, False)])

    made_up.add_part_file(
        input_dir, "flow_feed", [made_up.flow(2, True, file_name="b.csv")]
    )
    for _ in range(2):
        process_available()
        expected_batches = [(0, 0, False), (1, 2, True), (2, 1, True)]
        assert_same_rows(collect_rows(monitor.batch_status()), expected_batches)
        assert monitor.alerts.read().count() == 3
    expected_files = [("a.csv", 3, 3, 2, True, 1), ("b.csv", 1, 1, 1, True, 2)]
    assert_same_rows(collect_rows(monitor.file_status()), expected_files)


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (sinks.KeyedTable, {0: 4, 1: 5, 2: 3, None: 1}),
        (sinks.CountTable, {0: 5, 1: 7, 2: 3, None: 5}),
    ],
)
def test_snapshots_limit_batches_merged_on_read(
    spark, tmp_path, monkeypatch, kind, expected
):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 3)
    schema = "key int, n bigint"
    table = kind(spark, str(tmp_path), schema, ["key"])
    for batch_id in (0, 1, 2, 3, 3, 4, 4):
        changes = [(batch_id % 3, batch_id + 1), (None, 1)]
        table.update(create_small_table(spark, changes, schema), batch_id)
    assert dict(table.read().collect()) == expected
    assert {row.batch_id for row in table.versions().collect()} == {3, 4}


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    monkeypatch.setattr(sinks, "MAX_BATCH_PATHS", 2)
    table = sinks.KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    for batch_id, n_changed in enumerate([50_000, 1, 1, 1]):
        table.update(
            spark.range(n_changed).selectExpr("id", f"{batch_id}L AS n"), batch_id
        )
    assert dict(table.versions().groupBy("batch_id").count().collect())[2] == 1
    assert dict(table.read().groupBy("n").count().collect()) == {0: 49_999, 3: 1}


def test_retry_completes_partially_written_batch(spark, tmp_path, monkeypatch):
    def copy_one_file_and_crash(_, source, target):
        Path(target).mkdir()
        shutil.copy(next(Path(source).glob("part-*")), target)
        raise OSError("made-up crash in the middle of an object store's rename")

    sink = sinks.CsvBatchFolder(spark, str(tmp_path), "id bigint")
    batch_df = spark.range(90, numPartitions=3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(filesystem, "rename", copy_one_file_and_crash)
        sink.append(batch_df, 0)
    assert sink.read().count() == 0
    for _ in range(2):
        sink.append(batch_df, 0)
        assert_same_rows(collect_rows(sink.read()), collect_rows(batch_df))


def test_default_session_uses_rocksdb_state_keyed_by_record_id(
    spark, odd_dir, tmp_path
):
    stream_unique_alerts(spark.newSession(), odd_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "progress/offsets/0").read_text()
    state_df = spark.read.format("statestore").load(str(tmp_path / "progress"))
    assert state_df.select("key.*").columns == ["record_id"]
