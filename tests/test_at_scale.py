"""Tests for cluster-scale behaviour: large-input code paths, task retries and plan efficiency."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from flowsieve.catalog import table_jobs
from flowsieve.models import isolation_forest
from flowsieve.operators import pieces, uploads
from flowsieve.operators.lookup import Lookup
from flowsieve.plans import inputs
from flowsieve.sources import filesystem, model_store, request_table
from flowsieve.sources.evidence import write_evidence
from flowsieve.sources.storage import shared_folder, materialize, temporary_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.running import JobRunner

# Jobs that choose a join strategy or split their groups based on input size.
SIZE_AWARE_JOBS = (
    "anomaly_status_breakdown",
    "backfill_alerts",
    "boosting_loss_curve",
    "botnet_groups",
    "calibrate_alert_probability",
    "compare_model_alerts",
    "confusion_counts",
    "ddos_episodes",
    "ddos_iat_histogram",
    "export_forensics_packages",
    "heavy_hitter_addresses",
    "index_feature_vectors",
    "infer_upload_schemas",
    "merge_request_table",
    "model_quality",
    "monitor_dropped_files",
    "network_threat_report",
    "rank_attacking_ips",
    "read_training_uploads",
    "route_uploads",
    "scan_uploads",
    "scan_web_log",
    "scan_web_log_by_site",
    "upload_flow_features",
    "upload_web_features",
    "web_request_features",
)


@pytest.fixture(scope="module")
def run_as_small(run, odd_dir):
    run.prepare(SIZE_AWARE_JOBS, odd_dir)
    return run


@pytest.fixture(scope="module")
def run_as_large(spark):
    return JobRunner(spark, table_jobs())


def _get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def _fail_each_task_once(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("job", SIZE_AWARE_JOBS)
def test_large_and_small_input_code_paths_return_same_rows(
    run_as_small, run_as_large, selected_jobs, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(isolation_forest, "ROWS_PER_SLICE", 25)
    monkeypatch.setattr(model_store, "MAX_TREES", 2)
    monkeypatch.setattr(request_table, "COMPARED_WHOLE_BYTES", 0)
    monkeypatch.setattr(uploads, "MAX_SMALL_BYTES", 28)
    monkeypatch.setattr(pieces, "ITEMS_PER_PIECE", 3)
    run_as_large.prepare(selected_jobs, odd_dir)
    assert_same_rows(run_as_large(job, odd_dir), run_as_small(job, odd_dir))


@pytest.mark.parametrize(
    ("job", "max_small_bytes", "n_passes"),
    [("scan_uploads", 10**9, 1), ("scan_uploads", 28, 1), ("scan_network_flows", 0, 2)],
)
def test_scan_jobs_avoid_redundant_table_reads(
    spark, odd_dir, monkeypatch, job, max_small_bytes, n_passes
):
    n_rows_read = spark.sparkContext.accumulator(0)
    tables = []
    read_table = inputs.read_table

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    def read_table_spy(*args):
        tables.append(read_table(*args))
        return tables[-1].mapInArrow(count_rows, tables[-1].schema)

    monkeypatch.setattr(uploads, "MAX_SMALL_BYTES", max_small_bytes)
    monkeypatch.setattr(inputs, "read_table", read_table_spy)
    assert collect_rows(table_jobs()[job](spark, odd_dir))
    assert n_rows_read.value == n_passes * tables[0].count()


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_join_spreads_duplicate_rows_across_tasks(spark):
    skewed_df = spark.range(9000, numPartitions=32).select(F.lit("hot").alias("key"))
    joined_df = Lookup.build(skewed_df.groupBy("key").count(), ["key"], "count").attach(
        skewed_df, ["key"]
    )
    rows_per_task = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 9000 and max(rows_per_task) < 3000


def test_task_retries_do_not_duplicate_output_or_counts(spark, tmp_path):
    df = _fail_each_task_once(
        spark.range(30_000, numPartitions=2).withColumn("n", F.lit(1))
    )
    lookup = Lookup.build(df, ["id"], "n")
    assert lookup.n_rows == lookup.table.count() == 30_000
    path = write_evidence(df, str(tmp_path), "rows")
    assert spark.read.csv(path, header=True).count() == 30_000
    assert (
        Path(path)
        .with_name("security_report.txt")
        .read_text()
        .endswith("Threats: 30000")
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_tables_context_removes_only_its_own_tables(spark, tmp_path):
    before_df = materialize(spark.range(1))
    with temporary_tables():
        temp_table_dir = _get_table_dir(materialize(spark.range(2)))
        named_df = materialize(spark.range(3), str(tmp_path / "named"))
    after_df = materialize(spark.range(4))
    assert not temp_table_dir.parent.exists()
    assert [len(collect_rows(df)) for df in (before_df, named_df, after_df)] == [
        1,
        3,
        4,
    ]


def test_streaming_job_cleans_up_intermediate_tables(
    spark, odd_dir, tmp_path, monkeypatch
):
    created_paths = []

    class ScratchFolderSpy(filesystem.ScratchFolder):
        def __init__(self, *args):
            super().__init__(*args)
            created_paths.append(self.path)

    monkeypatch.setattr(filesystem, "ScratchFolder", ScratchFolderSpy)
    assert collect_rows(
        table_jobs()["monitor_file_status"](spark, odd_dir, str(tmp_path))
    )
    assert created_paths and not any(
        filesystem.exists(spark, path) for path in created_paths
    )


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("parse_access_log", "received_at"),
        ("clean_training_flows", "flow_duration"),
        ("classify_flows", "sensor_note"),
        ("explain_alerts", "source_ip"),
        ("route_uploads", "uploaded_at"),
        ("upload_flow_features", "uploaded_at"),
    ],
)
def test_row_wise_jobs_prune_columns_and_avoid_shuffles_and_python_udfs(
    spark, odd_dir, capsys, job, unread
):
    table_jobs()[job](spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan
    assert not [
        term for term in ("Exchange", "Python", "Arrow", unread) if term in plan
    ]
