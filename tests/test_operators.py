"""Operator tests that force the code paths normally reached only by large or skewed input."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flowsieve.analysis.reports import anomaly_timeline
from flowsieve.operators import timelines
from flowsieve.operators.components import connected_components
from flowsieve.operators.flows import fill_missing_ip
from flowsieve.operators.histogram import compute_histogram
from flowsieve.operators.lookup import Lookup
from flowsieve.operators.ordering import with_running_total
from flowsieve.operators.requests import parse_requests
from flowsieve.operators.scaling import standardize
from flowsieve.plans.log_intake import merge_request_table
from flowsieve.sources import request_table
from flowsieve.sources.filesystem import current_version
from flowsieve.sources.request_table import RequestTable
from flowsieve.sources.storage import create_small_table
from flowsieve.sources.tables import read_table
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, collect_rows, run_job_sql, read_table_rows


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_join_spreads_hot_keys_across_partitions_and_preserves_rows(spark):
    key_expr = F.expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END"
    )
    df = spark.range(9000).withColumn("key", key_expr)
    joined_df = Lookup.build(df.groupBy("key").count(), ["key"], "count").attach(
        df, ["id"]
    )
    assert joined_df.columns == ["id", "key", "count"]
    actual = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row["id"] for row in actual) == list(range(9000))
    for join_key, group in brute_force.group_by(actual, "key").items():
        assert {row["count"] for row in group} == {len(group)}
        assert len({row["task"] for row in group}) == (
            8 if join_key in ("hot", None) else 1
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_running_total_continues_across_range_partitions(spark):
    df = spark.range(5000).withColumn("amount", F.col("id") % 7)
    totals_df = with_running_total(df, "total", F.col("amount"), [F.desc("id")]).drop(
        "amount"
    )
    ids = range(4999, -1, -1)
    assert_same_rows(
        collect_rows(totals_df), list(zip(ids, accumulate(i % 7 for i in ids)))
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(7)
    shuffled_nodes = [f"s{i}" for i in rng.sample(range(400), 400)]
    sorted_nodes = [f"a{i:03}" for i in range(200)]
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *zip(sorted_nodes, sorted_nodes[1:]),
    ]
    edges += [("zhub", f"leaf{i}") for i in range(300)]
    edges += [tuple(f"r{i}" for i in rng.sample(range(300), 2)) for _ in range(140)]
    components_df = connected_components(
        create_small_table(spark, edges * 2, "a string, b string")
    )
    assert_same_rows(
        collect_rows(components_df), list(brute_force.components(edges).items())
    )


def test_trailing_sums_span_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(timelines, "PERIODS_PER_BLOCK", 8)
    periods = random.Random(3).sample(range(-40, 40), 50)
    counts_df = create_small_table(
        spark, [(None, t, t * t) for t in periods], "k int, at long, n long"
    )
    sums_df = timelines.with_trailing_sums(
        counts_df, {"sum": F.col("n")}, ["k"], "at", 6, newest=1
    )
    expected = [(t, sum(p * p for p in periods if 1 <= t - p <= 6)) for t in periods]
    assert_same_rows(collect_rows(sums_df.select("at", "sum").fillna(0)), expected)


def test_missing_minutes_are_filled_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(timelines, "PERIODS_PER_BLOCK", 8)
    rng = random.Random(5)
    counts = {
        (key, minute): (rng.choice([0, 0, 2]), rng.randrange(1, 9))
        for key in range(40)
        for minute in rng.sample(range(-30, 30), key % 12)
    }
    expected = []
    for key in range(40):
        active_minutes = [
            minute
            for (row_key, minute), (n, _) in counts.items()
            if row_key == key and n
        ]
        for minute in (
            range(min(active_minutes), max(active_minutes) + 1)
            if active_minutes
            else ()
        ):
            start = datetime(1970, 1, 1) + timedelta(minutes=minute)
            expected.append((key, start, *counts.get((key, minute), (0, 0))))
    rows = [(*composite_key, *values) for composite_key, values in counts.items()]
    df = create_small_table(spark, rows, "key int, minute_no long, n long, other long")
    assert_same_rows(
        collect_rows(timelines.fill_missing_minutes(df, "n", by=["key"])), expected
    )


def test_gap_filling_handles_decades_of_clock_skew(spark):
    minutes = [(-9, 0), (-5, 1), (28_000_000, 2)]
    filled_df = timelines.fill_missing_minutes(
        create_small_table(spark, minutes, "minute_no long, n long"), "n"
    )
    summary = filled_df.agg(F.count("*"), F.sum("n"), F.min("minute_start")).first()
    assert tuple(summary) == (28_000_006, 3, datetime(1969, 12, 31, 23, 55))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 5, 10, 100], [(0, 0, 10, 2), (1, 10, 20, 1), (9, 90, 100, 1)]),
        ([-7, 12], [(0, -8, -6, 1), (9, 10, 12, 1)]),
        ([0, 0], [(0, 0, 0.1, 2)]),
        ([37], [(0, 35, 40, 1)]),
    ],
)
def test_histogram_bin_edges_are_round_numbers(spark, values, expected):
    df = create_small_table(spark, [(float(value),) for value in values], "x double")
    assert_same_rows(collect_rows(compute_histogram(df, "x")), expected)


@pytest.mark.parametrize(
    "values", [(0.0, 0.3, 0.7, 0.95), (1.1, 1.7, 1.95), (-0.7, -0.3, 0.15)]
)
def test_histogram_lower_bin_edges_are_exact_and_inclusive(spark, values):
    bins = collect_rows(
        compute_histogram(create_small_table(spark, zip(values), "x double"), "x")
    )
    assert sorted(row["bin_start"] for row in bins)[:-1] == list(values[:-1])


@pytest.mark.parametrize(
    ("max_bins", "width"), [(2, 200), (5, 100), (20, 20), (100, 5)]
)
def test_histogram_bin_width_depends_on_max_bins(spark, max_bins, width):
    df = create_small_table(spark, [(0.0,), (310.0,)], "x double")
    bins = collect_rows(compute_histogram(df, "x", max_bins=max_bins))
    assert [row["bin_end"] - row["bin_start"] for row in bins] == [width, width]


def test_timeline_supports_custom_step(spark):
    times = [datetime(2024, 3, 1, 10, minute) for minute in (0, 14, 15, 30, 45, 59)]
    scored = zip(times, (1, -1, 1, 1, 1, -1))
    df = create_small_table(spark, scored, "timestamp timestamp_ntz, anomaly_score int")
    timeline_df = anomaly_timeline(
        df.filter(F.minute("timestamp") != 30), step_minutes=15
    )
    expected = [(times[0], 1, 2), (times[2], 0, 1), (times[3], 0, 0), (times[4], 1, 2)]
    assert_same_rows(collect_rows(timeline_df), expected)


def test_standardize_uses_population_stddev_at_any_magnitude(spark):
    values = [(k, 0.1, k * 1e300) for k in (1.0, 2.0, 3.0)] + [(9.0, 9.0, math.inf)]
    df = create_small_table(spark, values, "x double, constant double, huge double")
    z = math.sqrt(1.5)
    expected = [(-z, 0, -z), (0, 0, 0), (z, 0, z), (None, None, None)]
    assert_same_rows(
        collect_rows(standardize(df, df.columns).drop(*df.columns)), expected
    )


def test_placeholder_ips_are_added_only_when_ip_column_is_missing(spark):
    df = create_small_table(spark, [(0,), (254,), (255,)], "at long")
    ips = [row.ip for row in fill_missing_ip(df, F.col("at")).collect()]
    assert ips == ["192.168.1.0", "192.168.1.254", "192.168.1.0"]
    assert fill_missing_ip(df.toDF("Source IP"), F.lit(0)).columns == ["Source IP"]


def test_parser_validates_dates_and_handles_malformed_lines(spark):
    rng = random.Random(11)
    lines = [
        made_up.log_line(time=f"{day}/{date(2000, month, 1):%b}/{year}:7:8:9 -0330")
        for year in (1600, 1900, 1996, 2000, 2023, 2024, 2100, 9998)
        for month in range(1, 13)
        for day in range(33)
    ]
    # Fuzz a valid line by replacing, deleting or duplicating a few characters.
    for _ in range(20_000):
        chars = list(made_up.log_line(time="29/Feb/2024:19:59:09 +17:30"))
        for pos in rng.sample(range(len(chars)), rng.randint(1, 3)):
            chars[pos] = rng.choice(["", chars[pos] * 2, *' "[]:/-Z0123689\n\r\té'])
        lines.append("".join(chars))
    parsed_df = parse_requests(
        create_small_table(spark, enumerate(lines), "no int, line_text string")
    )
    requests = enumerate(map(brute_force.request, lines))
    expected = [(line_no, *fields.values()) for line_no, fields in requests if fields]
    assert_same_rows(
        collect_rows(parsed_df.select("no", "ip", "timestamp", "url", "status")),
        expected,
    )


@pytest.mark.parametrize("compared_whole", [2**30, 0])
def test_request_merge_is_idempotent_and_order_independent(
    spark, odd_dir, tmp_path, monkeypatch, compared_whole
):
    monkeypatch.setattr(request_table, "COMPARED_WHOLE_BYTES", compared_whole)
    table = RequestTable(spark, str(tmp_path / "requests"))
    requests_df = parse_requests(read_table(spark, odd_dir, "access_log"))
    batches = [requests_df.filter(F.col("line_id") % 3 == i) for i in range(3)]
    for batch_df in batches:
        table.merge(batch_df)
    n_written = spark.read.parquet(f"{table.folder}/*/requests").count()
    table.merge(batches[0])
    table.merge(requests_df)
    assert spark.read.parquet(f"{table.folder}/*/requests").count() == n_written
    assert_same_rows(
        collect_rows(table.read()), run_job_sql("merge_request_table", odd_dir)
    )


def test_merge_prunes_loads_without_overlapping_line_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(request_table, "COMPARED_WHOLE_BYTES", 0)
    monkeypatch.setattr(request_table, "LINES_PER_BLOCK", 10)
    input_dir = made_up.write_tables(
        tmp_path, access_log=made_up.log_rows([made_up.log_line()] * 39)
    )
    requests_df = parse_requests(read_table(spark, input_dir, "access_log"))
    table = RequestTable(spark, str(tmp_path / "requests"))
    for predicate in ("line_no < 10", "line_no BETWEEN 10 AND 25"):
        table.merge(requests_df.filter(predicate))
    (overlapping_load,) = table.loads_touched_by(requests_df.filter("line_no > 25"))
    assert overlapping_load == current_version(spark, table.folder)
    assert (
        table.loads_touched_by(requests_df.withColumn("file_name", F.lit("b.log")))
        == []
    )


def test_requests_can_be_loaded_incrementally_by_date(spark, odd_dir, tmp_path):
    lines = read_table_rows(odd_dir, "access_log")
    *earlier_dates, latest_date = sorted({row["received_at"].date() for row in lines})
    loaded_rows = collect_rows(
        merge_request_table(spark, odd_dir, str(tmp_path), [latest_date])
    )
    latest_line_ids = {
        row["line_id"] for row in lines if row["received_at"].date() == latest_date
    }
    assert loaded_rows and {row["line_id"] for row in loaded_rows} <= latest_line_ids
    loaded_rows = collect_rows(
        merge_request_table(spark, odd_dir, str(tmp_path), earlier_dates)
    )
    assert_same_rows(loaded_rows, run_job_sql("merge_request_table", odd_dir))
