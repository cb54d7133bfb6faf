"""Tests that per-task data size stays bounded as log volume grows. All log data is synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from fleetlens.operators import bundles, message_templates, trace_logs, web_logs
from fleetlens.operators.lines import BLOCK_BITS
from fleetlens.plans.logs import jobs
from fleetlens.sources import sizing
from fleetlens.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_reference_query,
    log_lines,
    get_physical_plan,
    rows,
    table,
    trace_line,
    write_fleet,
)

LOGS, LINES = 300, 10
# Matches a map-side aggregate over full log lines. Plans print parents first, so it runs before the Exchange.
LINE_TEXT_AGGREGATE_PATTERN = re.compile(
    r"Exchange .*\n.*HashAggregate\(keys=\[path#\d+, line_no#\d+L, .*(text|line)#\d+"
)
# Matches a broadcast of a file scan with no aggregation in between.
TABLE_BROADCAST_PATTERN = re.compile(
    r"BroadcastExchange .*\n(.*(Filter|Project|Generate|ColumnarToRow).*\n)*.*FileScan"
)


@pytest.fixture
def tasks(spark) -> int:
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture
def fleet(tmp_path, monkeypatch, tasks) -> str:
    """Write one day of logs with every line duplicated, and lower the task size to force several tasks per core."""
    requests = ["#Fields: date time", *["2025-02-25 10:00:00"] * LINES]
    log_rows, rng = [], Random(0)
    for i in range(LOGS):
        records = [
            trace_line(f"Step {n} failed with {rng.getrandbits(600)}", severity="3")
            for n in range(LINES)
        ]
        log_rows += log_lines(
            f"bundles/pc{i}-2025-02-25-10-30/a.log", records, "trace", f"pc{i}"
        )
        log_rows += log_lines(f"web/mp{i}/a.log", requests, "web", f"mp{i}")
    data_dir = write_fleet(tmp_path, log_lines=log_rows * 2)
    monkeypatch.setattr(
        sizing,
        "STORED_BYTES_PER_TASK",
        Path(data_dir, "log_lines.parquet").stat().st_size // tasks,
    )
    return data_dir


def assert_balanced_partitions(df, tasks: int) -> None:
    assert not LINE_TEXT_AGGREGATE_PATTERN.search(get_physical_plan(df))
    row_counts = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS id")
        .groupBy("id")
        .count()
        .collect()
    ]
    assert sum(row_counts) == LOGS * LINES and max(row_counts) <= LINES * (
        3 * LOGS / tasks + 5
    )


def test_trace_lines_are_repartitioned_before_deduplication(spark, fleet, tasks):
    assert_balanced_partitions(
        trace_logs.parse_trace_lines(read_table(spark, fleet, "log_lines")), tasks
    )


def test_large_single_day_ingest_is_parallel_and_idempotent(
    spark, fleet, tasks, tmp_path
):
    for _ in range(2):
        assert_same_rows(
            jobs.trace_log_ingest(spark, fleet, f"{tmp_path}/out"),
            run_reference_query("trace_log_ingest", fleet),
        )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("out/trace_log/section=*/*/*.parquet")
    ]
    assert (
        sum(row_counts) == LOGS * LINES and max(row_counts) <= 3 * LOGS * LINES / tasks
    )


def test_trace_log_write_is_parallel_and_preserves_order(spark, fleet, tasks, tmp_path):
    written_df = jobs.trace_log_write(spark, fleet, f"{tmp_path}/out")
    file_contents = [
        file.read_text() for file in sorted(tmp_path.glob("out/trace_text/*/part-*"))
    ]
    assert len(file_contents) >= min(tasks, LOGS) // 2
    assert "".join(file_contents) == "".join(
        f"{row.record}\n" for row in sorted(written_df.collect())
    )
    assert_same_rows(written_df, run_reference_query("trace_log_write", fleet))


def test_web_lines_are_repartitioned_before_deduplication(spark, fleet, tasks):
    assert_balanced_partitions(
        web_logs.parse_web_lines(read_table(spark, fleet, "log_lines")), tasks
    )


def test_bundle_lines_are_repartitioned_before_deduplication(spark, fleet, tasks):
    assert_balanced_partitions(
        bundles.bundle_lines(read_table(spark, fleet, "log_lines")), tasks
    )


def test_template_mining_avoids_map_side_aggregation_of_line_text(
    spark, fleet, monkeypatch
):
    plans = []
    original_staged = message_templates.staged
    monkeypatch.setattr(
        message_templates,
        "staged",
        lambda df: plans.append(get_physical_plan(df)) or original_staged(df),
    )
    (row,) = jobs.trace_message_templates(spark, fleet).collect()
    assert (row.template, row.records, row.devices_affected) == (
        "Step <*> failed with <*>",
        LOGS * LINES,
        LOGS,
    )
    assert plans and not any(map(LINE_TEXT_AGGREGATE_PATTERN.search, plans))


def test_template_ranking_does_not_broadcast_unaggregated_rows(spark, monkeypatch):
    plans = []
    original_staged = message_templates.staged
    monkeypatch.setattr(
        message_templates,
        "staged",
        lambda df: plans.append(get_physical_plan(df)) or original_staged(df),
    )
    records_df = spark.range(3 * LOGS).selectExpr(
        "concat('pc', id div 3) AS host",
        "CASE id % 3 WHEN 0 THEN concat('Step ', id, ' failed') WHEN 1 THEN '' END AS message",
        "if(id % 3 = 1, 1, 3) AS severity",
        "current_timestamp() AS local_ts",
    )
    assert rows(
        message_templates.rank_templates(records_df),
        "rank",
        "template",
        "devices_affected",
        "records",
    ) == [
        (None, "", 0, LOGS),
        (1, "Step <*> failed", LOGS, LOGS),
    ]
    assert plans and not any(map(TABLE_BROADCAST_PATTERN.search, plans))


def test_multiline_records_are_merged_across_blocks_without_broadcasting_text(spark):
    messages = {
        f"bundles/pc{i}-2025-02-25-10-30/a.log": "Two\nlines"
        for i in range(LOGS * LINES)
    }
    messages["long.log"] = "Stack:" + "\n at step" * (2 << BLOCK_BITS)
    log_rows = []
    for path, message in messages.items():
        log_rows += log_lines(
            path, ["stray", *trace_line(message).split("\n")], "trace"
        )
    records_df = trace_logs.trace_records(table(spark, "log_lines", log_rows))
    assert sorted(
        (record.path, record.message) for record in records_df.collect()
    ) == sorted(messages.items())
    assert not TABLE_BROADCAST_PATTERN.search(get_physical_plan(records_df))
