"""Tests for log searches that avoid a full scan. All log data is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import tails, trace_logs, web_logs
from fleetlens.operators.lines import tail
from fleetlens.plans.logs import jobs
from fleetlens.sources import ngram_index, raw_files, text_files
from tests.support import (
    assert_same_rows,
    run_reference_query,
    log_lines,
    rows,
    corrupt_file_bytes,
    table,
    trace_line,
    write_files,
    write_fleet,
)


@pytest.mark.parametrize("longest_logs", [2, 100])
def test_tail_matches_full_parse_at_any_lookback_distance(
    spark, monkeypatch, longest_logs
):
    monkeypatch.setattr(tails, "LONGEST_LOGS", longest_logs)
    rng, log_rows = random.Random(1), []
    lines_by_type = {
        "web": [
            "#Fields: date time",
            "#Fields: time date",
            *["2025-02-25 10:00:00", "10:00:00 2025-02-26"] * 9,
        ],
        "trace": [trace_line("one"), *trace_line("two\nlines").split("\n")],
    }
    for log_type, lines in lines_by_type.items():
        for i, (num_sampled, num_malformed) in enumerate(
            [(0, 60), (2, 0), (300, 0), (300, 8), (300, 100), (5, 400)]
        ):
            log_rows += (
                log_lines(
                    f"{log_type}{i}",
                    rng.choices(lines, k=num_sampled) + ["stray"] * num_malformed,
                    log_type,
                )
                * 2
            )
    logs_df = table(spark, "log_lines", log_rows)
    requests_df = web_logs.filter_valid_requests(
        web_logs.parse_web_lines(logs_df)
    ).drop("fields")
    assert_same_rows(tails.last_requests(logs_df, 3), tail(requests_df, 3))
    assert_same_rows(
        tails.last_records(logs_df, 3), tail(trace_logs.trace_records(logs_df), 3)
    )


def test_tail_does_not_shuffle_or_parse_earlier_lines(spark):
    def parse_spy(lines_df):
        parse_calls.append(
            (lines_df.count(), lines_df._jdf.queryExecution().executedPlan().toString())
        )
        return trace_logs.trace_records(lines_df)

    parse_calls = []
    logs_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS path", "id div 2 AS line_no", "'pc' AS host"
    )
    logs_df = logs_df.withColumns(
        {"log_type": F.lit("trace"), "line": F.lit(trace_line("fine"))}
    )
    assert tails.parse_tail(logs_df, parse_spy, 10, F.lit(False)).count() == 20
    ((line_count, plan),) = parse_calls
    assert (
        line_count == 2 * 10 * tails.LINES_PER_ENTRY
        and "Exchange hashpartitioning" not in plan
    )


def test_raw_log_tail_materializes_only_trailing_blocks(spark, tmp_path, monkeypatch):
    def read_files_spy(*args, **kwargs):
        result = original_read_files(*args, **kwargs)
        read_sizes.append(
            dict(rows(result.blocks.groupBy("name").agg(F.sum(F.length("text")))))
        )
        return result

    original_read_files = text_files.read_files
    read_sizes = []
    monkeypatch.setattr(text_files, "read_files", read_files_spy)
    monkeypatch.setattr(raw_files, "BLOCK_BYTES", 1000)
    prefix = (
        b"#Fields: date time\r\n"
        + b"2025-02-25 10:00:00\r\n" * 5000
        + b"#Fields: c-ip time date\r\n"
    )
    log_bytes = prefix + b"a 10:00:00 2025-02-26\r\n" * 5000
    root = write_files(
        tmp_path, {"busy": log_bytes, "noisy": log_bytes + b"stray\n" * 2000}
    )
    actual = rows(
        jobs.web_log_tail(spark, "unused", count=2, log_root=root),
        "path",
        "line_no",
        "client_ip",
    )
    assert actual == [
        (f"web/{name}", line_no, "a")
        for name in ("busy", "noisy")
        for line_no in (10_001, 10_002)
    ]
    assert [sorted(sizes) for sizes in read_sizes] == [
        ["busy", "noisy"],
        ["noisy"],
    ] and read_sizes[0]["busy"] < len(log_bytes) / 40


def test_indexed_search_matches_reference_query(spark, small_fleet, tmp_path):
    jobs.trace_log_ingest(spark, small_fleet, str(tmp_path), indexed=True)
    for job in (jobs.successful_scans, jobs.errors_after_scan):
        assert_same_rows(
            job(spark, "unused", ingested=str(tmp_path)),
            run_reference_query(job.__name__, small_fleet),
        )


def test_rare_code_search_reads_only_candidate_and_unindexed_files(spark, tmp_path):
    def ingest(name: str, messages: dict[int, str], indexed: bool) -> None:
        records = [
            trace_line(message, date=f"02-{day:02d}-2025")
            for day, message in messages.items()
        ]
        data_dir = write_fleet(
            tmp_path / name, log_lines=log_lines(name, records, "trace")
        )
        jobs.trace_log_ingest(spark, data_dir, str(output_dir), indexed=indexed)

    output_dir = tmp_path / "log tables"
    unrelated_messages = {
        day: f"Step {day} ended with 0x8007{day}111" for day in range(3, 28)
    }
    ingest(
        "a",
        {1: "Scan cycle started", 2: "Ü 0X80070008"} | unrelated_messages,
        indexed=True,
    )
    ingest("b", {28: "failed: 0x80070583"}, indexed=False)
    assert (
        ngram_index.find_candidate_files(spark, f"{output_dir}/trace_log", ["0x8"])
        is None
    )
    for day in unrelated_messages:
        corrupt_file_bytes(
            *output_dir.glob(f"trace_log/*/day=2025-02-{day:02d}/*.parquet")
        )
    errors_df = jobs.errors_after_scan(spark, "unused", ingested=str(output_dir))
    assert rows(errors_df, "path", "code") == [("a", "0x80070008"), ("b", "0x80070583")]


def test_search_ingests_incrementally_and_distinguishes_newly_affected_devices_from_repeats(
    spark, tmp_path
):
    def make_log(*messages: tuple[int, str]) -> bytes:
        return "".join(
            f"{trace_line(text, date=f'02-{day:02d}-2025')}\r\n"
            for day, text in messages
        ).encode()

    def search(files: dict[str, bytes], *phrases: str) -> list[tuple]:
        root = write_files(tmp_path / "logs", files)
        daily_counts_df = jobs.indexed_search_run(
            spark, "unused", str(tmp_path), phrases=phrases, log_root=root
        )
        return rows(daily_counts_df.withColumn("day", F.day("day")))

    initial_files = {
        "pc1/a.log": make_log(
            (1, "Disk full"),
            (1, "DISK FULL"),
            (2, "disk full, access denied"),
            (9, "all is well"),
        )
    }
    assert search(initial_files, "disk full") == [
        ("disk full", 1, 2, 1, 1, 1),
        ("disk full", 2, 1, 1, 0, 1),
    ]
    corrupt_file_bytes(tmp_path / "logs/pc1/a.log")
    corrupt_file_bytes(*tmp_path.glob("trace_log/*/day=2025-02-09/*.parquet"))
    new_files = {
        "pc2/a.log": make_log((2, "Access denied"), (3, "Access denied")),
        "pc3/a.log": make_log((3, "Access denied")),
    }
    assert search(new_files, "access denied") == [
        ("access denied", 2, 2, 2, 2, 2),
        ("access denied", 3, 2, 2, 1, 3),
    ]
    assert spark.read.parquet(f"{tmp_path}/phrase_search/matches.parquet").count() == 4
    assert not rows(
        jobs.trace_log_search(
            spark, "unused", phrases=["never logged"], ingested=str(tmp_path)
        )
    )


@pytest.mark.parametrize("phrases", [[], ["code", ""], "one text"])
def test_search_rejects_invalid_phrases(spark, tmp_path, phrases):
    with pytest.raises(ValueError, match="phrases"):
        jobs.indexed_search_run(spark, "unused", str(tmp_path), phrases=phrases)
