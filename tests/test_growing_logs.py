"""Tests for ingesting and tailing raw logs. All log data, including the corrupt records, is synthetic."""

import gzip
import random
import time

import pytest

from fleetlens.operators.log_index import COUNTED_SECTIONS
from fleetlens.plans.logs import jobs
from fleetlens.sources import raw_files
from fleetlens.sources.ngram_index import find_candidate_files
from tests.support import (
    assert_same_rows,
    read_published_table,
    rows,
    corrupt_file_bytes,
    trace_line,
    write_files,
    make_zip,
)

HEADER = "#Fields: date time c-ip"
TRACE_PATH = "bundles/PC1-2025-02-25-10-00/Agent.log"
FAILED = trace_line("Scan failed with 0x80070008")
REPORT_COLUMNS = ("path", "new_lines", "accepted", "rejected", "matches")


def text(*lines: str, encoding: str = "utf-8") -> bytes:
    return "".join(f"{line}\r\n" for line in lines).encode(encoding)


def request(client: object) -> str:
    return f"2025-02-25 10:00:00 {client}"


def test_reload_skips_unchanged_resumes_appended_and_rereads_replaced_files(
    spark, tmp_path
):
    def ingest_logs() -> list[tuple]:
        return rows(
            jobs.web_log_ingest(spark, "unused", str(tmp_path), log_root=log_root),
            "path",
            "line_no",
            "client_ip",
        )

    original_content = text(HEADER, *map(request, range(40)))
    files = dict.fromkeys(["same", "shrunk", "other"], original_content) | {
        "grown": original_content + request(4).encode()
    }
    log_root = write_files(
        tmp_path / "logs", files | {"packed.gz": gzip.compress(original_content)}
    )
    assert len(ingest_logs()) == 201
    extended_content = original_content + text(request(40))
    replacement_content = text(HEADER, *[request("new")] * 50)
    changed_files = {
        "grown": extended_content,
        "packed.gz": gzip.compress(extended_content),
        "shrunk": original_content[:48],
        "other": replacement_content,
    }
    write_files(tmp_path / "logs", changed_files)
    corrupt_file_bytes(tmp_path / "logs/same")
    corrupt_file_bytes(
        tmp_path / "logs/grown", raw_files.HEAD_BYTES, len(original_content)
    )
    expected_ips = {
        "grown": range(41),
        "other": ["new"] * 50,
        "packed.gz": range(41),
        "same": range(40),
        "shrunk": [0],
    }
    assert ingest_logs() == [
        (f"web/{name}", line_no, str(ip))
        for name, ips in expected_ips.items()
        for line_no, ip in enumerate(ips, start=2)
    ]


def test_partial_line_is_replaced_when_log_continues_on_later_date(spark, tmp_path):
    cases = {
        "a": (request(1), 12),
        "b": (f"{request(2)} one field too many", 21),
        "c": (request("é"), 21),
    }
    dates_by_file = {"a": "02-11", "b": "02-12", "c": "02-13"}
    for is_complete in (False, True):
        for name, (line, truncate_at) in cases.items():
            tail = (
                text(line, "2025-02-27 00:00:00 later")
                if is_complete
                else line.encode()[:truncate_at]
            )
            content = text(HEADER, "2025-02-01 00:00:00 first") + tail.replace(
                b"02-25", dates_by_file[name].encode()
            )
            log_root = write_files(tmp_path / "logs", {name: content})
        ingested_df = jobs.web_log_ingest(
            spark, "unused", str(tmp_path), log_root=log_root
        )
    assert rows(ingested_df.filter("line_no = 3"), "path", "client_ip") == [
        ("web/a", "1"),
        ("web/b", None),
        ("web/c", "é"),
    ]


def test_logs_are_ingested_regardless_of_name_directory_or_invalid_bytes(
    spark, tmp_path
):
    files = {"web/a.log": text(HEADER, request(1))}
    files |= {"mp01/a.log": text(HEADER, request("é"), request(3), encoding="cp1252")}
    files |= {
        "mp02/old.zip": make_zip({"a": text(HEADER, request(4))}),
        "pc1/setup.txt": text(FAILED),
        "cut.zip": b"PK",
    }
    files |= {
        "web/dump": bytes(range(256)),
        "web/padded": bytes(300) + text("", HEADER, request(5)),
    }
    log_root = write_files(tmp_path / "logs", files)
    ingested_df = jobs.web_log_ingest(spark, "unused", str(tmp_path), log_root=log_root)
    assert rows(ingested_df.filter("error IS NULL"), "client_ip") == [*zip("1345é")]
    assert rows(ingested_df.dropna(subset="error"), "path", "line_no") == [
        ("web/padded", 1)
    ]
    unreadable_df = read_published_table(
        spark, tmp_path / "web_log_unreadable", "unreadable_files"
    )
    assert rows(unreadable_df, "path") == [("cut.zip",), ("web/dump",)]
    assert (
        jobs.log_troubleshooting_run(spark, "unused", ingested=str(tmp_path)).count()
        == 4
    )
    assert rows(
        jobs.trace_log_ingest(spark, "unused", log_root=log_root), "path", "valid"
    ) == [("pc1/setup.txt", True)]


def test_unreadable_file_is_reported_until_repaired(spark, tmp_path):
    def ingest_and_list_unreadable(files: dict[str, bytes]) -> list[tuple]:
        jobs.web_log_ingest(
            spark,
            "unused",
            str(tmp_path),
            log_root=write_files(tmp_path / "logs", files),
        )
        return rows(
            read_published_table(
                spark, tmp_path / "web_log_unreadable", "unreadable_files"
            )
        )

    binary_files = dict.fromkeys(["web/dump", "web/mended"], bytes(range(256)))
    assert ingest_and_list_unreadable(binary_files) == [
        ("web/dump", "NOT_TEXT"),
        ("web/mended", "NOT_TEXT"),
    ]
    assert ingest_and_list_unreadable({"web/mended": text(HEADER, request(1))}) == [
        ("web/dump", "NOT_TEXT")
    ]


def test_incremental_troubleshooting_matches_full_run_and_skips_unchanged_files(
    spark, tmp_path
):
    def run_job(output_name: str, **options) -> None:
        jobs.log_troubleshooting_run(
            spark,
            "unused",
            f"{tmp_path}/{output_name}",
            log_root=log_root,
            client_ip="23",
            **options,
        )

    binary_content = bytes(range(256))
    full_content = text(HEADER, request(1), "stray", request(23), request(4))
    files = {
        TRACE_PATH: text(FAILED),
        "web/mp1/a": full_content[:-27],
        "web/dump": binary_content,
        "web/mended": binary_content,
        "cut.zip": b"PK",
    }
    log_root = write_files(tmp_path / "logs", files)
    run_job("kept", incremental=True)
    write_files(
        tmp_path / "logs",
        {"web/mp1/a": full_content, "web/mended": text(HEADER, request(5))},
    )
    run_job("whole")
    corrupt_file_bytes(tmp_path / "logs" / TRACE_PATH)
    run_job("kept", incremental=True)
    incremental_dir, full_run_dir = (
        tmp_path / output_name / "log_troubleshooting"
        for output_name in ("kept", "whole")
    )
    for table_name in ("index", "rejected_rows", "unreadable_files", *COUNTED_SECTIONS):
        assert_same_rows(
            read_published_table(spark, incremental_dir, table_name),
            read_published_table(spark, full_run_dir, table_name),
        )
    index_rows = rows(
        read_published_table(spark, incremental_dir, "index"), "path", "accepted"
    )
    assert index_rows == [(TRACE_PATH, 1), ("web/mended", 1), ("web/mp1/a", 3)]
    assert rows(
        read_published_table(spark, incremental_dir, "unreadable_files"), "path"
    ) == [("cut.zip",), ("web/dump",)]


def test_incremental_troubleshooting_requires_output_dir_and_allows_empty_input(
    spark, tmp_path
):
    (tmp_path / "logs").mkdir()
    options = {"log_root": f"{tmp_path}/logs", "incremental": True}
    with pytest.raises(ValueError, match="output folder"):
        jobs.log_troubleshooting_run(spark, "unused", **options)
    assert not rows(
        jobs.log_troubleshooting_run(spark, "unused", f"{tmp_path}/reports", **options)
    )
