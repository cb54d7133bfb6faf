import codecs
import gzip
import subprocess
import sys
import tracemalloc
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from fleetlens.sources import raw_files, scratch
from fleetlens.sources.daily_tables import append_new
from fleetlens.sources.exports import export_csv, read_csv_export
from fleetlens.sources.file_access import FileOpener, TextReader
from fleetlens.sources.parameters import literal_table, values_table
from fleetlens.sources.tables import MissingColumnsError, read_table
from fleetlens.sources.text_files import read_log_files
from fleetlens.sources.versions import current_version, publish_tables
from tests.support import (
    configured,
    read_published_table,
    rows,
    write_fleet,
    write_files,
    make_zip,
)


def test_read_table_raises_on_missing_columns_and_nested_fields(
    spark, tiny_fleet, tmp_path
):
    servers_df = read_table(spark, tiny_fleet, "site_servers")
    incomplete_df = servers_df.drop("site_code").withColumn(
        "dp_summary", F.col("dp_summary").dropFields("total")
    )
    incomplete_df.write.parquet(str(tmp_path / "site_servers.parquet"))
    with pytest.raises(MissingColumnsError, match="site_code, dp_summary.total"):
        read_table(spark, str(tmp_path), "site_servers")


def test_read_table_raises_on_unknown_or_missing_table(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown table"):
        read_table(spark, str(tmp_path), "printers")
    with pytest.raises(FileNotFoundError, match="devices"):
        read_table(spark, str(tmp_path), "devices")


def test_read_table_uses_first_directory_containing_the_table(
    spark, tiny_fleet, tmp_path
):
    data_dirs = [write_fleet(tmp_path, import_rows=[{"row_no": 7}]), tiny_fleet]
    assert rows(read_table(spark, data_dirs, "import_rows"), "row_no") == [(7,)]
    assert not read_table(spark, data_dirs, "devices").isEmpty()


def test_tables_are_published_atomically(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        current_version(spark, str(tmp_path))
    publish_tables(spark, str(tmp_path), a=spark.range(1), b=spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        publish_tables(
            spark,
            str(tmp_path),
            a=spark.range(2),
            b=spark.range(2).filter("raise_error('stopped') IS NULL"),
        )
    assert [read_published_table(spark, tmp_path, name).count() for name in "ab"] == [
        1,
        1,
    ]
    publish_tables(spark, str(tmp_path), a=spark.range(3), b=spark.range(3))
    assert [read_published_table(spark, tmp_path, name).count() for name in "ab"] == [
        3,
        3,
    ]


EDGE_CASE_TEXT = st.text(
    st.sampled_from(list(",\"\\\n\r\t #'\0é開a\ufeff")) | st.characters(codec="utf-8"),
    max_size=6,
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, st.none() | EDGE_CASE_TEXT), min_size=60, max_size=100
    )
)
@example(
    [
        ("a\r\nb", "\r"),
        ('"', '\\"'),
        ("#a", " "),
        ("a\\", '""'),
        ("\n", "null"),
        ("", None),
    ]
)
@example([('"\0', 'x"\0"y'), ('\0"', "\0\0")])
def test_csv_export_round_trips_text(spark, tmp_path_factory, pairs):
    input_df = literal_table(
        spark,
        [(a, n, b) for n, (a, b) in enumerate(pairs)],
        "a STRING, n INT, b STRING",
    )
    export_dir = export_csv(input_df, str(tmp_path_factory.mktemp("csv")))
    round_trip_df = read_csv_export(spark, export_dir, input_df.schema)
    assert rows(round_trip_df, "n", "a", "b") == [
        (n, a or None, b or None) for n, (a, b) in enumerate(pairs)
    ]


def test_csv_export_writes_arrays_as_delimited_strings(spark, tmp_path):
    export_dir = export_csv(
        literal_table(spark, [([1, 2],)], "items ARRAY<INT>"), str(tmp_path)
    )
    assert rows(read_csv_export(spark, export_dir, "items STRING")) == [("1;2",)]


def test_csv_export_overwrites_previous_report_but_not_unrelated_files(spark, tmp_path):
    report_dir = str(tmp_path / "report")
    for row_count in (1, 2):
        export_csv(spark.range(row_count), report_dir)
    with pytest.raises(Exception, match="stopped"):
        export_csv(spark.range(3).filter("raise_error('stopped') IS NULL"), report_dir)
    assert spark.read.csv(report_dir, header=True).count() == 2
    assert (
        spark.read.csv(f"{tmp_path}/_report.versions/v00000001", header=True).count()
        == 1
    )
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))


def test_append_prunes_partitions_between_batch_dates(spark, tmp_path):
    def append_batch(*months: int):
        records = [(month, f"2025-0{month}-01") for month in months]
        return append_new(
            literal_table(spark, records, "key INT, day DATE"), str(tmp_path), ["key"]
        )

    append_batch(1, 5)
    for file in (tmp_path / "day=2025-05-01").glob("*.parquet"):
        file.write_text("spoiled on purpose, so that reading it fails")
    assert rows(append_batch(1, 9).filter("day != '2025-05-01'"), "key") == [(1,), (9,)]


def test_append_inserts_only_new_records(spark, tmp_path):
    def append_batch(*records):
        return rows(
            append_new(
                literal_table(spark, records, "key INT, day DATE"),
                str(tmp_path),
                ["key"],
            )
        )

    assert append_batch() == []
    assert append_batch((1, "2025-01-01"), (2, None)) == [
        (1, date(2025, 1, 1)),
        (2, None),
    ]
    assert (
        append_batch((2, None)) == append_batch() == [(1, date(2025, 1, 1)), (2, None)]
    )
    assert append_batch((1, "2025-01-01"), (3, "2025-01-02")) == [
        (1, date(2025, 1, 1)),
        (2, None),
        (3, date(2025, 1, 2)),
    ]
    assert (tmp_path / "day=2025-01-02").is_dir()


def test_log_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_files, "SPLIT_BYTES", 2000)
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3000)]
    files = {
        "web/mp1.example.test/a b+c%20.log": "\r\n".join(lines).encode(),
        "bundles/KÖ-1-2025-02-01-10-30 copy/Logs/Agent.LOG": "\ufefffirst\nsecond\n".encode(),
        "bundles/PC2-2025-02-01-10-30/Report.txt": b"only",
        "pc3/old.lo_.gz": gzip.compress(b"packed"),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    actual = rows(read_log_files(spark, str(tmp_path)).lines.drop("shipped_at"))
    web_path, trace_path, text_path, gzip_path = files
    assert actual == [
        (trace_path, 1, "KÖ-1", "trace", "first"),
        (trace_path, 2, "KÖ-1", "trace", "second"),
        (text_path, 1, "PC2", "text", "only"),
        (gzip_path, 1, "pc3", "trace", "packed"),
        *[
            (web_path, line_no, "mp1.example.test", "web", line)
            for line_no, line in enumerate(lines, start=1)
        ],
    ]


def test_files_are_read_or_reported_unreadable_regardless_of_name_and_encoding(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_files, "SPLIT_BYTES", 6)
    # In UTF-16, the first line contains the byte sequence for a line feed across a code unit boundary.
    lines = ["\u0100\u0a01\u0100", "", "😀" * 9, "a\rb"]
    text = "\r\n".join(lines)
    valid_files = {
        "_sub/.le.log": codecs.BOM_LE + text.encode("utf-16-le"),
        "_Notify.log": codecs.BOM_BE + f"{text}\n".encode("utf-16-be"),
        ".sub/x.gz": gzip.compress(text.encode("utf-16")),
        "x._COPYING_": text.encode("utf-8-sig"),
    }
    # Synthetic corruption: invalid bytes, an invalid gzip file, and a partially written final character.
    edge_case_files = {
        "mixed": "é\n".encode() + b"\x80\xe9\n",
        "marked": codecs.BOM_UTF8 + b"\xe9\nfine\n",
    }
    edge_case_files |= {"false.gz": b"plain", "live": "é".encode()[:1], "empty": b""}
    for name, content in (valid_files | edge_case_files).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    log_files = read_log_files(spark, str(tmp_path))
    expected = [
        (name, line_no, line)
        for name in valid_files
        for line_no, line in enumerate(lines, start=1)
    ]
    expected += [("mixed", 1, "é"), ("mixed", 2, "€é")]
    expected += [("marked", 1, "\N{REPLACEMENT CHARACTER}"), ("marked", 2, "fine")]
    assert rows(log_files.lines, "path", "line_no", "line") == sorted(
        [*expected, ("live", 1, "\ufffd")]
    )
    reasons = [
        (name, reason.split(":")[0]) for name, reason in rows(log_files.unreadable)
    ]
    assert reasons == [("false.gz", "CANNOT_READ")]


def test_nested_directories_are_listed_breadth_first(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_files, "FURTHER_FOLDERS", 1)
    paths = [
        "top",
        *(f"only/{site}/{device}/Logs/a.log" for site in "ab" for device in "xyz"),
    ]
    write_files(tmp_path, dict.fromkeys(paths, b"line"))
    assert rows(
        raw_files.FileTree(spark, str(tmp_path)).stored_files(), "stored_as"
    ) == [*zip(sorted(paths))]


def test_large_directory_metadata_is_fetched_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_files, "CROWDED_FOLDER", 5)
    files = {f"logs/{size} é.log": b"x" * size for size in range(40)} | {
        "logs/old/a.log": b"line"
    }
    write_files(tmp_path, files)
    (tmp_path / "logs/dangling").symlink_to(tmp_path / "nowhere")
    listing_df = raw_files.FileTree(spark, str(tmp_path)).stored_files()
    assert rows(listing_df, "stored_as", "stored_size") == sorted(
        (name, len(content)) for name, content in files.items()
    )
    assert listing_df.selectExpr("input_file_name()").distinct().count() > 4
    subdir_listing_df = raw_files.FileTree(spark, f"{tmp_path}/logs").stored_files()
    assert rows(
        subdir_listing_df.selectExpr(
            "'logs/' || stored_as", "stored_size", "modified_at"
        )
    ) == rows(listing_df)


@pytest.mark.parametrize("member", [None, 0])
def test_compressed_files_are_streamed_with_bounded_memory(tmp_path, member):
    content = b"a line that packs very well\r\n" * 2_000_000
    write_files(
        tmp_path, {"a.gz": gzip.compress(content, 1), "a.zip": make_zip({"a": content})}
    )
    tracemalloc.start()
    with FileOpener(fs.LocalFileSystem(), f"{tmp_path}/") as opener:
        stream = opener.open("a.gz" if member is None else "a.zip", member)
        line_count = sum(
            block.n_lines
            for block in TextReader(b"", False).blocks(stream, 0, sys.maxsize, 1 << 18)
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert line_count == 2_000_000 and peak_bytes < len(content) / 20


def test_values_table_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        values_table(spark, "pc1", "name")


def test_staging_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_tables(
    spark, tmp_path
):
    def get_staging_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with configured(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        },
    ):
        unscoped_dir = get_staging_dir(scratch.staged(spark.range(3)))
        with scratch.staging_scope(spark):
            scoped_dir = get_staging_dir(scratch.staged(spark.range(3)))
            assert scoped_dir.is_dir()
    assert (
        unscoped_dir.is_relative_to(tmp_path)
        and unscoped_dir.is_dir()
        and not scoped_dir.exists()
    )


def test_application_exit_deletes_staged_tables_and_preserves_outputs(tmp_path):
    script = f"""
from fleetlens.session import build_session
from fleetlens.sources.scratch import output_folder, staged

spark = build_session("exits", "local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
staged(spark.range(3)).write.parquet(output_folder(spark, None, "report"))
spark.stop()
"""
    # The JVM inherits the captured stdout and stderr, so this also waits for it to exit.
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
    )
    assert list(tmp_path.glob("*/output-*/report/*.parquet")) and not list(
        tmp_path.glob("*/stage-*")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
