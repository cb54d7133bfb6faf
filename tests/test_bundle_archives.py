"""Tests for reading bundle archives. All bundles, including the corrupt ones, are synthetic."""

from unittest.mock import MagicMock
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
import pyarrow.parquet as pq

from fleetlens.operators.registry_files import EXPORT_HEADER
from fleetlens.plans.logs import jobs
from fleetlens.sources.file_access import FileOpener
from fleetlens.sources.raw_files import FileTree
from tests.support import at, rows, trace_line, write_files, make_zip

REGISTRY_EXPORT = f'{EXPORT_HEADER}\r\n\r\n[HKEY_LOCAL_MACHINE\\Soft]\r\n"Level"=dword:00000010\r\nstray\r\n'
FILES = {
    "Empty.log": b"",
    "Logs/setup.txt": f"before\r\n{trace_line('café')}\r\n<![LOG[cut".encode("cp1252"),
    "Report.log": "€ one\r\n\r\ncafé".encode("cp1252"),
    "Settings.txt": REGISTRY_EXPORT.encode("utf-16"),
    "Torn.txt": REGISTRY_EXPORT.encode("utf-16")[:-1],
}
EXPECTED_INDEX = [
    ("text", 0, 0),
    ("trace", 1, 1),
    ("text", 3, 0),
    ("registry", 1, 1),
    ("registry", 0, 1),
]


def folder(bundle_no: int) -> str:
    return f"pc{bundle_no}-2025-02-0{bundle_no}-10-30"


def bundle(bundle_no: int, files: dict[str, bytes] = FILES) -> dict[str, bytes]:
    return {f"{folder(bundle_no)}/{name}": content for name, content in files.items()}


def test_zipped_and_unzipped_bundles_yield_same_lines(spark, tmp_path):
    unzipped_rows, zipped_rows = (
        rows(
            jobs.diagnostic_bundle_ingest(
                spark, "unused", log_root=write_files(tmp_path / name, files)
            )
        )
        for name, files in {
            "a": bundle(1),
            "b": {f"{folder(1)}.zip": make_zip(bundle(1))},
        }.items()
    )
    assert len(unzipped_rows) == 16 and zipped_rows == unzipped_rows


def test_normalizes_backslash_separators_in_windows_archives(spark, tmp_path):
    with ZipFile(tmp_path / "upload.zip", "w") as archive:
        for name, content in {"Logs\\": b"", "Logs\\a.log": b"line"}.items():
            entry = ZipInfo(f"{folder(1)}\\{name}")
            entry.create_system = 0
            archive.writestr(entry, content)
    assert rows(FileTree(spark, str(tmp_path)).files(), "name", "head") == [
        (f"{folder(1)}/Logs/a.log", b"line")
    ]


def test_small_archive_is_fetched_in_single_read():
    mock_file = MagicMock(wraps=pa.BufferReader(make_zip(FILES)))
    mock_filesystem = MagicMock()
    mock_filesystem.open_input_file.return_value.__enter__.return_value = mock_file
    with FileOpener(mock_filesystem, "") as opener:
        assert [
            opener.open("a.zip", member_index).read()
            for member_index in range(len(FILES))
        ] == list(FILES.values())
    assert mock_file.read.call_count == 1
