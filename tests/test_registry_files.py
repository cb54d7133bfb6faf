"""All registry files in these tests are synthetic, including the malformed and truncated ones."""

import codecs
import re
from collections import defaultdict
from contextlib import ExitStack
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from fleetlens.operators.registry_files import EXPORT_HEADER, parse_exports
from fleetlens.plans.registry_files import jobs
from fleetlens.sources.sizing import TASK_SIZE_SETTINGS, halved_tasks
from tests.support import (
    at,
    configured,
    get_physical_plan,
    rows,
    read_stored_rows,
    table,
    write_files,
    write_fleet,
    make_zip,
)

STRING = r'"((?:[^"\\]|\\["\\])*)"'
HEX = "[0-9a-fA-F]"
ENTRY_PATTERN = re.compile(
    rf"(?:@|{STRING})=(?:{STRING}|dword:({HEX}{{8}})|(hex|hex\({HEX}\)):({HEX}{{2}}(?:,{HEX}{{2}})*|))"
)


def reference_registry_values(content: bytes | None) -> list[tuple]:
    """Parse a registry export line by line into (line_no, path, name, value_type, value, error) tuples."""
    try:
        text = content.decode(
            "utf-16" if content[:2] in (codecs.BOM_LE, codecs.BOM_BE) else "utf-8-sig"
        )
    except (AttributeError, UnicodeDecodeError):
        return [(0, None, None, None, None, "UNREADABLE")]
    records = []
    path = None
    lines = enumerate(re.split("\r?\n", text), start=1)
    for line_no, line in lines:
        while line.endswith(",\\") and (continuation := next(lines, None)):
            line = line[:-1] + continuation[1].lstrip(" ")
        if line.startswith("["):
            path = line[1:-1] if line.endswith("]") else ""
            for hive, drive in (
                ("hkey_local_machine", "HKLM:"),
                ("hkey_current_user", "HKCU:"),
            ):
                path = (
                    drive + path[len(hive) :]
                    if path.split("\\")[0].lower() == hive
                    else path
                )
        if (
            line in ("", EXPORT_HEADER)
            or line.startswith(";")
            or line.startswith("[")
            and path
        ):
            continue
        if not (entry := ENTRY_PATTERN.fullmatch(line)) or not path:
            records.append(
                (line_no, None, None, None, None, "NO_KEY" if entry else "MALFORMED")
            )
            continue
        name, string, dword, hex_type, hex_bytes = (
            group and re.sub(r"\\(.)", r"\1", group) for group in entry.groups()
        )
        typed_value = (
            (hex_type.lower(), hex_bytes.lower().replace(",", ""))
            if hex_type
            else ("string", string)
        )
        records.append(
            (
                line_no,
                path,
                name or "",
                *(("dword", str(int(dword, 16))) if dword else typed_value),
                None,
            )
        )
    return records


def reference_registry_changes(values: set[tuple], snapshots: list[dict]) -> set[tuple]:
    files_by_snapshot = defaultdict(lambda: defaultdict(dict))
    snapshots_by_machine = defaultdict(set)
    for _, _, snapshot, file, path, name, value_type, value, error in sorted(
        values, key=lambda row: row[:2]
    ):
        files_by_snapshot[snapshot][file][
            None if error else (path.lower(), name.lower())
        ] = (value_type, value)
    for snapshot in snapshots:
        snapshots_by_machine[snapshot["machine_id"]].add(
            (snapshot["collected_at"], snapshot["snapshot_id"])
        )
    changes, missing = set(), (None, None)
    for machine_id, history in snapshots_by_machine.items():
        for (_, previous_id), (_, current_id) in pairwise(sorted(history)):
            for file in (
                files_by_snapshot[previous_id].keys()
                & files_by_snapshot[current_id].keys()
            ):
                settings = (
                    files_by_snapshot[previous_id][file].keys()
                    | files_by_snapshot[current_id][file].keys()
                )
                for setting in () if None in settings else settings:
                    old = files_by_snapshot[previous_id][file].get(setting, missing)
                    new = files_by_snapshot[current_id][file].get(setting, missing)
                    change_type = (
                        "ADDED"
                        if old == missing
                        else "REMOVED" if new == missing else "CHANGED"
                    )
                    if old != new:
                        changes.add(
                            (
                                machine_id,
                                current_id,
                                previous_id,
                                file,
                                *setting,
                                change_type,
                                *old,
                                *new,
                            )
                        )
    return changes


def test_parses_entries_in_all_supported_encodings(spark):
    lines = [
        EXPORT_HEADER,
        '"early"="x"',
        r"[hkey_Local_Machine\Soft]]",
        r'"a\"=\\"="😀:\\n"',
        "@=hex(B):0A,\\",
        "   ff",
        "; remark",
        '"n"=dword:FFFFFFFF',
        '""=hex:',
        '"n"=DWORD:00000001',
        r'"bad"="\n"',
        "[cut off",
        '"late"="x"',
    ]
    text_with_bom = "\N{BYTE ORDER MARK}" + "\r\n".join(lines)
    contents = [
        *(
            text_with_bom.encode(encoding)
            for encoding in ("utf-16-le", "utf-16-be", "utf-8")
        ),
        "\n".join(lines).encode(),
    ]
    unreadable_contents = [
        None,
        contents[0][:-1],
        b"\xff\xfe\x3d\xd8",
        b"\xfe\xff\xde\x00\x00a",
        b"\xed\xa0\x80",
        b"\xff",
    ]
    exports = [
        {"export_id": n, "content": content}
        for n, content in enumerate([*contents, *unreadable_contents, b"", b"\xff\xfe"])
    ]
    expected = [
        (2, None, None, None, None, "NO_KEY"),
        (4, r"HKLM:\Soft]", 'a"=\\', "string", r"😀:\n", None),
        (5, r"HKLM:\Soft]", "", "hex(b)", "0aff", None),
        (8, r"HKLM:\Soft]", "n", "dword", "4294967295", None),
        (9, r"HKLM:\Soft]", "", "hex", "", None),
        *((line_no, None, None, None, None, "MALFORMED") for line_no in (10, 11, 12)),
        (13, None, None, None, None, "NO_KEY"),
    ]
    parsed_df = parse_exports(table(spark, "registry_exports", exports * 2))
    assert rows(
        parsed_df,
        "export_id",
        "line_no",
        "path",
        "name",
        "value_type",
        "value",
        "error",
    ) == [
        *((export_id, *row) for export_id in range(4) for row in expected),
        *(
            (export_id, 0, None, None, None, None, "UNREADABLE")
            for export_id in range(4, 10)
        ),
    ]


@pytest.mark.parametrize("fleet", ["small_fleet", "damaged_fleet", "empty_fleet"])
def test_jobs_match_reference_implementation(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    values = {
        (
            export["export_id"],
            line_no,
            export["snapshot_id"],
            export["file_name"],
            *rest,
        )
        for export in read_stored_rows(data_dir, "registry_exports")
        for line_no, *rest in reference_registry_values(export["content"])
    }
    changes = reference_registry_changes(
        values, read_stored_rows(data_dir, "device_snapshots")
    )
    for job, expected in (
        (jobs.registry_export_ingest, values),
        (jobs.registry_changes, changes),
    ):
        actual = rows(job(spark, data_dir))
        assert (
            len(actual) == len(expected)
            and set(actual) == expected
            and bool(actual) == (fleet != "empty_fleet")
        )


def test_initial_load_decodes_before_shuffle_and_deduplicates_by_export_id(
    spark, tmp_path, monkeypatch
):
    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    text = f'{EXPORT_HEADER}\r\n\r\n; a,\\\r\n b\r\n[K,\\\r\n  L]\r\n\r\n@=hex:0a,\\\r\n  0b\r\n\r\n"n"="v"'
    latest_snapshot_id = 1 << 20
    files = [
        (1, 3, b"old"),
        (1, None, b"old"),
        (1, latest_snapshot_id, text.encode("utf-16")),
        (2, None, None),
        (3, 3, b""),
    ]
    exports = [
        dict(zip(("export_id", "snapshot_id", "content"), file, strict=True))
        for file in files
    ]
    data_dir = write_fleet(tmp_path / "in", registry_exports=exports * 2)
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    for _ in range(2):
        ingested_df = jobs.registry_export_ingest(
            spark, data_dir, str(tmp_path / "out")
        )
        assert rows(
            ingested_df, "export_id", "snapshot_id", "line_no", "path", "value", "error"
        ) == [
            (1, latest_snapshot_id, 8, "K,L", "0a0b", None),
            (1, latest_snapshot_id, 11, "K,L", "v", None),
            (2, None, 0, None, None, "UNREADABLE"),
        ]
    after_shuffle, before_shuffle = plans[0].split("Exchange")
    assert "UTF-16" in before_shuffle and "UTF-16" not in after_shuffle


def test_overlapping_jobs_halve_task_size_once_and_restore_it_on_last_exit(spark):
    with configured(
        spark, dict.fromkeys(TASK_SIZE_SETTINGS, "2k")
    ), ExitStack() as first_job:
        first_job.enter_context(halved_tasks(spark))
        with halved_tasks(spark):
            first_job.close()
            assert set(map(spark.conf.get, TASK_SIZE_SETTINGS)) == {"1024"}
        assert set(map(spark.conf.get, TASK_SIZE_SETTINGS)) == {"2k"}


def test_bundle_ingest_matches_snapshots_quarantines_errors_and_is_idempotent(
    spark, tmp_path
):
    files = {
        "pc1-2025-02-01-10-30/_reg/.a.REG": '[K]\n"n"="v"\nstray,\\\n  line'.encode(
            "utf-16"
        ),
        "pc1-2025-02-01-10-30/notes.txt": b"not an export",
        "renamed/b.reg": b"\xff",
    }
    for name, content in files.items():
        (tmp_path / "bundles" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bundles" / name).write_bytes(content)
    snapshot = {
        "snapshot_id": 7,
        "machine_id": 1,
        "machine_name": "PC1",
        "collected_at": at("2025-02-01 10:30:15"),
    }
    data_dir = write_fleet(tmp_path / "in", device_snapshots=[snapshot])
    for _ in range(2):
        ingested_df = jobs.registry_export_ingest(
            spark, data_dir, str(tmp_path / "out"), bundle_root=str(tmp_path)
        )
    assert rows(
        ingested_df, "snapshot_id", "file_name", "line_no", "value", "error"
    ) == [
        (None, "b.reg", 0, None, "UNREADABLE"),
        (7, ".a.REG", 2, "v", None),
        (7, ".a.REG", 3, None, "MALFORMED"),
    ]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/out/registry_values/section=quarantine"
    )
    assert rows(quarantine_df, "raw_text", "raw_content") == [
        (None, b"\xff"),
        ("stray,\\\n  line", None),
    ]


def test_exports_are_detected_by_header_in_plain_and_zipped_bundles(
    spark, tiny_fleet, tmp_path
):
    text = f'{EXPORT_HEADER}\r\n[Key]\r\n"n"="v"\r\n'
    files = {
        "RegKey_Agent.txt": text.encode("utf-16"),
        "Saved/copy": text.encode(),
        "notes.txt": f"On {text}".encode(),
    }
    bundle_files = {
        f"bundles/PC1-2025-02-01-10-30/{name}": content
        for name, content in files.items()
    }
    root = write_files(
        tmp_path, bundle_files | {"PC2-2025-02-01-10-30.zip": make_zip(files)}
    )
    ingested_df = jobs.registry_export_ingest(spark, tiny_fleet, bundle_root=root)
    assert (
        rows(ingested_df, "file_name", "value")
        == [("RegKey_Agent.txt", "v")] * 2 + [("copy", "v")] * 2
    )
