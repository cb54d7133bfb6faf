import json
import re

from fleetlens.operators import readiness
from fleetlens.plans.compliance import jobs
from fleetlens.sources.versions import current_version
from tests.support import collect_column, read_files_text, rows, make_snapshots

GIB = 2**30
CAPABLE = {
    "collected": True,
    "os_disk_bytes": 256 * GIB,
    "memory_bytes": [4 * GIB, None, 4 * GIB],
    "tpm_present": True,
    "tpm_version": "2.0, 0, 1.59",
    "address_width": 64,
    "clock_mhz": 2400,
    "logical_cores": 8,
    "cpu_vendor": "GenuineIntel",
    "cpu_caption": "Family 6",
    "architecture": 9,
    "cpu_family": 6,
    "cpu_revision": 165 << 8,
    "secure_boot": "on",
}
CPU_EXCEPTION_DEVICE = {
    "cpu_name": "Core i7-7820HQ CPU @ 2.90GHz",
    "model": " Precision 5520 ",
    "cpu_revision": 158 << 8 | 9,
    "platform_id": 32,
}


def make_readiness_snapshots(spark, *overrides: dict):
    return make_snapshots(
        spark, *[{"readiness": {**CAPABLE, **override}} for override in overrides]
    )


def test_readiness_return_codes_and_reasons(spark):
    cases = [
        (
            {
                "os_disk_bytes": int(63.5 * GIB),
                "memory_bytes": [int(3.5 * GIB)],
                "secure_boot": "OFF",
            },
            0,
            "",
        ),
        ({"os_disk_bytes": int(63.5 * GIB) - 1}, 1, "Storage, "),
        ({"tpm_version": "1.2, 2, 3", "clock_mhz": 1000}, 1, "TPM, Processor, "),
        ({"tpm_version": " 1.5 "}, 0, ""),
        ({"tpm_version": "2e0"}, 1, "TPM, "),
        ({"secure_boot": "denied"}, -1, ""),
        ({"secure_boot": None, "memory_bytes": [2 * GIB]}, 1, "Memory, "),
        ({"secure_boot": "unsupported"}, 1, "SecureBoot, "),
        ({"failed_probes": ["memory"], "memory_bytes": None}, -1, ""),
        ({"memory_bytes": [2**63 - 1] * 3, "tpm_version": "9" * 400}, 0, ""),
        (CPU_EXCEPTION_DEVICE, 0, "Processor, "),
        ({**CPU_EXCEPTION_DEVICE, "collected": False}, -2, ""),
    ]
    results_df = readiness.hardware_readiness(
        make_readiness_snapshots(spark, *[case[0] for case in cases])
    )
    assert [
        row[1:]
        for row in rows(results_df, "machine_id", "return_code", "return_reason")
    ] == [c[1:] for c in cases]


def test_supported_processors(spark):
    amd = {"cpu_vendor": "authenticamd"}
    arm = {"cpu_vendor": "Qualcomm Technologies Inc", "architecture": 12}
    cases = [
        ({"cpu_revision": 85 << 8}, True),
        ({"cpu_revision": 94 << 8}, False),
        ({"cpu_revision": 94 << 8, "cpu_family": 5}, True),
        ({"cpu_revision": 142 << 8 | 9, "platform_id": 16}, True),
        ({"cpu_revision": 142 << 8 | 9}, False),
        ({"cpu_revision": None}, False),
        ({"architecture": 12}, False),
        ({"cpu_vendor": "GenuineIntel "}, False),
        ({**amd, "cpu_family": 23, "cpu_revision": 17 << 8}, False),
        ({**amd, "cpu_family": 23, "cpu_revision": 8 << 8}, True),
        ({**amd, "cpu_family": 22}, False),
        ({**arm, "cp4030": 2 << 20, "cpu_family": None}, True),
        ({**arm, "cp4030": 1 << 20 | 1 << 24}, False),
        ({**arm, "arm_atomics": True}, True),
    ]
    cpu_support_df = readiness.check_cpu_support(
        make_readiness_snapshots(spark, *[override for override, _ in cases])
    )
    assert collect_column(cpu_support_df, "supported") == [
        supported for _, supported in cases
    ]


def test_thresholds_are_configurable(spark):
    strict_thresholds = readiness.Thresholds(disk_gb=257, memory_gb=9, clock_mhz=2400)
    assert rows(
        readiness.run_readiness_checks(
            make_readiness_snapshots(spark, {}), strict_thresholds
        )
    ) == [(1, "FAIL", "FAIL", "PASS", "FAIL", "PASS")]


def test_log_text_explains_each_check(spark):
    failing_device = {
        "os_disk_bytes": None,
        "failed_probes": ["Memory", "Processor"],
        "tpm_present": False,
        "secure_boot": "x",
    }
    snapshots_df = make_readiness_snapshots(
        spark, {}, failing_device, CPU_EXCEPTION_DEVICE, {"collected": None}
    )
    capable_log, failing_log, cpu_exception_log, not_run_log = collect_column(
        readiness.hardware_readiness(snapshots_df), "logging"
    )
    assert capable_log == (
        "Storage: OSDiskSize=256GB. PASS; Memory: System_Memory=8GB. PASS; TPM: TPMVersion=2.0, 0, 1.59. PASS; "
        "Processor: {AddressWidth=64; MaxClockSpeed=2400; NumberOfLogicalCores=8; Manufacturer=GenuineIntel; "
        "Caption=Family 6; }. PASS; SecureBoot: Capable. PASS; "
    )
    assert failing_log == (
        "Storage: Storage is null. FAIL; Memory: System_Memory=Undetermined. UNDETERMINED; "
        "TPM: TPMVersion=False. FAIL; Processor: Processor=Undetermined. UNDETERMINED; "
        "SecureBoot: Undetermined. UNDETERMINED; "
    )
    assert cpu_exception_log.endswith(
        "PlatformId 32} Not supported, because it is of the older of two generations that share its model number. "
        "FAIL; SecureBoot: Capable. PASS; i7-7820hq CPU: Precision 5520. PASS; "
    )
    assert (
        not_run_log
        == "No check was run, because the device's readiness facts were not collected."
    )


def test_cpu_rejections_include_reason_and_details(spark):
    cpu_template = (
        "Manufacturer: {}, Architecture: {}, CPUFamily: 6, ProcessorRevision: 42240"
    )
    arm = {"architecture": 12, "cpu_vendor": readiness.QUALCOMM}
    shared_model = {"cpu_revision": 142 << 8 | 9}
    cases = [
        ({}, None, ""),
        ({"cpu_vendor": " "}, "NO_VENDOR", "Manufacturer is null or empty"),
        (
            {"architecture": None},
            "ARCHITECTURE",
            "Unsupported CPU category. " + cpu_template.format("GenuineIntel", ""),
        ),
        (
            {"architecture": 12},
            "VENDOR",
            "The processor isn't currently supported for Windows 11",
        ),
        (
            {"cpu_vendor": "Other"},
            "VENDOR",
            "Unsupported " + cpu_template.format("Other", 9),
        ),
        (arm, "ATOMICS", "Processor does not implement ARM v8.1 atomic instruction"),
        ({**arm, "arm_atomics": True}, None, ""),
        (shared_model, "PLATFORM", "PlatformId -1"),
        ({**shared_model, "platform_id": 16}, None, "PlatformId 16"),
        ({"cpu_revision": None}, "FAMILY", ""),
    ]
    snapshots_df = make_readiness_snapshots(
        spark,
        *[case[0] for case in cases],
        {"failed_probes": ["Processor"]},
        {"collected": False},
    )
    actual = rows(readiness.get_cpu_rejection_reasons(snapshots_df))
    assert [
        (reason, details.split("Caption=Family 6; ")[1])
        for _, reason, details in actual
    ] == [(reason, note + "}") for _, reason, note in cases]


def test_log_text_matches_check_results_for_all_devices(spark, damaged_fleet):
    logged_statuses = {
        machine_id: tuple(re.findall(r"\. (PASS|FAIL|UNDETERMINED); ", text)[:5])
        or (None,) * 5
        for machine_id, text in rows(
            jobs.readiness_log_text(spark, damaged_fleet), "machine_id", "logging"
        )
    }
    assert logged_statuses == {
        row[0]: row[1:] for row in rows(jobs.readiness_checks(spark, damaged_fleet))
    }


def test_readiness_results_are_written_as_compact_json(spark, tiny_fleet, tmp_path):
    results_df = jobs.hardware_readiness(spark, tiny_fleet, str(tmp_path))
    lines = read_files_text(
        current_version(spark, f"{tmp_path}/hardware_readiness")
    ).splitlines()
    documents = [json.loads(line) for line in lines]
    assert lines == [
        json.dumps(document, separators=(",", ":"), ensure_ascii=False)
        for document in documents
    ]
    written_rows = [
        (d["machineId"], d["returnCode"], d["returnResult"], d["returnReason"])
        for d in documents
    ]
    assert sorted(written_rows) == rows(results_df.drop("overridden"))
