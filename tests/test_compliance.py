import csv
import io

import pytest

from fleetlens.operators import compliance
from fleetlens.plans.compliance import jobs
from fleetlens.sources.baselines import BASELINES, build_baseline_table
from fleetlens.sources.versions import current_version
from tests.support import (
    collect_column,
    run_reference_query,
    read_files_text,
    rows,
    make_snapshots,
)


def registry(*entries: tuple) -> dict:
    return {
        "registry": [
            dict(zip(("path", "name", "value"), entry, strict=True))
            for entry in entries
        ]
    }


def test_detects_pending_reboot_signals(spark):
    cases = [
        ({"build": 6001}, (False, False, False, False, None, None, False, None)),
        (
            {"build": 6000, "servicing_keys": ["RebootPending"]},
            (None, False, False, False, None, None, False, None),
        ),
        (
            {"update_keys": [None, "rebootrequired"]},
            (None, True, False, False, None, None, True, None),
        ),
        (
            {"active_name": "pc", "agent": {}},
            (None, False, True, False, None, False, True, None),
        ),
        (
            {"pending_renames": ["a", None, ""]},
            (None, False, False, True, "a;", None, True, None),
        ),
        (
            {"agent": {"soft": True}},
            (None, False, False, False, None, True, True, None),
        ),
        ({"agent": {"hard": True}, "error": "timed out"}, (*[None] * 7, "timed out")),
        (None, (*[None] * 7, "not collected")),
    ]
    report_df = compliance.pending_reboots(
        make_snapshots(spark, *[{"reboot": reboot} for reboot, _ in cases])
    )
    assert [row[2:] for row in rows(report_df)] == [expected for _, expected in cases]


def test_rerun_overwrites_reboot_report_and_appends_to_error_log(
    spark, small_fleet, tmp_path
):
    for _ in range(2):
        report_df = jobs.pending_reboot_report(spark, small_fleet, str(tmp_path))
    written_rows = csv.DictReader(
        io.StringIO(
            read_files_text(current_version(spark, f"{tmp_path}/pending_reboots"))
        )
    )
    assert sorted(int(row["machine_id"]) for row in written_rows) == collect_column(
        report_df.filter("error IS NULL"), "machine_id"
    )
    failures = rows(report_df.filter("error IS NOT NULL"), "computer", "error")
    logged_errors = csv.reader(
        io.StringIO(read_files_text(tmp_path / "pending_reboot_errors"))
    )
    assert failures and sorted(map(tuple, logged_errors)) == sorted(failures * 2)


def test_only_machine_certificate_without_user_copy_is_noncompliant(spark):
    def make_certificates(*scopes):
        return {
            "certificates": [
                {"scope": scope, "store": "ROOT", "serial": "AB"} for scope in scopes
            ]
        }

    snapshots_df = make_snapshots(
        spark,
        {},
        make_certificates("machine"),
        make_certificates("User"),
        make_certificates("machine", "user", "user"),
    )
    assert [
        row[1:] for row in rows(compliance.certificate_compliance(snapshots_df, "ab"))
    ] == [
        (0, 0, True, False),
        (1, 0, False, False),
        (0, 1, True, False),
        (1, 2, True, True),
    ]


@pytest.mark.parametrize(
    ("pattern", "found"),
    [("ab*", ["AB1", "ab_"]), ("?B1", ["AB1"]), ("ab_", ["ab_"]), ("%", [])],
)
def test_certificate_inventory_filters_by_thumbprint_pattern(spark, pattern, found):
    certificates = [
        {"scope": "machine", "store": "My", "thumbprint": thumbprint}
        for thumbprint in ("AB1", "ab_", "cab1", None)
    ]
    inventory_df = compliance.certificate_inventory(
        make_snapshots(spark, {"certificates": certificates}), thumbprint=pattern
    )
    assert collect_column(inventory_df, "thumbprint") == found


def test_tls_readiness_compares_os_versions_numerically(spark):
    cases = {
        "10.0": "NOT_NEEDED",
        "6.3": "NOT_NEEDED",
        "6.2.9200": "READY",
        "6": "UNKNOWN",
        "6.3\n": "UNKNOWN",
    }
    devices = [
        {"facts": {"os_version": version}, "hotfixes": [{"hotfix_id": "kb3140245"}]}
        for version in cases
    ]
    unpatched_device = {"facts": {"os_version": "6.1"}, "cipher_suites": ["b", None]}
    report_df = compliance.check_tls_readiness(
        make_snapshots(spark, *devices, unpatched_device),
        required_suites=["C", "B", "A"],
    )
    assert collect_column(report_df, "status") == [*cases.values(), "HOTFIX_MISSING"]
    assert collect_column(report_df, "missing_ciphers")[-2:] == ["C;B;A", "C;A"]


def test_config_drift_flags_different_and_missing_settings(spark):
    snapshots_df = make_snapshots(
        spark,
        registry((r"hklm:\a", "ON", "1"), (r"HKLM:\A", "Mode", "fast")),
        registry(
            (r"HKLM:\A", "On", "1"),
            (r"HKLM:\A", "on", "3"),
            (r"HKLM:\A", "On", "2"),
            (r"HKLM:\A", "Mode", None),
        ),
        {},
    )
    baseline_df = build_baseline_table(
        spark, [(r"HKLM:\A", "On", "1"), (r"HKLM:\A", "Mode", "Fast")]
    )
    assert rows(compliance.detect_config_drift(snapshots_df, baseline_df)) == [
        (1, 1, "OK", None),
        (1, 2, "DIFFERENT", "fast"),
        (2, 1, "DIFFERENT", "2"),
        (2, 2, "DIFFERENT", None),
        (3, 1, "MISSING", None),
        (3, 2, "MISSING", None),
    ]


@pytest.mark.parametrize("name", BASELINES)
def test_device_matching_baseline_has_no_drift(spark, name):
    drift_df = compliance.detect_config_drift(
        make_snapshots(spark, registry(*BASELINES[name])),
        build_baseline_table(spark, name),
    )
    assert collect_column(drift_df, "status") == ["OK"] * len(BASELINES[name])


def test_tls_fixes_list_settings_with_missing_or_mismatched_values(
    spark, damaged_fleet
):
    def get_registry_values(device: dict, path: str, name: str) -> set:
        entries = [
            entry
            for entry in device["registry"] or []
            if entry and entry["path"] and entry["name"]
        ]
        return {
            e["value"]
            for e in entries
            if (e["path"].lower(), e["name"].lower()) == (path.lower(), name.lower())
        }

    expected = [
        (device["machine_id"], path, name, value)
        for device in run_reference_query(
            "current_snapshots", damaged_fleet
        ).to_pylist()
        for path, name, value in BASELINES["tls"]
        if get_registry_values(device, path, name) != {value}
    ]
    assert rows(
        jobs.tls_registry_fixes(spark, damaged_fleet),
        "machine_id",
        "path",
        "name",
        "value",
    ) == sorted(expected)


def test_parses_host_and_port_from_update_server_url(spark):
    cases = {
        "http://Updates.example.test:8530/a:1": ("updates.example.test", 8530),
        "https://a//b:1": ("a", None),
        "http://:80": (None, 80),
        "http://a:1:2": ("a", None),
        "a:8530": (None, None),
        None: (None, None),
    }
    key = compliance.UPDATE_POLICY_KEY
    devices = [
        registry((key.upper(), "wuserver", url), (key, "WUServer", "http://second"))
        for url in cases
    ]
    sources = rows(compliance.get_update_sources(make_snapshots(spark, *devices, {})))
    assert {url: (host, port) for _, url, host, port in sources} == cases and len(
        sources
    ) == len(cases)


def test_enrollment_status_counts_distinct_direct_subkeys(spark):
    keys = [
        rf"{compliance.ENROLLMENTS_KEY}\{name}"
        for name in ("a", "A", "b", r"c\deeper", "")
    ]
    enrolled_device = registry(
        *[
            (key, compliance.DISCOVERY_URL_VALUE, "https://enroll.example.test")
            for key in keys
        ]
    )
    snapshots_df = make_snapshots(
        spark,
        {**enrolled_device, "join_output": " AzureAdPrt : YES\n"},
        {"join_output": "azureadprt : yes"},
        {},
    )
    status_df = compliance.get_enrollment_status(
        snapshots_df, "https://ENROLL.example.test"
    )
    assert rows(status_df) == [(1, 2, True), (2, 0, False), (3, 0, False)]
