from fleetlens.operators import diagnostics, schedules
from fleetlens.plans.diagnostics import jobs
from tests.support import at, collect_column, read_published_table, rows, make_snapshots


def test_selects_latest_snapshot_and_breaks_ties_by_highest_id(spark):
    uploads = [
        (1, "2025-02-02"),
        (2, "2025-02-02"),
        (2, "2025-02-02"),
        (3, "2025-02-01"),
    ]
    snapshots_df = make_snapshots(
        spark,
        *[
            {"machine_id": 1, "snapshot_id": n, "collected_at": at(day)}
            for n, day in uploads
        ]
    )
    assert rows(diagnostics.current_snapshots(snapshots_df), "snapshot_id") == [(2,)]


def test_decodes_schedule_tokens(spark):
    cases = {
        "14651D8010080000": (at("2024-01-05 03:05"), "00:02:00", "Once"),
        "B6DD2D9E2011E608": (
            at("2024-02-29 22:45"),
            "00:04:30",
            "Every 1 day, 6 hours, 15 minutes",
        ),
        "00223d80005f4000": (
            at("2024-03-02 01:00"),
            "01:00:00",
            "Every 2 weeks on Saturday",
        ),
        "7A9E4D8060231A00": (
            at("2024-04-30 20:30"),
            "00:12:00",
            "Every month on the last Tuesday",
        ),
        "EEFFCDBB00280C00": (
            at("2024-12-31 23:59"),
            "00:00:59",
            "Every 3 months on the last day",
        ),
        "FFFFFFFFFFFFFFFF": (None, "32:08:03", None),
        "1Z00000000080000": (None, None, None),
        "14651D801008000": (None, None, None),
    }
    windows = [
        {"window_id": token, "window_type": 4, "token": token} for token in cases
    ]
    business_hours = {
        "window_id": "skipped",
        "window_type": 6,
        "token": "14651D8010080000",
    }
    decoded_df = schedules.maintenance_windows(
        make_snapshots(spark, {"service_windows": [*windows, business_hours]})
    )
    descriptions = rows(
        schedules.describe_windows(decoded_df),
        "window_id",
        "start_time",
        "duration",
        "schedule",
    )
    assert {row[0]: row[1:] for row in descriptions} == cases


def test_decodes_working_days_bitmask(spark):
    cases = {
        62: "Monday Tuesday Wednesday Thursday Friday",
        65: "Sunday Saturday",
        0: "",
        128: None,
        -1: None,
        None: None,
    }
    business_hours_df = schedules.business_hours(
        make_snapshots(
            spark, *[{"working_hours": {"day_mask": mask}} for mask in cases]
        )
    )
    assert collect_column(business_hours_df, "working_days") == list(cases.values())


def test_parses_firewall_state_two_lines_below_profile_header(spark):
    firewall_output = "DOMAIN profile:\r\n----\r\nState   ON  \r\nPrivate Profile\n\n \nPublic Profile Settings\n----"
    states_df = diagnostics.firewall_states(
        make_snapshots(spark, {"firewall_output": firewall_output}, {})
    )
    assert rows(states_df) == [(1, "ON", None, None), (2, None, None, None)]


def test_resolve_macs_returns_row_for_every_device(spark):
    adapters = [{"mac": "m1", "ips": ["b", "a"]}, {"mac": "m2", "ips": ["b"]}, None]
    snapshots_df = make_snapshots(
        spark,
        {"reachable": True, "resolved_ips": ["a", "b"], "adapters": adapters},
        {"reachable": True, "resolved_ips": ["c"], "adapters": adapters},
        {"reachable": None, "resolved_ips": ["a"], "adapters": adapters},
    )
    resolved_rows = rows(diagnostics.resolve_macs(snapshots_df).drop("machine_name"))
    assert resolved_rows == [
        (1, True, "a", "m1"),
        (2, True, "c", None),
        (3, False, None, None),
    ]


def test_gateway_matching_is_case_sensitive_and_filters_by_type(spark):
    candidates = [
        {"url": "gw/x/72", "type": "Internet"},
        {"url": "GW/x/1", "type": "Internet"},
        {"url": "gw"},
    ]
    snapshots_df = make_snapshots(
        spark, {"facts": {"gateways": ";gw;other"}, "server_candidates": candidates}
    )
    assert collect_column(diagnostics.match_gateways(snapshots_df), "role_id") == [
        "72",
        "gw",
    ]
    assert collect_column(
        diagnostics.match_gateways(snapshots_df, "internet"), "role_id"
    ) == ["72"]


def test_report_writes_all_sections_and_index_matches_row_counts(
    spark, tiny_fleet, damaged_fleet, tmp_path
):
    jobs.diagnostic_report_run(spark, tiny_fleet, str(tmp_path))
    index_pdf = jobs.diagnostic_report_run(
        spark, damaged_fleet, str(tmp_path)
    ).toPandas()
    row_counts = {
        section: read_published_table(
            spark, tmp_path / "diagnostic_report", section
        ).count()
        for section in (*jobs.COUNTED_SECTIONS, *jobs.OTHER_SECTIONS, "index")
    }
    assert all(
        row_counts[section] == index_pdf[section].sum() > 0
        for section in jobs.COUNTED_SECTIONS
    )
    assert (
        row_counts["index"]
        == row_counts["business_hours"]
        == row_counts["firewall_states"]
        == len(index_pdf)
    )
    assert row_counts["device_profiles"] >= len(index_pdf)
