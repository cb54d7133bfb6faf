from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from fleetlens.operators import calendars, device_activity, overloads
from fleetlens.operators.coverage import ATTENTION_STATUSES, COVERAGE_STATUSES
from fleetlens.operators.membership import ROOT_COLLECTION
from fleetlens.plans.deployments.jobs import deployment_coverage_run
from fleetlens.plans.health import jobs
from tests import models
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    log_lines,
    read_published_table,
    rows,
    read_stored_rows,
    table,
    trace_line,
    write_fleet,
)

WINDOWS_SCHEMA = """
    machine_id BIGINT, window_type INT, start_time TIMESTAMP, duration_minutes INT, recurrence STRING, period INT,
    week_day INT, week_order INT, month_day INT
"""


def test_overload_episode_spans_midnight_and_ends_at_next_normal_poll(spark):
    def at_hour(offset: float):
        return at("2025-02-01 22:00") + timedelta(hours=offset)

    thread_counts = [10, 250, 300, None, 200]
    polls = [
        {"poll_id": n, "server_id": 1, "polled_at": at_hour(n), "threads": threads}
        for n, threads in enumerate(thread_counts)
    ]
    servers_df = table(spark, "site_servers", [{"server_id": 1, "server_name": "MP1"}])
    episodes_df = overloads.detect_overload_episodes(
        table(spark, "server_polls", polls * 2), servers_df
    )
    client_requests = [
        (0.5, "a"),
        (1, "c"),
        (2, "b"),
        (2.5, None),
        (2.6, None),
        (3, "a"),
        (900, "z"),
    ]
    request_rows = [
        ("mp1", at_hour(offset), client, "/x") for offset, client in client_requests
    ]
    requests_df = spark.createDataFrame(
        request_rows, ["host", "ts", "client_ip", "uri"]
    )
    columns = (
        "first_poll_id",
        "ended",
        "polls",
        "peak_threads",
        "requests",
        "clients",
        "top_client",
    )
    expected = [(1, at_hour(3), 2, 300, 4, 2, "b"), (4, None, 1, 200, 1, 1, "z")]
    assert rows(overloads.with_traffic(episodes_df, requests_df), *columns) == expected


def test_health_verdicts_remediation_lists_and_timeline_for_small_site(spark, tmp_path):
    now = at("2025-03-01")
    addresses = {2: ["shared"], 3: ["shared", "own"], 4: ["own"]}
    devices = [
        {
            "machine_id": n,
            "name": f" pc{n}",
            "is_client": n > 1,
            "obsolete": n == 4,
            "ip_addresses": addresses.get(n),
        }
        for n in range(1, 7)
    ]
    age_hours = {2: -1, 5: 168, 6: 169}
    hardware = [
        {"machine_id": n, "time_key": now - timedelta(hours=age)}
        for n, age in age_hours.items()
    ]
    web_lines = [
        "#Fields: date time c-ip sc-status",
        "2025-02-28 10:00:00 shared 200",
        "2025-02-28 10:00:00 own 302",
    ]
    log_rows = log_lines("w", web_lines, "web") + log_lines(
        "t", [trace_line("m", "10:00:00.000-90")], "trace", host="Pc1"
    )
    messages = [
        {
            "record_id": 7,
            "kind": "state",
            "machine_id": 1,
            "ts": at("2025-02-25 11:00"),
            "state_id": 2,
        }
    ] * 2
    tables = {
        "hardware_inventory": hardware,
        "site_messages": messages,
        "deployment_results": [],
    }
    data_dir = write_fleet(
        tmp_path / "in", devices=devices, log_lines=log_rows, **tables
    )

    report_df = jobs.client_health_run(spark, data_dir, str(tmp_path))
    assert rows(report_df.filter("verdict = 'HEALTHY'"), "name") == [(" pc5",)]
    remediation_lists = {
        "install_agent": [1],
        "repair_agent": [2, 6],
        "resend_inventory": [3],
    }
    for name, machine_ids in remediation_lists.items():
        assert rows(
            read_published_table(spark, tmp_path / "client_health", name), "machine_id"
        ) == [*zip(machine_ids)]
    assert rows(jobs.device_timeline(spark, data_dir)) == [
        ("PC1", 1, at("2025-02-25 11:00"), "state", "7", 2, None),
        ("PC1", 2, at("2025-02-25 11:30"), "trace", "t:1", 1, "m"),
    ]


@pytest.mark.parametrize("flood, busy", [(0, []), (1000, [("PC1",), ("ÄPFEL",)])])
def test_timeline_uses_global_sort_only_for_skewed_machines(
    spark, tmp_path, monkeypatch, flood, busy
):
    def numbered_spy(events_df, *args):
        globally_sorted.extend(rows(events_df.select("machine").distinct()))
        return original_numbered(events_df, *args)

    # Synthetic data with shared, blank and missing names, tied timestamps, nulls and duplicate rows.
    names = [
        "pc1",
        " PC1",
        "pc2",
        "Pc2 ",
        " ",
        None,
        "äpfel",
        *(f"quiet{n}" for n in range(300)),
    ]
    devices = [{"machine_id": n, "name": name} for n, name in enumerate(names)]
    sender_ids = [*range(len(names) + 1), None, *[0, 6] * flood]
    noon = at("2025-02-25 12:00")
    messages = [
        {"record_id": n, "kind": "status", "machine_id": sender_id, "ts": noon}
        for n, sender_id in enumerate(sender_ids)
    ]
    results = [
        {
            "machine_id": n,
            "assignment_id": "a",
            "ci_id": 1,
            "last_message_time": time,
            "state": state,
        }
        for n in range(7)
        for time, state in [(noon, 1000), (noon, None), (None, 1000)]
    ]
    log_rows = log_lines("t", [trace_line("m")], "trace", host="pc3")
    tables = {
        "site_messages": messages * 2,
        "deployment_results": results * 2,
        "log_lines": log_rows * 2,
    }
    data_dir = write_fleet(tmp_path, devices=devices, **tables)

    globally_sorted = []
    original_numbered = device_activity.numbered
    monkeypatch.setattr(device_activity, "numbered", numbered_spy)
    timeline_df = jobs.device_timeline(spark, data_dir)
    assert_same_rows(timeline_df, run_reference_query("device_timeline", data_dir))
    assert globally_sorted == busy and dict(timeline_df.dtypes)["seq"] == "bigint"


def test_open_intervals_for_all_recurrence_types_in_leap_february(spark):
    cases = {
        ("2024-01-31 23:00", 120, "NONE", None, None, None, None): ["01 00:00"],
        ("1970-01-01 00:00", 5, "INTERVAL", 5, None, None, None): ["01 00:00"],
        ("2024-01-02 06:00", 60, "INTERVAL", 20 * 1440, None, None, None): ["11 06:00"],
        ("2024-02-07 08:00", 60, "WEEKLY", 2, 2, None, None): ["19 08:00"],
        ("2024-01-28 08:00", 7 * 1440, "WEEKLY", 1, 7, None, None): ["03 08:00"],
        ("2023-11-01 09:00", 60, "MONTHLY_WEEKDAY", 3, 5, 5, None): ["29 09:00"],
        ("2023-11-01 09:00", 60, "MONTHLY_WEEKDAY", 1, 6, 5, None): ["23 09:00"],
        ("2023-11-01 09:00", 60, "MONTHLY_WEEKDAY", 2, 5, 1, None): [],
        ("2020-01-01 22:00", 180, "MONTHLY_DATE", 1, None, None, 0): [
            "01 00:00",
            "29 22:00",
        ],
        ("2020-01-01 22:00", 60, "MONTHLY_DATE", 1, None, None, 30): [],
        ("2020-01-01 22:00", 60, "WEEKLY", 0, 1, None, None): [],
        ("2030-01-01 00:00", 60, "INTERVAL", 60, None, None, None): [],
    }
    windows_df = spark.createDataFrame(
        [(n, 1, at(start), *rule) for n, (start, *rule) in enumerate(cases)],
        WINDOWS_SCHEMA,
    )
    intervals = rows(
        calendars.compute_open_intervals(
            windows_df, at("2024-02-01"), at("2024-03-01")
        ),
        "machine_id",
        "opens",
        "closes",
    )
    expected = [
        (n, at(f"2024-02-{time}"))
        for n, times in enumerate(cases.values())
        for time in times
    ]
    assert [interval[:2] for interval in intervals] == expected
    assert [
        machine_id for machine_id, _, closes in intervals if closes == at("2024-03-01")
    ] == [1, 4, 8]


@pytest.mark.parametrize("fleet", ["small_fleet", "damaged_fleet", "empty_fleet"])
def test_coverage_matches_python_reference(spark, request, tmp_path, fleet):
    def classify_state(state: int | None) -> str:
        states_by_status = {
            "succeeded": range(1000, 1003),
            "failed": range(5000, 5011),
            "silent": [None],
        }
        return next(
            (status for status, states in states_by_status.items() if state in states),
            "other",
        )

    def recency_key(result: dict) -> tuple:
        return (
            result["last_message_time"] or at("0001-01-01"),
            result["received_at"],
            result["state"],
        )

    data_dir = request.getfixturevalue(fleet)
    collections = read_stored_rows(data_dir, "device_collections")
    devices = read_stored_rows(data_dir, "devices")
    members = models.collection_members(collections, devices, ROOT_COLLECTION)
    targets = defaultdict(list)
    for collection in collections:
        for assignment in filter(None, collection["assignments"] or []):
            targets[assignment["assignment_id"]].append(
                (assignment["application_name"], members[collection["collection_id"]])
            )
    valid_ids = {device["machine_id"] for device in devices if device["is_valid"]}
    latest_states = defaultdict(dict)
    results = [
        result
        for result in read_stored_rows(data_dir, "deployment_results")
        if result["state"] is not None
    ]
    for result in sorted(results, key=recency_key):
        latest_states[result["assignment_id"]][result["machine_id"]] = result["state"]

    expected, expected_exceptions = [], []
    for assignment_id in sorted(targets.keys() - {None}):
        app_names, member_sets = zip(*targets[assignment_id], strict=True)
        row_prefix = (
            assignment_id,
            min(set(app_names) - {None}, default=None),
            None not in member_sets,
        )
        if None in member_sets:
            expected.append((*row_prefix, *[None] * 6))
            continue
        targeted = {
            machine_id: classify_state(latest_states[assignment_id].get(machine_id))
            for machine_id in valid_ids & set().union(*member_sets)
        }
        statuses = (
            dict.fromkeys(valid_ids & latest_states[assignment_id].keys(), "untargeted")
            | targeted
        )
        counts = Counter(statuses.values())
        expected.append(
            (
                *row_prefix,
                len(targeted),
                *(counts[status] for status in COVERAGE_STATUSES),
            )
        )
        expected_exceptions += [
            (assignment_id, *item)
            for item in sorted(statuses.items())
            if item[1] in ATTENTION_STATUSES
        ]
    assert rows(deployment_coverage_run(spark, data_dir, str(tmp_path))) == expected
    assert (
        rows(
            read_published_table(
                spark, tmp_path / "deployment_coverage", "exceptions"
            ).drop("state")
        )
        == expected_exceptions
    )
