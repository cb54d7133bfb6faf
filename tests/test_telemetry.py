from collections import Counter
from datetime import date

import pytest

from fleetlens.operators import messages, servers
from fleetlens.operators.corrections import apply_corrections
from fleetlens.plans.telemetry import jobs
from fleetlens.sources.parameters import literal_table
from fleetlens.sources.tables import read_table
from fleetlens.sources.versions import current_version
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    run_reference_query,
    read_published_table,
    rows,
    read_stored_rows,
    table,
    write_fleet,
)


def polls(*overrides: dict) -> list[dict]:
    defaults = {
        "server_id": 1,
        "polled_at": at("2025-02-01"),
        "received_at": at("2025-02-01"),
    }
    return [
        {"poll_id": poll_id, **defaults, **override}
        for poll_id, override in enumerate(overrides)
    ]


def feed(*overrides: dict) -> list[dict]:
    return [
        {"record_id": n, "kind": "status", "received_at": at("2025-02-01"), **override}
        for n, override in enumerate(overrides)
    ]


def test_server_names_are_normalized(spark):
    names = ["mp1", "MP1 ", "", " ", None]
    devices_df = table(
        spark,
        "devices",
        [{"machine_id": n, "last_server_name": name} for n, name in enumerate(names)],
    )
    assert rows(servers.count_clients_per_server(devices_df)) == [("MP1", 2)]


def test_cutoff_applies_to_hourly_window_start(spark):
    poll_rows = polls(
        *[
            {"polled_at": at(f"2025-01-30 {time}"), "internet": 5}
            for time in ("00:45", "01:05", "01:59")
        ]
    )
    hourly_df = servers.sum_hourly_online_clients(
        table(spark, "server_polls", poll_rows * 2), at("2025-03-01 00:30")
    )
    assert rows(hourly_df) == [(at("2025-01-30 01:00"), 10, None, None)]


def test_backlog_counts_files_by_case_insensitive_directory(spark):
    files = [
        {"directory": "B"},
        {"directory": "a", "is_dir": True},
        None,
        {"directory": "b"},
        {"directory": "c"},
        {},
    ]
    polls_df = table(
        spark, "server_polls", polls({"files": files}, {"files": []}, {}) * 2
    )
    assert rows(
        servers.count_backlog_by_directory(polls_df), "directory", "file_count"
    ) == [(None, 2), ("b", 2), ("c", 1)]


def test_connection_counts_match_exact_local_port(spark):
    connections = [
        {"local_address": address, "state": "ESTABLISHED"}
        for address in ("a:80", "[::1]:80", "a:8080", "a:180")
    ]
    polls_df = table(
        spark,
        "server_polls",
        polls({"connections": [*connections, {"local_address": "a:80"}]}, {}),
    )
    assert rows(servers.count_connections_by_port(polls_df), "port", "established") == [
        (80, 2),
        (8530, 0),
    ]


def test_fragmentation_thresholds_and_order(spark, tmp_path):
    stats = [
        {"index_name": "i", "fragmentation": percent}
        for percent in (5.0, 29.9, 30.0, 5.1, float("nan"), None)
    ]
    poll_rows = polls(
        {"index_stats": [{"index_name": "old", "fragmentation": 99.0}]},
        {"index_stats": stats},
        {},
    )
    data_dir = write_fleet(tmp_path / "in", server_polls=poll_rows)
    jobs.index_fragmentation_report(spark, data_dir, str(tmp_path))
    report_rows = read_stored_rows(
        current_version(spark, f"{tmp_path}/index_fragmentation_report"), "report"
    )
    maintenance_actions = [(row["fragmentation"], row["action"]) for row in report_rows]
    assert maintenance_actions == [
        (30.0, "REBUILD"),
        (29.9, "REORGANIZE"),
        (5.1, "REORGANIZE"),
    ]
    assert (
        rows(
            jobs.index_fragmentation_report(spark, data_dir, low=10, high=20), "action"
        )
        == [("REBUILD",)] * 2
    )
    with pytest.raises(ValueError):
        jobs.index_fragmentation_report(spark, data_dir, low=20, high=10)


def test_status_message_counts_exclude_cutoff_date(spark):
    messages_df = table(
        spark,
        "site_messages",
        feed({"ts": at("2025-02-14 23:59:59")}, {"ts": at("2025-02-15")}, {}) * 2,
    )
    assert rows(
        messages.count_status_messages_since(messages_df, date(2025, 2, 14))
    ) == [(None, 1), (date(2025, 2, 15), 1)]
    assert rows(
        messages.count_status_messages_since(messages_df, date(2025, 2, 15))
    ) == [(None, 0)]


def test_message_id_matching_joins_on_count_and_flags_ambiguous_matches(spark):
    id_pairs = [(1, 10)] * 4 + [(2, 20), (3, 20), (4, 40)]
    messages_df = table(
        spark,
        "site_messages",
        feed(
            *[
                {"message_id": message_id, "raw_id": raw_id}
                for message_id, raw_id in id_pairs
            ]
        ),
    )
    assert rows(
        messages.match_message_ids(messages_df, count=3),
        "message_id",
        "raw_id",
        "ambiguous",
    ) == [
        (None, 20, False),
        (1, 10, False),
        (2, 40, True),
        (3, 40, True),
    ]


def assert_within_sketch_bounds(
    sketch_rows: list[tuple], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    estimates = {
        (machine_id, message_id): estimate
        for machine_id, message_id, estimate in sketch_rows
    }
    assert len(estimates) == len(sketch_rows)
    assert {
        pair for pair, count in exact_counts.items() if count > 0.002 * total
    } <= estimates.keys()
    assert all(
        exact_counts[pair] >= 0.001 * total >= abs(estimate - exact_counts[pair])
        for pair, estimate in estimates.items()
    )


@pytest.mark.parametrize("fleet", ["large_fleet", "damaged_fleet", "empty_fleet"])
def test_noisy_sender_estimates_are_within_error_bounds(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    pairs = [
        (row["machine_id"], row["message_id"])
        for row in run_reference_query("status_messages", data_dir).to_pylist()
    ]
    exact_counts = Counter(pair for pair in pairs if None not in pair)
    assert_within_sketch_bounds(
        rows(jobs.approx_noisy_senders(spark, data_dir)), exact_counts
    )


def test_noisy_senders_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    def get_machine_id(record_id: int) -> int:
        return (
            -1 if record_id % 499 == 0 else -2 if record_id % 1001 == 0 else record_id
        )

    messages_df = spark.range(300_000).selectExpr(
        "id AS record_id",
        "'status' AS kind",
        "CASE WHEN id % 499 = 0 THEN -1 WHEN id % 1001 = 0 THEN -2 ELSE id END AS machine_id",
        "-7 AS message_id",
    )
    actual = rows(messages.find_noisy_senders(messages_df))
    assert [row[:2] for row in actual] == [(-1, -7)]
    assert_within_sketch_bounds(
        actual, Counter((get_machine_id(record_id), -7) for record_id in range(300_000))
    )


def test_reset_modifies_only_target_servers(spark, tmp_path):
    counters = {"errors": 2, "in_progress": 3, "installed": 4, "total": 9}
    server_rows = [
        {
            "server_id": n,
            "server_name": f"dp{n}",
            "site_code": "FLT",
            "dp_summary": counters,
        }
        for n in (1, 2, 3)
    ]
    message_rows = feed(
        {"kind": "dp_status", "dp_path": r"\\DP1.example.test\ and \\dp2.example.test"},
        {"kind": "dp_message", "server_id": 1},
        {"kind": "dp_status", "dp_path": r"\\dp1xexample"},
        {"kind": "dp_status"},
        {"kind": "dp_message", "server_id": 3},
        {"kind": "status", "server_id": 1, "dp_path": "dp1.example"},
    )
    data_dir = write_fleet(
        tmp_path / "in", site_servers=server_rows, site_messages=message_rows * 2
    )
    report_df = jobs.distribution_status_reset(
        spark, data_dir, str(tmp_path), targets={1: "dp1.Example", 2: "DP2"}
    )

    assert rows(report_df) == [
        (1, True, 0, 0, 9, 9, 1, 1),
        (2, True, 0, 0, 9, 9, 1, 0),
        (3, False, 2, 3, 4, 9, 0, 0),
    ]
    version_dir = current_version(spark, f"{tmp_path}/distribution_status_reset")
    reset_counters = {"errors": 0, "in_progress": 0, "installed": 9, "total": 9}
    expected = [
        {**server_rows[0], "dp_summary": reset_counters},
        {**server_rows[1], "dp_summary": reset_counters},
        server_rows[2],
    ]
    assert_same_rows(
        read_table(spark, version_dir, "site_servers"),
        table(spark, "site_servers", expected),
    )
    assert_same_rows(
        read_table(spark, version_dir, "site_messages"),
        table(spark, "site_messages", message_rows[2:] * 2),
    )


@pytest.mark.parametrize("fragment", ["", " ", None])
def test_reset_rejects_empty_name_fragment(spark, tiny_fleet, tmp_path, fragment):
    with pytest.raises(ValueError, match="empty name fragment"):
        jobs.distribution_status_reset(
            spark, tiny_fleet, str(tmp_path), targets={1: "dp1", 2: fragment}
        )
    assert not list(tmp_path.iterdir())


def test_corrections_apply_updates_and_deletes_and_preserve_unmatched_rows(spark):
    schema = "key INT, a INT, b INT"
    target_df = literal_table(
        spark, [(1, 1, 1), (2, 2, 2), (3, 3, 3), (None, 4, 4)], schema
    )

    def get_corrected_rows(*changes):
        return rows(
            apply_corrections(
                target_df,
                literal_table(spark, changes, f"{schema}, op STRING"),
                ["key"],
            )
        )

    changes = [
        (1, None, 9, "update"),
        (2, 7, 7, "Update"),
        (2, None, None, "delete"),
        (None, 0, None, "update"),
    ]
    assert get_corrected_rows(*changes, (5, 5, 5, "update")) == [
        (None, 0, 4),
        (1, 1, 9),
        (3, 3, 3),
    ]
    with pytest.raises(Exception, match="unknown op drop"):
        get_corrected_rows((1, None, None, "drop"))


SERVER = {
    "server_id": 1,
    "server_name": "mp1",
    "cloud_apps": [
        {"app_id": "a", "is_client_app": True, "source": 2},
        {"app_id": "a", "is_client_app": False, "source": 2},
        {"app_id": "b", "source": 2},
        None,
    ],
    "app_relations": [
        {"app_id": "a", "service_id": "s"},
        {"app_id": "b", "service_id": "t", "is_tombstoned": True},
    ],
    "cloud_services": [
        {"service_id": "s", "state": 0},
        {"service_id": "t", "state": 0, "name": "Idle"},
        None,
    ],
}
BARE_SERVERS = [
    {"server_id": 2, "server_name": "mp2"},
    {"server_id": 3, "server_name": "mp3", "cloud_apps": []},
]


def test_cleanup_publishes_updated_servers_table(spark, tmp_path):
    data_dir = write_fleet(tmp_path / "in", site_servers=[SERVER, *BARE_SERVERS])
    jobs.cloud_app_cleanup(spark, data_dir, str(tmp_path))
    apps = SERVER["cloud_apps"]
    services = SERVER["cloud_services"]
    expected_server = {
        **SERVER,
        "cloud_apps": [{**apps[0], "source": 1}, apps[1]],
        "cloud_services": [services[0], {**services[1], "state": 6}, {"state": 6}],
    }
    published_df = read_published_table(
        spark, tmp_path / "cloud_app_cleanup", "site_servers"
    )
    assert_same_rows(
        published_df, table(spark, "site_servers", [expected_server, *BARE_SERVERS])
    )


def test_cleanup_applies_custom_corrections(spark, tmp_path):
    changes = [
        (1, "app", "a", "delete", None),
        (1, "service", "s", "update", 3),
        (2, "app", "b", "delete", None),
    ]
    corrections_df = literal_table(
        spark,
        changes,
        "server_id BIGINT, entity STRING, entity_id STRING, op STRING, value BIGINT",
    )
    data_dir = write_fleet(tmp_path / "in", site_servers=[SERVER])
    report_df = jobs.cloud_app_cleanup(
        spark, data_dir, str(tmp_path), corrections=corrections_df
    )
    assert rows(
        report_df.filter("action != 'KEEP'"), "entity_id", "action", "new_value"
    ) == [
        ("a", "DELETE", None),
        ("a", "DELETE", None),
        ("s", "UPDATE", 3),
    ]
    published_df = read_published_table(
        spark, tmp_path / "cloud_app_cleanup", "site_servers"
    )
    assert collect_column(published_df, "cloud_apps.app_id", order="server_id") == [
        ("b", None)
    ]
    assert collect_column(published_df, "cloud_services.state", order="server_id") == [
        (3, 0, None)
    ]
