from datetime import date

from fleetlens.operators import deployments
from fleetlens.plans.deployments import jobs
from fleetlens.sources.versions import current_version
from tests.support import (
    at,
    read_published_table,
    rows,
    read_stored_rows,
    table,
    write_fleet,
)


def result(
    machine_id: int, assignment_id: str, state: int | None, day: int = 1
) -> dict:
    timestamp = at(f"2025-02-{day:02d}")
    status_fields = {
        "state": state,
        "last_message_time": timestamp,
        "received_at": timestamp,
    }
    return {
        "machine_id": machine_id,
        "assignment_id": assignment_id,
        "ci_id": 1,
        **status_fields,
    }


def write_editor_fleet(data_dir) -> str:
    usage_records = [{"rule_name": "EDITOR ", "last_usage": at("2025-02-01")}]
    assignments = [
        {"assignment_id": "a", "application_name": "Editor"},
        {"assignment_id": "b", "application_name": "editor "},
    ]
    return write_fleet(
        data_dir,
        devices=[
            {
                "machine_id": 1,
                "name": "pc1",
                "is_valid": True,
                "metered_usage": usage_records,
            },
            {"machine_id": 2, "name": "pc2", "is_valid": True},
            {"machine_id": 3, "name": "pc3", "is_valid": True},
            {"machine_id": 4, "name": "pc4", "is_valid": None},
        ],
        device_collections=[
            {"collection_id": "C0", "name": "All"},
            {
                "collection_id": "C1",
                "name": "Writers",
                "assignments": assignments,
                "dependencies": [{"source_id": "C0", "relationship_type": 1}],
            },
        ],
        deployment_results=[
            result(1, "a", 5001, day=1),
            result(1, "a", 1000, day=4),
            result(1, "b", 1001, day=3),
            result(2, "a", 1000, day=2),
            result(2, "a", 1000, day=2),
            result(2, "a", None, day=9),
            result(3, "a", 1000, day=5),
            result(3, "a", 77, day=6),
            result(4, "a", 1000),
        ],
    )


def test_report_is_labelled_deduplicated_and_sorted_latest_first(spark, tmp_path):
    jobs.app_deployment_report(
        spark, write_editor_fleet(tmp_path / "in"), str(tmp_path), application="EDITOR"
    )
    written_rows = read_stored_rows(
        current_version(spark, f"{tmp_path}/app_deployment_report"), "report"
    )
    assert [(row["computer_name"], row["state_message"]) for row in written_rows] == [
        ("pc3", None),
        ("pc3", "Success"),
        ("pc1", "Success"),
        ("pc1", "Already Compliant"),
        ("pc2", "Success"),
        ("pc1", "Evaluation failed"),
    ]


def test_pivot_counts_distinct_devices_per_outcome(spark, tmp_path):
    assert rows(jobs.app_deployment_pivot(spark, write_editor_fleet(tmp_path))) == [
        ("editor", "C1", 3, 0, 0, 1, 1, 3)
    ]


def test_installation_count_uses_only_latest_state(spark, tmp_path):
    assert rows(jobs.unused_installations(spark, write_editor_fleet(tmp_path))) == [
        ("editor", 2, 1)
    ]


def test_targeting_review_writes_collections_and_dependencies(spark, tmp_path):
    review_df = jobs.app_targeting_review(
        spark, write_editor_fleet(tmp_path / "in"), str(tmp_path), application="editor"
    )
    output_dir = tmp_path / "app_targeting_review"
    expected = [("C1", "Writers", 3, "C0", "All", "Limited To All (C0)")]
    assert (
        rows(review_df)
        == rows(read_published_table(spark, output_dir, "dependencies"))
        == expected
    )
    assert rows(
        read_published_table(spark, output_dir, "targeted_collections"),
        "name",
        "reporting_devices",
    ) == [("Writers", 3)]


def test_usage_lookback_window_uses_calendar_days(spark):
    last_usage_by_file = {
        "89 days": "2024-12-02 00:00",
        "90 days": "2024-12-01 23:59",
        "ahead": "2025-06-01 00:00",
    }
    usage_records = [
        {"file_name": name, "rule_name": "Editor", "last_usage": at(timestamp)}
        for name, timestamp in last_usage_by_file.items()
    ]
    devices_df = table(
        spark,
        "devices",
        [
            {
                "machine_id": 1,
                "metered_usage": [*usage_records, {"rule_name": "Editor"}, None],
            }
        ],
    )
    assert rows(
        deployments.metered_usage(devices_df, "editor", date(2025, 3, 1)), "file_name"
    ) == [("89 days",), ("ahead",)]
