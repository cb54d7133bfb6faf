from unittest.mock import Mock

import pytest

from fleetlens.operators.trace_logs import trace_records
from fleetlens.plans.updates import jobs, maintenance
from fleetlens.sources.tables import read_table
from fleetlens.sources.text_files import read_log_files
from fleetlens.sources.versions import iter_complete_versions, current_version
from tests import models
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    read_published_table,
    rows,
    read_stored_rows,
    table,
    collect_tuples,
    write_fleet,
)


def make_revision(revision_id: int, local_update_id: int, **columns) -> dict:
    return {
        "revision_id": revision_id,
        "local_update_id": local_update_id,
        "update_id": f"U{local_update_id}",
        "declined": False,
        **columns,
    }


def superseded(revision_id: int, local_update_id: int, created: str) -> dict:
    return make_revision(
        revision_id,
        local_update_id,
        is_superseded=True,
        is_latest_revision=True,
        created=at(created),
    )


REVISIONS = [
    superseded(1, 10, "2025-01-30 00:29:59"),
    make_revision(2, 10, declined=None),
    superseded(3, 20, "2025-01-30 00:30:00"),
    superseded(4, 30, "2020-01-01"),
    make_revision(5, 40, is_obsolete=True),
    make_revision(6, 50, declined=True, title="older"),
    make_revision(7, 50),
]
EDGES = [
    {"revision_id": source, "target_revision_id": target, "edge_type": "prerequisite"}
    for source, target in [(5, 3), (3, 6), (3, 6), (6, 7), (3, 99)]
]
EVENTS = [
    {
        "record_id": record_id,
        "kind": "catalog",
        "received_at": at("2025-02-01"),
        "namespace_id": namespace_id,
        "event_id": event_id,
    }
    for record_id, (namespace_id, event_id) in enumerate(
        [(2, 381), (2, 383), (1, 381), (None, 381)]
    )
]


@pytest.fixture
def catalog(spark, tmp_path) -> str:
    return write_fleet(
        tmp_path / "in",
        update_revisions=REVISIONS,
        revision_edges=EDGES,
        site_messages=EVENTS * 2,
    )


def test_declines_all_revisions_of_superseded_updates(spark, catalog, tmp_path):
    report_df = jobs.superseded_update_decline(spark, catalog, str(tmp_path))
    assert collect_tuples(report_df.select("revision_id")) == [(4,), (1,)]
    version_dir = current_version(spark, f"{tmp_path}/superseded_update_decline")
    expected = [
        {**row, "declined": True} if row["local_update_id"] in (10, 30) else row
        for row in REVISIONS
    ]
    assert_same_rows(
        read_table(spark, version_dir, "update_revisions"),
        table(spark, "update_revisions", expected),
    )
    assert jobs.superseded_update_decline(spark, version_dir).isEmpty()


def test_dry_run_returns_same_report_without_writing(spark, catalog, tmp_path):
    superseded_df = jobs.superseded_update_decline(
        spark, catalog, str(tmp_path / "out"), test_run=True
    )
    assert collect_tuples(superseded_df.select("revision_id")) == [(4,), (1,)]
    listed_df = jobs.listed_update_decline(
        spark, catalog, str(tmp_path / "out"), update_ids=["U20"], test_run=True
    )
    assert rows(listed_df, "revision_id") == [(3,)]
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [jobs.superseded_update_decline, jobs.catalog_maintenance_run]
)
@pytest.mark.parametrize("days", [0, 100, 1.5, "30", True])
def test_rejects_invalid_grace_period_before_writing(
    spark, catalog, tmp_path, job, days
):
    with pytest.raises(ValueError, match="1 to 99"):
        job(spark, catalog, str(tmp_path / "out"), days=days)
    assert not (tmp_path / "out").exists()


def test_looks_up_and_declines_listed_updates(spark, catalog, tmp_path):
    report_df = jobs.listed_update_decline(
        spark, catalog, str(tmp_path), update_ids=["u10", "U10", "unknown"]
    )
    assert rows(
        report_df, "update_id", "revision_id", "declined_before", "declined_after"
    ) == [
        ("u10", 1, False, True),
        ("u10", 2, None, True),
        ("unknown", None, None, None),
    ]
    revisions_df = read_published_table(
        spark, tmp_path / "listed_update_decline", "update_revisions"
    )
    assert collect_column(revisions_df, "declined", order="revision_id") == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_purges_all_revisions_and_edges_of_declined_updates(spark, catalog, tmp_path):
    assert rows(jobs.declined_update_purge(spark, catalog, str(tmp_path))) == [
        (50, "U50", None, 2, 2)
    ]
    output_dir = tmp_path / "declined_update_purge"
    assert collect_column(
        read_published_table(spark, output_dir, "update_revisions"),
        "revision_id",
        order="revision_id",
    ) == [1, 2, 3, 4, 5]
    assert rows(
        read_published_table(spark, output_dir, "revision_edges"),
        "revision_id",
        "target_revision_id",
    ) == [(3, 99), (5, 3)]


def test_purges_only_known_sync_events(spark, catalog, tmp_path):
    remaining_df = jobs.sync_history_purge(spark, catalog, str(tmp_path))
    assert rows(remaining_df, "record_id") == [(1,), (2,), (3,)]
    assert_same_rows(
        jobs.sync_history_purge(
            spark, current_version(spark, f"{tmp_path}/sync_history_purge")
        ),
        remaining_df,
    )


def test_single_maintenance_step_changes_only_its_own_tables(spark, catalog):
    after, before = rows(
        jobs.catalog_maintenance_run(spark, catalog, step="sync_history_purge")
    )
    assert (before[1:], after[1:]) == (
        (7, 5, 3, 3, 1, 0, 1, 4),
        (7, 5, 3, 3, 1, 0, 1, 3),
    )
    with pytest.raises(ValueError, match="unknown step"):
        jobs.catalog_maintenance_run(spark, catalog, step="shrink")


def test_interrupted_maintenance_publishes_nothing_and_completes_on_rerun(
    spark, catalog, tmp_path, monkeypatch
):
    output_dir = tmp_path / "catalog_maintenance"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            maintenance, "_purge_declined", Mock(side_effect=InterruptedError)
        )
        jobs.catalog_maintenance_run(spark, catalog, str(tmp_path))
    assert not list(iter_complete_versions(spark, str(output_dir)))

    after, _ = rows(jobs.catalog_maintenance_run(spark, catalog, str(tmp_path)))
    assert after == ("after", 1, 1, 1, 1, 0, 0, 0, 3)
    assert rows(
        read_published_table(spark, output_dir, "update_revisions"), "revision_id"
    ) == [(3,)]
    assert rows(read_published_table(spark, output_dir, "revision_edges")) == [
        (3, 99, "prerequisite")
    ]
    assert read_published_table(spark, output_dir, "catalog_events").count() == 3

    messages = collect_column(
        trace_records(read_log_files(spark, f"{output_dir}_log").lines),
        "message",
        order="path",
    )
    assert [message.split(",")[0] for message in messages[1:3]] == [
        "Begin sync_history_purge",
        "End sync_history_purge",
    ]
    assert "duration" in messages[2] and "declined_update_purge failed" in messages[8]
    assert messages[0].startswith("Counts before: total_updates=7") and messages[
        -1
    ].startswith("Counts after: total_updates=1")


@pytest.mark.parametrize("fleet", ["damaged_fleet", "empty_fleet"])
def test_full_maintenance_matches_steps_applied_individually(
    spark, request, tmp_path, fleet
):
    data_dir = request.getfixturevalue(fleet)
    revisions, edges = read_stored_rows(data_dir, "update_revisions"), read_stored_rows(
        data_dir, "revision_edges"
    )
    superseded_update_ids = {
        local_update_id
        for (local_update_id,) in rows(
            jobs.superseded_update_decline(spark, data_dir), "local_update_id"
        )
    }
    revisions = [
        (
            {**row, "declined": True}
            if row["local_update_id"] in superseded_update_ids
            else row
        )
        for row in revisions
    ]
    purged_revision_ids = {
        revision_id for revision_id, _, _ in models.purge(revisions, edges)
    }
    revisions = [
        row for row in revisions if row["revision_id"] not in purged_revision_ids
    ]
    declined_update_ids = {
        row["local_update_id"] for row in revisions if row["declined"]
    }
    expected_dir = write_fleet(
        tmp_path / "in",
        update_revisions=[
            r for r in revisions if r["local_update_id"] not in declined_update_ids
        ],
    )

    after, before = rows(jobs.catalog_maintenance_run(spark, data_dir, str(tmp_path)))
    assert [before[1:-1]] == rows(jobs.update_counts(spark, data_dir))
    assert [after[1:-1]] == rows(jobs.update_counts(spark, expected_dir))
    assert after[-1] == jobs.sync_history_purge(spark, data_dir).count()
    actual_df = read_published_table(
        spark, tmp_path / "catalog_maintenance", "update_revisions"
    )
    assert_same_rows(actual_df, read_table(spark, expected_dir, "update_revisions"))
