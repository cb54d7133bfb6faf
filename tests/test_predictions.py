"""Evaluate the prediction models on holdout data."""

from datetime import timedelta

import pytest

from fleetlens import defaults
from fleetlens.plans.predictions import jobs
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    database,
    read_published_table,
    rows,
    read_stored_rows,
    write_fleet,
)

FLEETS = ["small_fleet", "large_fleet"]

FINISHED_AFTER_CUTOFF_SQL = """
    SELECT machine_id, assignment_id, state >= 5000 AS failed
    FROM deployment_results
    WHERE last_message_time IS NOT NULL AND (state BETWEEN 1000 AND 1002 OR state BETWEEN 5000 AND 5010)
    QUALIFY row_number() OVER (PARTITION BY machine_id, assignment_id ORDER BY last_message_time DESC, state DESC) = 1
        AND last_message_time >= '2025-02-18'
"""
SERVER_LOAD_SQL = """
    SELECT DISTINCT poll_id, server_id, polled_at, internet + intranet + gateway AS actual
    FROM server_polls
    WHERE actual IS NOT NULL
"""


def area_under_curve(scored_pdf) -> float:
    ranks = scored_pdf["score"].rank()
    failures = scored_pdf["failed"].sum()
    return (ranks[scored_pdf["failed"]].sum() - failures * (failures + 1) / 2) / (
        failures * (len(scored_pdf) - failures)
    )


@pytest.mark.parametrize("fleet", FLEETS)
def test_failure_model_meets_auc_and_calibration_targets(spark, request, fleet):
    scored_pdf = jobs.deployment_failure_model(
        spark, request.getfixturevalue(fleet)
    ).toPandas()
    assert area_under_curve(scored_pdf) >= 0.72
    assert scored_pdf["score"].mean() == pytest.approx(
        scored_pdf["failed"].mean(), abs=0.04
    )


@pytest.mark.parametrize("fleet", ["damaged_fleet", "empty_fleet"])
def test_failure_model_scores_all_holdout_deployments_deterministically(
    spark, request, fleet
):
    data_dir = request.getfixturevalue(fleet)
    scored_df = jobs.deployment_failure_model(spark, data_dir)
    assert_same_rows(
        scored_df.drop("score"),
        database(data_dir).sql(FINISHED_AFTER_CUTOFF_SQL).to_arrow_table(),
    )
    assert all(0 < score < 1 for score in collect_column(scored_df, "score"))
    assert sorted(scored_df.collect()) == sorted(
        jobs.deployment_failure_model(spark, data_dir).collect()
    )


def test_failure_model_has_no_label_leakage(spark, tiny_fleet, tmp_path):
    results = read_stored_rows(tiny_fleet, "deployment_results")
    for row in results:
        if (
            row["state"] == 1000
            and (row["last_message_time"] or at("2000-01-01"))
            >= defaults.FAILURE_MODEL_CUTOFF
        ):
            row["state"] = 5000
    relabeled_dirs = [
        write_fleet(tmp_path / "in", deployment_results=results),
        tiny_fleet,
    ]
    scored_dfs = [
        jobs.deployment_failure_model(spark, data_dir, str(tmp_path))
        for data_dir in (tiny_fleet, relabeled_dirs)
    ]
    assert rows(scored_dfs[0]) != rows(scored_dfs[1])
    assert_same_rows(scored_dfs[0].drop("failed"), scored_dfs[1].drop("failed"))
    assert ("free_disk",) in rows(
        read_published_table(spark, tmp_path / "deployment_failure_model", "scorecard"),
        "feature",
    )


def test_failure_score_defaults_to_half_without_training_data(spark, tiny_fleet):
    assert set(
        collect_column(
            jobs.deployment_failure_model(spark, tiny_fleet, cutoff=at("2000-01-01")),
            "score",
        )
    ) == {0.5}


@pytest.mark.parametrize("fleet", FLEETS)
def test_forecast_mae_is_at_most_half_of_server_mean_baseline(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    history_pdf = (
        database(data_dir).sql(f"{SERVER_LOAD_SQL} AND polled_at < '2025-02-22'").df()
    )
    forecast_pdf = (
        jobs.online_clients_forecast(spark, data_dir).drop("polled_at").toPandas()
    )
    baseline = (
        forecast_pdf["server_id"]
        .map(history_pdf.groupby("server_id")["actual"].mean())
        .fillna(history_pdf["actual"].mean())
    )
    assert (forecast_pdf["predicted"] - forecast_pdf["actual"]).abs().mean() <= 0.5 * (
        baseline - forecast_pdf["actual"]
    ).abs().mean()


@pytest.mark.parametrize("fleet", ["damaged_fleet", "empty_fleet"])
def test_forecast_covers_all_holdout_polls_deterministically(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    forecast_df = jobs.online_clients_forecast(spark, data_dir)
    expected = (
        database(data_dir)
        .sql(f"{SERVER_LOAD_SQL} AND polled_at >= '2025-02-22'")
        .to_arrow_table()
    )
    assert_same_rows(forecast_df.drop("predicted"), expected)
    assert all(
        0 <= value < float("inf")
        for value in collect_column(forecast_df, "predicted", order="poll_id")
    )
    assert sorted(forecast_df.collect()) == sorted(
        jobs.online_clients_forecast(spark, data_dir).collect()
    )


def test_forecast_learns_weekend_seasonality_and_covers_unseen_servers(spark, tmp_path):
    def make_poll(poll_id, server_id, timestamp, client_count):
        counters = {"internet": client_count, "intranet": 0, "gateway": 0}
        return {
            "poll_id": poll_id,
            "server_id": server_id,
            "polled_at": timestamp,
            "received_at": timestamp,
            **counters,
        }

    days = [at("2025-02-10 12:00") + timedelta(days=n) for n in range(7)]
    training_polls = [
        make_poll(n, 1, day, 100 if day.weekday() < 5 else 20)
        for n, day in enumerate(days)
    ]
    saturday = at("2025-02-22 12:00")
    monday = at("2025-02-24 12:00")
    holdout_polls = [
        make_poll(11, 1, saturday, 9999),
        make_poll(12, 1, monday, 9999),
        make_poll(13, 2, monday, 9999),
    ]
    data_dir = write_fleet(tmp_path, server_polls=training_polls + holdout_polls)
    assert collect_column(
        jobs.online_clients_forecast(spark, data_dir), "predicted", order="poll_id"
    ) == [20, 100, 100]
    cold_start_df = jobs.online_clients_forecast(
        spark, data_dir, start=at("2000-01-01")
    )
    assert set(collect_column(cold_start_df, "predicted", order="poll_id")) == {0}
