"""Jobs that train a model on data before a cutoff and apply it to data from the cutoff onward."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import defaults
from fleetlens.functions.times import timestamp_literal
from fleetlens.operators import failure_model, load_forecast
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir, read_table
from fleetlens.sources.versions import publish_tables


def deployment_failure_model(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    cutoff: datetime = defaults.FAILURE_MODEL_CUTOFF,
) -> DataFrame:
    """Return the failure risk score and actual outcome of deployments that finished at or after ``cutoff``.

    Saves the model as the ``scorecard`` table under ``deployment_failure_model``, then reloads it
    for scoring.
    """
    features_df = staged(
        failure_model.with_features(
            failure_model.get_finished_deployments(
                read_table(spark, data_dir, "deployment_results")
            ),
            read_table(spark, data_dir, "hardware_inventory"),
            read_table(spark, data_dir, "device_collections"),
        )
    )
    is_training = F.col("finished_at") < timestamp_literal(cutoff)
    output_path = output_folder(spark, output_dir, "deployment_failure_model")
    model_tables = publish_tables(
        spark,
        output_path,
        scorecard=failure_model.train_scorecard(features_df.filter(is_training)),
    )
    scored_df = failure_model.score_deployments(
        features_df.filter(~is_training), model_tables["scorecard"]
    )
    return scored_df.select("machine_id", "assignment_id", "failed", "score")


def online_clients_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    start: datetime = defaults.FORECAST_START,
) -> DataFrame:
    """Return the forecast and actual online client counts for each poll at or after ``start``.

    Saves the model as the ``profiles`` table under ``online_clients_forecast``.
    """
    loads_df = load_forecast.compute_poll_loads(
        read_table(spark, data_dir, "server_polls")
    )
    is_training = F.col("polled_at") < timestamp_literal(start)
    profiles_df = load_forecast.fit_profiles(
        staged(load_forecast.aggregate_hourly_loads(loads_df.filter(is_training)))
    )
    model_tables = publish_tables(
        spark,
        output_folder(spark, output_dir, "online_clients_forecast"),
        profiles=profiles_df,
    )
    return load_forecast.forecast(
        loads_df.filter(~is_training), model_tables["profiles"]
    )
