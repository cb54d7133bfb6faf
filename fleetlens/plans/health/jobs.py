"""Jobs that analyze server and device health across several tables. They accept the same log inputs as the log jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import defaults
from fleetlens.operators import device_activity, overloads, servers
from fleetlens.plans.logs.inputs import LogSource
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir, read_table
from fleetlens.sources.versions import publish_tables


def overload_investigation_run(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    thread_limit: int = servers.THREAD_LIMIT,
    connection_limit: int = servers.CONNECTION_LIMIT,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Detect overload episodes per server, with the peak load and most active client and URI of each.

    Writes ``overload_investigation`` with the table ``episodes``.
    """
    polls = read_table(spark, data_dir, "server_polls")
    site_servers = read_table(spark, data_dir, "site_servers")
    episodes = overloads.detect_overload_episodes(
        polls, site_servers, thread_limit, connection_limit
    )
    report = overloads.with_traffic(
        episodes, LogSource(spark, data_dir, log_root, ingested).requests()
    )
    output_path = output_folder(spark, output_dir, "overload_investigation")
    return publish_tables(spark, output_path, episodes=report)["episodes"]


def client_health_run(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    as_of: datetime = defaults.MONTH_START,
    silent_hours: int = device_activity.SILENT_HOURS,
    stale_hours: int = device_activity.STALE_HOURS,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Classify each device's agent health: missing, silent, stale inventory or healthy.

    Writes ``client_health`` with the work lists ``install_agent``, ``repair_agent`` and ``resend_inventory``.
    """
    table_names = "devices", "hardware_inventory", "site_messages", "deployment_results"
    tables = [read_table(spark, data_dir, name) for name in table_names]
    logs = LogSource(spark, data_dir, log_root, ingested)
    report = staged(
        device_activity.client_health(
            *tables, logs.requests(), as_of, silent_hours, stale_hours
        )
    )
    work_lists = {
        name: report.filter(F.col("verdict") == verdict)
        for verdict, name in device_activity.WORK_LISTS.items()
    }
    publish_tables(
        spark, output_folder(spark, output_dir, "client_health"), **work_lists
    )
    return report


def device_timeline(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    log_root: str | None = None,
    ingested: str | None = None,
) -> DataFrame:
    """Merge each device's trace records, web requests, messages and deployment states into one timeline."""
    logs = LogSource(spark, data_dir, log_root, ingested)
    return device_activity.build_timeline(
        read_table(spark, data_dir, "devices"),
        logs.records(),
        logs.requests(),
        read_table(spark, data_dir, "site_messages"),
        read_table(spark, data_dir, "deployment_results"),
    )
