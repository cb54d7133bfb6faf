"""Jobs that process site servers, server polls and the site message feed."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import defaults
from fleetlens.operators import cloud_apps, distribution, messages, servers
from fleetlens.sources.parameters import literal_table
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir, read_table
from fleetlens.sources.versions import publish_tables


def extract_table(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    table: str,
    columns: Sequence[str] | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Read a table with an optional projection and filter, both pushed down to the Parquet scan."""
    df = read_table(spark, data_dir, table)
    if where is not None:
        df = df.filter(where)
    return df.select(*columns) if columns else df


def os_error_extract(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract the raw status messages that report an operating system error."""
    return extract_table(
        spark,
        data_dir,
        table="site_messages",
        columns=["record_id", "ts", "machine_id", "component", "os_error"],
        where="kind = 'status' AND os_error != 0",
    )


def clients_per_server(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count devices by the management point they last used."""
    return servers.count_clients_per_server(read_table(spark, data_dir, "devices"))


def online_clients_per_server(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the devices currently online at each management point."""
    servers_df = read_table(spark, data_dir, "site_servers")
    devices_df = read_table(spark, data_dir, "devices")
    return servers.count_online_clients_per_server(servers_df, devices_df)


def hourly_online_clients(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime = defaults.AS_OF,
    days: int = servers.HISTORY_DAYS,
) -> DataFrame:
    """Sum online clients by route and hour."""
    return servers.sum_hourly_online_clients(
        read_table(spark, data_dir, "server_polls"), as_of, days
    )


def management_endpoints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the client-facing endpoints of the management points."""
    return servers.get_management_endpoints(read_table(spark, data_dir, "site_servers"))


def backlog_by_directory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count backlogged files by queue directory for each poll."""
    return servers.count_backlog_by_directory(
        read_table(spark, data_dir, "server_polls")
    )


def connections_by_port(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    ports: Sequence[int] = servers.SERVICE_PORTS,
) -> DataFrame:
    """Count established connections by service port for each poll."""
    return servers.count_connections_by_port(
        read_table(spark, data_dir, "server_polls"), ports
    )


def overloaded_servers(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    threads: int = servers.THREAD_LIMIT,
    connections: int = servers.CONNECTION_LIMIT,
) -> DataFrame:
    """Find the polls in which a server exceeded the thread or connection limit."""
    polls_df = read_table(spark, data_dir, "server_polls")
    servers_df = read_table(spark, data_dir, "site_servers")
    return servers.find_overloaded_servers(polls_df, servers_df, threads, connections)


def index_fragmentation_report(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    low: float = servers.REORGANIZE_ABOVE,
    high: float = servers.REBUILD_FROM,
) -> DataFrame:
    """List the database indexes to reorganize (above ``low`` percent) or rebuild (at least ``high`` percent).

    Writes ``index_fragmentation_report``, most fragmented first.
    """
    report_df = servers.find_fragmented_indexes(
        read_table(spark, data_dir, "server_polls"), low, high
    )
    output_path = output_folder(spark, output_dir, "index_fragmentation_report")
    return publish_tables(
        spark,
        output_path,
        report=report_df.orderBy(F.desc("fragmentation"), "server_id"),
    )["report"]


def status_messages_since(
    spark: SparkSession, data_dir: DataDir, *, day: date = defaults.MESSAGES_SINCE
) -> DataFrame:
    """Count status messages after ``day``, per day and in total."""
    return messages.count_status_messages_since(
        read_table(spark, data_dir, "site_messages"), day
    )


def top_status_messages(
    spark: SparkSession, data_dir: DataDir, *, count: int = messages.DEFAULT_TOP_N
) -> DataFrame:
    """Rank the most frequent status messages sent by components."""
    return messages.get_top_status_messages(
        messages.count_status_messages(read_table(spark, data_dir, "site_messages")),
        count,
    )


def top_status_errors(
    spark: SparkSession, data_dir: DataDir, *, count: int = messages.DEFAULT_TOP_N
) -> DataFrame:
    """Rank the most frequent raw IDs and operating system errors in status messages."""
    return messages.get_top_status_errors(
        messages.count_status_messages(read_table(spark, data_dir, "site_messages")),
        count,
    )


def status_message_triage(
    spark: SparkSession, data_dir: DataDir, *, count: int = messages.DEFAULT_TOP_N
) -> DataFrame:
    """Map frequent raw IDs to status messages by matching their occurrence counts."""
    return messages.match_message_ids(
        read_table(spark, data_dir, "site_messages"), count
    )


def approx_noisy_senders(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    share: float = messages.NOISY_SENDER_FRACTION,
) -> DataFrame:
    """Find heavy hitters: machines whose repeats of a single message make up a large fraction of the feed."""
    return messages.find_noisy_senders(
        read_table(spark, data_dir, "site_messages"), share
    )


def distribution_status_reset(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    targets: Mapping[int, str] | None = None,
) -> DataFrame:
    """Clear the status rows, messages and counters of distribution points, and return a report covering all of them.

    ``targets`` maps the ID of each server to reset to a substring of its name, and defaults to the
    servers with a nonzero error count. Atomically writes ``distribution_status_reset`` with the updated
    ``site_messages`` and ``site_servers`` and the ``report``.
    """
    if targets is not None and not all(
        fragment and fragment.strip() for fragment in targets.values()
    ):
        raise ValueError(
            "an empty name fragment would clear the status of every distribution point"
        )
    servers_df = read_table(spark, data_dir, "site_servers")
    if targets is None:
        targets_df = distribution.find_failing_distribution_points(servers_df)
    else:
        target_rows = [
            (int(server_id), fragment) for server_id, fragment in targets.items()
        ]
        targets_df = literal_table(
            spark, target_rows, "server_id BIGINT, fragment STRING"
        )
    reset_result = distribution.reset_distribution_status(
        servers_df, read_table(spark, data_dir, "site_messages"), targets_df
    )
    return publish_tables(
        spark,
        output_folder(spark, output_dir, "distribution_status_reset"),
        site_messages=reset_result.messages,
        site_servers=reset_result.servers,
        report=reset_result.report,
    )["report"]


def cloud_app_links(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the cloud services linked to each registered application."""
    return cloud_apps.app_service_links(read_table(spark, data_dir, "site_servers"))


def cloud_app_cleanup(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Apply corrections to the cloud registrations and return the outcome for each application and service.

    ``corrections`` has the columns ``server_id``, ``entity``, ``entity_id``, ``op`` and ``value``. By default,
    unlinked applications are deleted, client applications reset and unlinked services stopped. Writes
    ``cloud_app_cleanup`` with the updated ``site_servers``.
    """
    servers_df = read_table(spark, data_dir, "site_servers")
    if corrections is None:
        corrections = cloud_apps.build_cleanup_corrections(servers_df)
    reviewed_df = staged(cloud_apps.review_cloud_corrections(servers_df, corrections))
    output_path = output_folder(spark, output_dir, "cloud_app_cleanup")
    publish_tables(
        spark,
        output_path,
        site_servers=cloud_apps.apply_cloud_corrections(servers_df, reviewed_df),
    )
    return reviewed_df.drop("position")
