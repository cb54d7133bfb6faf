"""Load and health metrics for site servers, derived from their roles and polls.

A poll can be delivered more than once. Each operator projects a poll to the few values it reports
before deduplicating, so the large arrays inside the polls are never shuffled.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.lists import count_where
from fleetlens.functions.text import equals_unpadded, is_one_of, is_true, mentions
from fleetlens.functions.times import HOUR, timestamp_literal, period_start
from fleetlens.operators.ranking import top_n_per_key

MANAGEMENT_POINT_ROLE = "SMS Management Point"
# Client connection routes. Each has an online client count column in the polls.
ROUTES = ("internet", "intranet", "gateway")
# Clients reach management points on the first port and update servers on the second.
SERVICE_PORTS = (80, 8530)
# At or above these thresholds, even a powerful server is overloaded.
THREAD_LIMIT, CONNECTION_LIMIT = 200, 500
# Fragmentation thresholds, in percent, for reorganizing (exclusive) and rebuilding (inclusive) an index.
REORGANIZE_ABOVE, REBUILD_FROM = 5.0, 30.0
HISTORY_DAYS = 30


def get_management_endpoints(servers: DataFrame) -> DataFrame:
    """Return the endpoints of all management point roles."""
    return (
        servers.select("server_id", "server_name", F.inline("roles"))
        .filter(mentions("role_name", "Management Point"))
        .select("server_id", "server_name", "role_name", "endpoint")
    )


def count_online_clients_per_server(
    servers: DataFrame, devices: DataFrame
) -> DataFrame:
    """Count online devices per management point, grouped by its role settings."""
    management_points = servers.select(
        "server_id", "site_code", "server_name", "report_time", F.inline("roles")
    ).filter(equals_unpadded("role_name", MANAGEMENT_POINT_ROLE))
    online_counts = devices.groupBy("server_id").agg(F.sum("online").alias("online"))
    return (
        management_points.join(online_counts, "server_id")
        .groupBy(
            "site_code",
            "server_name",
            "internet_enabled",
            "shared",
            "ssl_state",
            "report_time",
        )
        .agg(F.sum("online").alias("online_clients"))
    )


def count_clients_per_server(devices: DataFrame) -> DataFrame:
    """Count devices by their last used management point. ``devices`` must have one row per machine."""
    return (
        devices.select(F.upper(F.rtrim("last_server_name")).alias("management_point"))
        .filter(F.col("management_point") != "")
        .groupBy("management_point")
        .agg(F.count("*").alias("total_clients"))
    )


def sum_hourly_online_clients(
    polls: DataFrame, as_of: datetime, days: int = HISTORY_DAYS
) -> DataFrame:
    """Sum online clients per route and hour, for hours that start after ``as_of`` minus ``days``."""
    cutoff = timestamp_literal(as_of - timedelta(days=days))
    return (
        polls.filter(F.col("polled_at") > cutoff)
        .select("poll_id", period_start("polled_at", HOUR).alias("hour"), *ROUTES)
        .filter(F.col("hour") > cutoff)
        .distinct()
        .groupBy("hour")
        .agg(*[F.sum(route).alias(route) for route in ROUTES])
    )


def queued_files() -> Column:
    """Return the entries of a poll's queue listing, excluding directories."""
    return F.filter("files", lambda entry: ~is_true(entry["is_dir"]))


def count_backlog_by_directory(polls: DataFrame) -> DataFrame:
    """Count queued files per poll and directory.

    Counts are computed within each row by sorting the array of directories and run-length encoding it.
    """
    directories = F.col("directories")
    run_ends = F.col("run_ends")
    run_ends_expr = F.filter(
        F.sequence(F.lit(1), F.size(directories)),
        lambda end: (end == F.size(directories))
        | ~F.get(directories, end).eqNullSafe(F.get(directories, end - 1)),
    )
    directory_counts = F.transform(
        run_ends,
        lambda end, index: F.struct(
            F.get(directories, end - 1).alias("directory"),
            (end - F.coalesce(F.get(run_ends, index - 1), F.lit(0)))
            .cast("bigint")
            .alias("file_count"),
        ),
    )
    return (
        polls.filter(F.array_size(queued_files()) > 0)
        .withColumn(
            "directories",
            F.sort_array(F.transform(queued_files()["directory"], F.lower)),
        )
        .withColumn("run_ends", run_ends_expr)
        .select("poll_id", "server_id", "polled_at", F.inline(directory_counts))
        .select("poll_id", "directory", "server_id", "polled_at", "file_count")
        .distinct()
    )


def count_connections_by_port(
    polls: DataFrame, ports: Sequence[int] = SERVICE_PORTS
) -> DataFrame:
    """Count established connections per local port for each poll that has connection data."""

    def count_established(port: int) -> Column:
        return count_where(
            "connections",
            lambda c: c["local_address"].endswith(f":{port}")
            & is_one_of(c["state"], "Established"),
        )

    counts = F.array(
        *[
            F.struct(F.lit(p).alias("port"), count_established(p).alias("established"))
            for p in ports
        ]
    )
    return (
        polls.filter(F.col("connections").isNotNull())
        .select("poll_id", "server_id", "polled_at", F.inline(counts))
        .select("poll_id", "port", "server_id", "polled_at", "established")
        .distinct()
    )


def find_overloaded_servers(
    polls: DataFrame,
    servers: DataFrame,
    thread_limit: int = THREAD_LIMIT,
    connection_limit: int = CONNECTION_LIMIT,
) -> DataFrame:
    """Return the polls in which a server reached the thread limit, the connection limit or both."""
    high_threads = F.col("threads") >= thread_limit
    high_connections = F.col("connection_count") >= connection_limit
    reason = (
        F.when(high_threads & high_connections, "both")
        .when(high_threads, "threads")
        .otherwise("connections")
    )
    load_columns = ("polled_at", "threads", "connection_count")
    return (
        polls.filter(high_threads | high_connections)
        .select("poll_id", "server_id", *load_columns)
        .distinct()
        .join(servers, "server_id", "left")
        .select(
            "poll_id", "server_id", "server_name", *load_columns, reason.alias("reason")
        )
    )


def find_fragmented_indexes(
    polls: DataFrame, low: float = REORGANIZE_ABOVE, high: float = REBUILD_FROM
) -> DataFrame:
    """Return named indexes with more than ``low`` percent fragmentation and the maintenance action for each.

    Only the latest index statistics of each server are used.
    """
    if low > high:
        raise ValueError(
            f"the reorganize threshold ({low}) must not exceed the rebuild threshold ({high})"
        )
    fragmentation = F.col("fragmentation")
    return (
        top_n_per_key(
            polls.filter(F.col("index_stats").isNotNull()),
            per=["server_id"],
            by=["polled_at", "poll_id"],
        )
        .select("server_id", F.inline("index_stats"))
        .filter(
            F.col("index_name").isNotNull()
            & (fragmentation > low)
            & ~F.isnan(fragmentation)
        )
        .withColumn(
            "action", F.when(fragmentation < high, "REORGANIZE").otherwise("REBUILD")
        )
    )
