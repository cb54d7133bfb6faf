"""Reset stale distribution point status."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.fragments import find_substring_matches
from fleetlens.operators.messages import get_messages_by_kind
from fleetlens.sources.scratch import staged


class ResetResult(NamedTuple):
    """The updated server and message tables, and a report with one row per distribution point."""

    servers: DataFrame
    messages: DataFrame
    report: DataFrame


def find_failing_distribution_points(servers: DataFrame) -> DataFrame:
    """Return distribution points with errors as reset targets, using the full server name as ``fragment``."""
    return servers.filter(F.col("dp_summary.errors") > 0).select(
        "server_id", F.col("server_name").alias("fragment")
    )


def reset_distribution_status(
    servers: DataFrame, messages: DataFrame, targets: DataFrame
) -> ResetResult:
    """Reset the status of the target distribution points.

    ``targets`` has one row per ``server_id``, with a name ``fragment``. Status rows are deleted if their
    path contains a fragment (case-insensitive); an empty fragment matches nothing. Messages are deleted by
    server ID. The targets' counters are reset to show all content as installed. Stages the path matches.
    """
    targets = targets.select(
        "server_id",
        F.lower("fragment").alias("fragment"),
        F.lit(True).alias("was_reset"),
    )
    kind = F.col("kind")
    path = F.lower("dp_path").alias("text")
    status_rows = messages.filter(kind == "dp_status")
    dp_messages = messages.filter(kind == "dp_message")
    matches = staged(
        find_substring_matches(
            status_rows.select(path), targets.filter(F.col("fragment") != "")
        )
    )
    updated_messages = (
        messages.filter(~kind.isin("dp_status", "dp_message"))
        .unionByName(
            status_rows.join(matches, F.lower("dp_path") == F.col("text"), "anti")
        )
        .unionByName(dp_messages.join(targets, "server_id", "anti"))
    )

    summary = F.col("dp_summary")
    reset_summary = summary.withField("errors", F.lit(0)).withField(
        "in_progress", F.lit(0)
    )
    updated_servers = servers.join(targets, "server_id", "left").withColumn(
        "dp_summary",
        F.when(
            F.col("was_reset"), reset_summary.withField("installed", summary["total"])
        ).otherwise(summary),
    )

    removed_status_counts = (
        get_messages_by_kind(messages, "dp_status", path)
        .groupBy("text")
        .count()
        .join(matches, "text")
        .groupBy("fragment")
        .agg(F.sum("count").alias("status_removed"))
    )
    removed_message_counts = (
        get_messages_by_kind(
            dp_messages.join(targets, "server_id", "semi"), "dp_message", "server_id"
        )
        .groupBy("server_id")
        .agg(F.count("*").alias("messages_removed"))
    )
    report = (
        updated_servers.filter(summary.isNotNull())
        .join(removed_message_counts, "server_id", "left")
        .join(removed_status_counts, "fragment", "left")
        .select(
            "server_id",
            "was_reset",
            "dp_summary.*",
            "status_removed",
            "messages_removed",
        )
        .fillna({"was_reset": False, "status_removed": 0, "messages_removed": 0})
    )
    return ResetResult(
        updated_servers.select(*servers.columns), updated_messages, report
    )
