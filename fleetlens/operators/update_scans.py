"""Per-device update scan results from trace logs, and a troubleshooting checklist for out-of-date devices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import find_phrases
from fleetlens.functions.times import utc_date
from fleetlens.operators.compliance import reboot_columns, update_source_columns
from fleetlens.operators.joins import spread_join
from fleetlens.operators.messages import MISSING, get_current_update_states

SCAN_STARTED = "Scan cycle started"
SCAN_SUCCEEDED = "Successfully completed scan."
# Error codes that indicate a broken update agent: "not enough memory" and "class does not exist".
SCAN_ERROR_CODES = ("0x80070008", "0x80070583")


def find_phrase_matches(records: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Return one row per record and phrase (``pattern``) found in its message, ignoring case."""
    return records.select(
        "path",
        "line_no",
        F.explode(find_phrases("message", phrases)).alias("pattern"),
        F.upper("host").alias("machine"),
        "local_ts",
        "message",
    )


def summarize_daily_matches(matches: DataFrame) -> DataFrame:
    """Count ``records`` and ``machines`` per ``pattern`` and logged ``day`` in the output of ``find_phrase_matches``.

    ``new_machines`` counts machines logging the pattern for the first time, and ``machines_so_far`` is its
    running total. These distinguish a spreading fault from one that recurs on a few devices.
    """
    daily_counts = matches.groupBy(
        "pattern", "machine", utc_date("local_ts").alias("day")
    ).count()
    is_new = F.col("day") == F.min("day").over(Window.partitionBy("pattern", "machine"))
    return (
        daily_counts.withColumn("is_new", is_new)
        .groupBy("pattern", "day")
        .agg(
            *map(
                F.expr,
                (
                    "sum(count) AS records",
                    "count(*) AS machines",
                    "count_if(is_new) AS new_machines",
                ),
            )
        )
        .withColumn(
            "machines_so_far",
            F.sum("new_machines").over(Window.partitionBy("pattern").orderBy("day")),
        )
    )


def successful_scans(matches: DataFrame) -> DataFrame:
    """Return the successful scans from ``find_phrase_matches``, flagging each machine's latest with ``is_last``."""
    scans = matches.filter(F.col("pattern") == SCAN_SUCCEEDED).select(
        "path", "line_no", "machine", "local_ts"
    )
    latest_scans = (
        scans.groupBy("machine")
        .agg(F.max(F.struct("local_ts", "path", "line_no")).alias("last"))
        .select("last.path", "last.line_no", F.lit(True).alias("is_last"))
    )
    return scans.join(latest_scans, ["path", "line_no"], "left").fillna(
        {"is_last": False}
    )


def errors_after_scan(
    matches: DataFrame, error_codes: Sequence[str] = SCAN_ERROR_CODES
) -> DataFrame:
    """Return the error codes from ``find_phrase_matches`` that each machine logged after its latest scan started."""
    latest_scans = (
        matches.filter(F.col("pattern") == SCAN_STARTED)
        .groupBy("machine")
        .agg(F.max("local_ts").alias("last_scan"))
    )
    return (
        spread_join(
            matches.filter(F.col("pattern").isin(*error_codes)), latest_scans, "machine"
        )
        .filter(F.col("local_ts") > F.col("last_scan"))
        .select(
            "path",
            "line_no",
            F.col("pattern").alias("code"),
            "machine",
            "local_ts",
            "last_scan",
        )
    )


def build_scan_checklist(
    snapshots: DataFrame, matches: DataFrame, messages: DataFrame
) -> DataFrame:
    """Report each device's update server, pending reboot, last successful scan, scan errors and missing updates.

    Only errors logged after the latest scan started are counted. Logs identify devices only by name,
    so devices with the same name share their scan results.
    """
    update_source = update_source_columns()
    devices = snapshots.select(
        "machine_id",
        F.upper("machine_name").alias("machine"),
        update_source["host"].alias("update_host"),
        update_source["port"].alias("update_port"),
        reboot_columns()["reboot_pending"].alias("reboot_pending"),
    )
    successes = matches.filter(F.col("pattern") == SCAN_SUCCEEDED)
    last_success = successes.groupBy("machine").agg(
        F.max("local_ts").alias("last_success")
    )
    error_counts = (
        errors_after_scan(matches)
        .groupBy("machine")
        .agg(F.count("*").alias("scan_errors"))
    )
    missing_counts = (
        get_current_update_states(messages)
        .filter(F.col("state_id") == MISSING)
        .groupBy("machine_id")
        .agg(F.count("*").alias("missing_updates"))
    )
    scan_summary = last_success.join(error_counts, "machine", "full")
    return (
        spread_join(
            devices.join(missing_counts, "machine_id", "left"),
            scan_summary,
            "machine",
            "left",
        )
        .select(*devices.columns, "last_success", "scan_errors", "missing_updates")
        .fillna(0, ["scan_errors", "missing_updates"])
    )
