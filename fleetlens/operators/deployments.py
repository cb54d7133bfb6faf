"""Application deployment status and usage reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import (
    equals_unpadded,
    is_one_of,
    is_true,
    label,
    unpadded,
)
from fleetlens.functions.times import utc_date
from fleetlens.operators.joins import spread_join
from fleetlens.operators.ranking import top_n_per_key

# Enforcement states reported by devices. The labels match the management console's wording.
STATE_LABELS = {
    1000: "Success",
    1001: "Already Compliant",
    1002: "Simulate Success",
    2000: "In Progress",
    2001: "Waiting for Content",
    2002: "Installing",
    2003: "Restart to Continue",
    2004: "Waiting for maintenance window",
    2005: "Waiting for schedule",
    2006: "Downloading dependent content",
    2007: "Installing dependent content",
    2008: "Restart to complete",
    2009: "Content downloaded",
    2010: "Waiting for update",
    2011: "Waiting for user session reconnect",
    2012: "Waiting for user logoff",
    2013: "Waiting for user logon",
    2014: "Waiting to install",
    2015: "Waiting retry",
    2016: "Waiting for presentation mode",
    2017: "Waiting for Orchestration",
    2018: "Waiting for network",
    2019: "Pending App-V Virtual Environment",
    2020: "Updating App-V Virtual Environment",
    3000: "Requirements not met",
    3001: "Host platform not applicable",
    4000: "Unknown",
    5000: "Deployment failed",
    5001: "Evaluation failed",
    5002: "Deployment failed",
    5003: "Failed to locate content",
    5004: "Dependency installation failed",
    5005: "Failed to download dependent content",
    5006: "Conflicts with another application deployment",
    5007: "Waiting retry",
    5008: "Failed to uninstall superseded deployment type",
    5009: "Failed to download superseded deployment type",
    5010: "Failed to updating App-V Virtual Environment",
}
# Inclusive range of state codes for each outcome.
OUTCOMES = {
    "success": (1000, 1002),
    "in_progress": (2000, 2020),
    "not_met": (3000, 3001),
    "failed": (5000, 5010),
}
# Excludes 1002 (Simulate Success), which does not install anything.
INSTALLED_STATES = (1000, 1001)

USAGE_DAYS = 90


def assignments(collections: DataFrame, application: str | None = None) -> DataFrame:
    """Return each collection's assignments that have an application name, optionally for a single application.

    The ``application`` column is the name normalized for comparison: lowercase, without trailing spaces.
    """
    assignments_df = (
        collections.select(
            "collection_id",
            F.col("name").alias("collection_name"),
            F.inline("assignments"),
        )
        .filter(F.col("application_name").isNotNull())
        .withColumn("application", unpadded("application_name"))
    )
    return (
        assignments_df
        if application is None
        else assignments_df.filter(equals_unpadded("application_name", application))
    )


def build_deployment_report(
    results: DataFrame, devices: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Return the distinct states reported by valid devices for the given assignments, with state labels."""
    targets = assignments_df.selectExpr(
        "assignment_id", "application_name", "collection_name AS target_collection"
    )
    computers = _filter_valid_devices(devices).select(
        "machine_id", F.col("name").alias("computer_name")
    )
    states = _get_assignment_results(
        results, assignments_df, "deployment_type", "last_message_time", "state"
    )
    return (
        spread_join(
            states.join(computers, "machine_id"), targets.distinct(), "assignment_id"
        )
        .select(
            "application_name",
            "assignment_id",
            "target_collection",
            "deployment_type",
            "computer_name",
            "last_message_time",
            "state",
        )
        .distinct()
        .withColumn("state_message", label(F.col("state"), STATE_LABELS))
    )


def pivot_deployment_outcomes(
    results: DataFrame, devices: DataFrame, collections: DataFrame
) -> DataFrame:
    """Count distinct valid devices by application and target collection, with one column per outcome.

    Historical states are included, so a device can be counted in several columns. Pre-aggregating to one
    flag per device and outcome replaces six distinct counts with simple sums.
    """
    outcome_conditions = {
        name: F.col("state").between(lower, upper)
        for name, (lower, upper) in OUTCOMES.items()
    }
    outcome_conditions["other"] = ~F.greatest(*outcome_conditions.values())
    outcome_flags = (
        _drop_null_states(results)
        .groupBy("machine_id", "assignment_id")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ]
        )
    )
    assignments_df = (
        assignments(collections)
        .select("assignment_id", "application", "collection_id")
        .distinct()
    )
    return (
        spread_join(outcome_flags, _filter_valid_devices(devices), "machine_id", "semi")
        .join(assignments_df, "assignment_id")
        .groupBy("application", "collection_id", "machine_id")
        .agg(*[F.bool_or(name).alias(name) for name in outcome_conditions])
        .groupBy("application", "collection_id")
        .agg(
            *[F.count_if(name).alias(name) for name in outcome_conditions],
            F.count("*").alias("devices")
        )
    )


def targeted_collections(
    results: DataFrame, devices: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Count the valid devices that reported results for the given assignments, per target collection."""
    return (
        spread_join(
            _get_assignment_results(results, assignments_df),
            _filter_valid_devices(devices),
            "machine_id",
            "semi",
        )
        .join(
            assignments_df.select("assignment_id", "collection_id").distinct(),
            "assignment_id",
        )
        .groupBy("collection_id")
        .agg(F.count_distinct("machine_id").alias("reporting_devices"))
    )


def metered_usage(
    devices: DataFrame, rule_name: str, as_of: date, days: int = USAGE_DAYS
) -> DataFrame:
    """Return each device's usage records for a metering rule from fewer than ``days`` calendar days before ``as_of``."""
    device_columns = (
        "machine_id",
        "resource_type",
        "name",
        "unique_id",
        "domain_or_workgroup",
        "is_client",
    )
    return (
        devices.select(*device_columns, F.inline("metered_usage"))
        .filter(
            is_one_of("rule_name", rule_name)
            & _is_recent(F.col("last_usage"), as_of, days)
        )
        .drop("rule_name")
    )


def count_unused_installations(
    results: DataFrame,
    devices: DataFrame,
    collections: DataFrame,
    as_of: date,
    days: int = USAGE_DAYS,
) -> DataFrame:
    """Count each application's current installations on valid devices, and how many have no recent usage."""
    latest_results = top_n_per_key(
        _drop_null_states(results),
        per=["machine_id", "assignment_id"],
        by=["last_message_time", "received_at", "state"],
    )
    installations = (
        latest_results.filter(F.col("state").isin(*INSTALLED_STATES))
        .join(
            assignments(collections).select("assignment_id", "application").distinct(),
            "assignment_id",
        )
        .select("machine_id", "application")
        .distinct()
    )
    recent_usage = F.filter(
        "metered_usage", lambda usage: _is_recent(usage["last_usage"], as_of, days)
    )
    used_apps = _filter_valid_devices(devices).select(
        "machine_id", F.transform(recent_usage["rule_name"], unpadded).alias("in_use")
    )
    is_used = is_true(F.array_contains("in_use", F.col("application")))
    return (
        installations.join(used_apps, "machine_id")
        .groupBy("application")
        .agg(F.count("*").alias("installed"), F.count_if(~is_used).alias("unused"))
    )


def _filter_valid_devices(devices: DataFrame) -> DataFrame:
    return devices.filter("is_valid")


def _drop_null_states(results: DataFrame) -> DataFrame:
    return results.filter(F.col("state").isNotNull())


def _get_assignment_results(
    results: DataFrame, assignments_df: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct ``(machine_id, assignment_id, *columns)`` results for the assignments, skipping null states."""
    matched_results = spread_join(
        _drop_null_states(results), assignments_df, "assignment_id", "semi"
    )
    return matched_results.select("machine_id", "assignment_id", *columns).distinct()


def _is_recent(ts: Column, as_of: date, days: int) -> Column:
    return F.datediff(F.lit(as_of), utc_date(ts)) < days
