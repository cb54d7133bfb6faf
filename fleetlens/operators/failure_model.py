"""Predict deployment failures from device hardware and application features.

The model is a scorecard. Each feature value (``trait``), such as "less than 10% free disk space", has a
weight of evidence: its contribution to the log-odds of failure. A deployment's log-odds are the fleet-wide
log-odds plus the weights of its feature values. Training only aggregates counts per feature value, so it is
single-pass and deterministic, and the model is a regular table regardless of the number of applications.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.deployments import OUTCOMES, assignments
from fleetlens.operators.hardware import (
    compute_hardware_totals,
    parse_operating_system_names,
)
from fleetlens.operators.joins import spread_join
from fleetlens.operators.ranking import top_n_per_key

FEATURES = ("application", "operating_system", "memory", "free_disk")
BASE_RATE = "base_rate"
UNKNOWN = "unknown"
MEMORY_BOUNDS_MB = (4096, 8192, 16384)
FREE_DISK_BOUNDS_PERCENT = (5, 10, 25)
# Smoothing pseudocount that shrinks the failure rates of rare feature values toward the fleet-wide rate.
PRIOR_EXAMPLES = 10


def get_finished_deployments(results: DataFrame) -> DataFrame:
    """Return the latest success or failure per machine and assignment, with ``failed`` and ``finished_at``."""
    is_failed = F.col("state").between(*OUTCOMES["failed"])
    is_terminal = (F.col("state").between(*OUTCOMES["success"]) | is_failed) & F.col(
        "last_message_time"
    ).isNotNull()
    latest_results = top_n_per_key(
        results.filter(is_terminal),
        per=["machine_id", "assignment_id"],
        by=["last_message_time", "state"],
    )
    return latest_results.select(
        "machine_id",
        "assignment_id",
        is_failed.alias("failed"),
        F.col("last_message_time").alias("finished_at"),
    )


def with_features(
    deployments: DataFrame, hardware: DataFrame, collections: DataFrame
) -> DataFrame:
    """Add one non-null string column per feature to the ``(machine_id, assignment_id)`` rows."""
    totals = compute_hardware_totals(
        hardware.filter(F.col("kind").isin("memory", "disk"))
    )
    # Treat a total disk size of zero as 0% free.
    free_percent = F.when(F.col("total_disk_space") == 0, 0).otherwise(
        F.col("percent_free_storage_space")
    )
    capacity_features = totals.select(
        "machine_id",
        _bucketize(F.col("memory"), MEMORY_BOUNDS_MB).alias("memory"),
        _bucketize(free_percent, FREE_DISK_BOUNDS_PERCENT).alias("free_disk"),
    )
    os_features = top_n_per_key(
        parse_operating_system_names(hardware), per=["machine_id"], by=["instance_key"]
    ).select("machine_id", F.lower("operating_system").alias("operating_system"))
    applications = (
        assignments(collections)
        .groupBy("assignment_id")
        .agg(F.min("application").alias("application"))
    )
    app_deployments = spread_join(deployments, applications, "assignment_id", "left")
    machine_features = capacity_features.join(os_features, "machine_id", "full")
    return spread_join(app_deployments, machine_features, "machine_id", "left").fillna(
        UNKNOWN, list(FEATURES)
    )


def train_scorecard(examples: DataFrame) -> DataFrame:
    """Compute a ``weight`` per ``feature`` and ``trait``. The 'base_rate' feature stores the fleet-wide log-odds."""
    counts = (
        examples.withColumn(BASE_RATE, F.lit(""))
        .unpivot("failed", [*FEATURES, BASE_RATE], "feature", "trait")
        .groupBy("feature", "trait")
        .agg(F.count("*").alias("examples"), F.count_if("failed").alias("failures"))
    )
    fleet_rate = examples.agg((F.count_if("failed") + 1) / (F.count("*") + 2)).scalar()
    smoothed_rate = (F.col("failures") + PRIOR_EXAMPLES * F.col("fleet_rate")) / (
        F.col("examples") + PRIOR_EXAMPLES
    )
    base_log_odds = _log_odds(F.col("fleet_rate"))
    weight = F.when(F.col("feature") == BASE_RATE, base_log_odds).otherwise(
        _log_odds(smoothed_rate) - base_log_odds
    )
    return (
        counts.withColumn("fleet_rate", fleet_rate)
        .withColumn("weight", weight)
        .drop("fleet_rate")
    )


def score_deployments(deployments: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add the predicted failure probability as ``score``. Feature values unseen in training have zero weight."""
    base_log_odds = (
        scorecard.filter(F.col("feature") == BASE_RATE).agg(F.max("weight")).scalar()
    )
    scored = deployments.withColumn("log_odds", F.coalesce(base_log_odds, F.lit(0.0)))
    for feature in FEATURES:
        weights = scorecard.filter(F.col("feature") == feature).select(
            F.col("trait").alias(feature), "weight"
        )
        updated_log_odds = F.col("log_odds") + F.coalesce("weight", F.lit(0.0))
        scored = (
            scored.join(weights, feature, "left")
            .withColumn("log_odds", updated_log_odds)
            .drop("weight")
        )
    return scored.select(
        *deployments.columns, (1 / (1 + F.exp(-F.col("log_odds")))).alias("score")
    )


def _bucketize(value: Column, bounds: tuple[int, ...]) -> Column:
    bucket_labels = [F.when(value < bound, f"below {bound}") for bound in bounds]
    return F.coalesce(*bucket_labels, F.when(value.isNotNull(), f"from {bounds[-1]}"))


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
