"""Compare the devices that each deployment targets with those that report on it."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.deployments import OUTCOMES
from fleetlens.operators.joins import salted_join, spread_join
from fleetlens.operators.membership import MembershipResult
from fleetlens.operators.ranking import top_n_per_key
from fleetlens.sources.scratch import staged

# The first four statuses apply to targeted devices. The last is for devices that report without being targeted.
COVERAGE_STATUSES = ("succeeded", "failed", "other", "silent", "untargeted")
ATTENTION_STATUSES = ("failed", "silent", "untargeted")


class CoverageResult(NamedTuple):
    """Per-assignment ``counts``, and ``devices`` with each one's coverage status (``standing``) and ``state``."""

    counts: DataFrame
    devices: DataFrame


def deployment_coverage(
    collections: DataFrame,
    membership: MembershipResult,
    devices: DataFrame,
    results: DataFrame,
) -> CoverageResult:
    """Compute each listed assignment's coverage from the latest state of valid devices. Stages intermediate tables.

    An assignment targets the members of all collections that list it. If a cycle leaves any of those unresolved,
    the assignment is not ``resolved`` and has null counts and no device rows.
    """
    listings = collections.select("collection_id", F.inline("assignments")).dropna(
        subset="assignment_id"
    )
    assignments = staged(
        listings.join(
            membership.unresolved.withColumn("is_open", F.lit(True)),
            "collection_id",
            "left",
        )
        .groupBy("assignment_id")
        .agg(
            F.min("application_name").alias("application_name"),
            (F.count("is_open") == 0).alias("resolved"),
        )
    )
    keys = ["assignment_id", "machine_id"]
    state = F.col("state")
    collection_assignments = listings.select(
        "collection_id", "assignment_id"
    ).distinct()
    targeted = salted_join(
        membership.members,
        collection_assignments,
        ["collection_id"],
        spread_by="machine_id",
    )
    reported = top_n_per_key(
        results.dropna(subset="state"),
        per=keys,
        by=["last_message_time", "received_at", "state"],
    )
    status = (
        F.when(~F.col("is_targeted"), "untargeted")
        .when(state.isNull(), "silent")
        .when(state.between(*OUTCOMES["success"]), "succeeded")
        .when(state.between(*OUTCOMES["failed"]), "failed")
        .otherwise("other")
    )
    all_statuses = (
        targeted.select(*keys)
        .unionByName(reported.select(*keys, "state"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.bool_or(state.isNull()).alias("is_targeted"), F.max(state).alias("state")
        )
        .select(*keys, status.alias("standing"), "state")
    )
    valid_statuses = spread_join(
        all_statuses, devices.filter("is_valid"), "machine_id", "semi"
    )
    statuses = staged(
        spread_join(
            valid_statuses, assignments.filter("resolved"), "assignment_id", "semi"
        )
    )
    counts = statuses.groupBy("assignment_id").agg(
        F.count_if(F.col("standing") != "untargeted").alias("targeted"),
        *(
            F.count_if(F.col("standing") == name).alias(name)
            for name in COVERAGE_STATUSES
        ),
    )
    resolved_counts = {
        name: F.when(F.col("resolved"), F.zeroifnull(name))
        for name in ("targeted", *COVERAGE_STATUSES)
    }
    return CoverageResult(
        assignments.join(counts, "assignment_id", "left").withColumns(resolved_counts),
        statuses,
    )
