"""Detect duplicate device records that describe the same machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import name_key
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import spread_join
from fleetlens.sources.scratch import staged

# Identifiers shared by more than this many devices are treated as vendor placeholders and ignored.
PLACEHOLDER_THRESHOLD = 10


def find_duplicate_groups(
    devices: DataFrame, placeholder_above: int = PLACEHOLDER_THRESHOLD
) -> DataFrame:
    """Group devices that are transitively linked by a shared name, SMBIOS GUID or MAC address.

    ``group_id`` is the minimum machine ID in the group. Devices sharing an identifier are linked to the one with
    the lowest ID instead of pairwise, which yields the same connected components. Stages intermediate results.
    """
    identifiers = F.concat(
        F.array("name", "smbios_guid"), F.coalesce("mac_addresses", F.array())
    )
    device_identifiers = (
        devices.select(
            "machine_id", F.posexplode(identifiers).alias("position", "identifier")
        )
        .select(
            "machine_id",
            F.least("position", F.lit(2)).alias("sort"),
            name_key("identifier").alias("identifier"),
        )
        .filter(F.col("identifier") != "")
    )
    shared_identifiers = (
        device_identifiers.groupBy("sort", "identifier")
        .agg(
            F.count_distinct("machine_id").alias("holders"),
            F.min("machine_id").alias("target"),
        )
        .filter(F.col("holders").between(2, placeholder_above))
    )
    edges = spread_join(
        device_identifiers, shared_identifiers, ["sort", "identifier"]
    ).select(F.col("machine_id").alias("source"), "target")
    members = staged(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return spread_join(members, groups, "component").selectExpr(
        "node AS machine_id", "group_id", "group_size"
    )
