"""Reconcile manually entered lists of computer names and MAC addresses with the device table.

Names and MACs are trimmed and compared case-insensitively. Every row is evaluated against the same snapshot
of the device table. The table is aggregated to one row per name or MAC before it is joined to the import
rows, so a placeholder value that is common on both sides does not cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import is_true, name_key, trim_or_empty
from fleetlens.operators.fragments import find_matching_prefixes
from fleetlens.operators.joins import skewed_left_join, spread_join
from fleetlens.operators.numbering import numbered

MAC_LENGTH = len("00:11:22:33:44:55")
MIN_NAME_LENGTH = 2
# The site assigns ids with this prefix to devices that were discovered rather than imported.
DISCOVERED_ID_PREFIX = "20"
MAX_MACHINE_ID = 2**63 - 1
# No valid id at or above this value has the discovered prefix.
FALLBACK_ID_START = 3 * 10**18

INSERT_ACTIONS = ("NEW", "REPLACE_DISCOVERED")
ACCEPTED_ACTIONS = (*INSERT_ACTIONS, "CHANGE_MAC", "REINSTALL")


def validate_import(import_rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Validate each row's name and MAC, and flag missing collections and names found in the directory.

    ``in_directory`` is true if the name equals or is a prefix of the name of a device with a directory entry.
    """
    has_mac = is_true(F.exists("mac_addresses", lambda mac: F.trim(mac) != ""))
    known_names = devices.groupBy(name_key("name").alias("name_key")).agg(
        F.bool_or(has_mac).alias("stores_mac")
    )
    used_macs = (
        _get_existing_macs(devices)
        .select("mac_key", F.lit(True).alias("mac_in_use"))
        .distinct()
    )
    cleaned = _clean_import_rows(import_rows)
    directory_matches = find_matching_prefixes(
        devices.filter(F.col("distinguished_name").isNotNull()).select(
            name_key("name").alias("text")
        ),
        cleaned.filter(F.length("name") >= MIN_NAME_LENGTH).select(
            F.col("name_key").alias("fragment")
        ),
    ).select(F.col("fragment").alias("name_key"), F.lit(True).alias("in_directory"))

    is_known_name = F.col("stores_mac").isNotNull()
    is_short_mac = F.length("mac") < MAC_LENGTH
    verdict = (
        F.when(F.col("name") == "", "INVALID_NAME")
        .when(F.col("stores_mac"), "KNOWN")
        .when(is_known_name & is_short_mac, "INVALID_MAC")
        .when(is_short_mac, "MAC_REQUIRED")
        .when(~is_known_name & F.col("mac_in_use"), "MAC_IN_USE")
        .when(
            (F.length("mac") == MAC_LENGTH) & (F.length("name") >= MIN_NAME_LENGTH),
            "VALID",
        )
        .otherwise("UNVERIFIED")
    )
    with_name_flags = spread_join(
        cleaned,
        known_names.join(directory_matches, "name_key", "full"),
        "name_key",
        "left",
    )
    return spread_join(with_name_flags, used_macs, "mac_key", "left").select(
        "row_no",
        verdict.alias("verdict"),
        (F.col("collection_name") == "").alias("collection_missing"),
        is_true("in_directory").alias("in_directory"),
    )


def plan_import(import_rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Match cleaned rows to devices by name (``matched_id``) and assign an ``action`` per match or unmatched row.

    Rows without a match get 'REJECTED' if incomplete, 'SUPERSEDED' if a later row has the same name, and
    'NEW' otherwise. Matches get 'REPLACE_DISCOVERED', 'MAC_CONFLICT' (a device with a different name has the
    MAC), 'CHANGE_MAC' or 'REINSTALL'. ``reason`` explains rejections and conflicts.
    """
    rejection_reason = (
        F.when(F.col("name") == "", "the name is empty")
        .when(F.col("collection_name") == "", "no collection is given")
        .when(
            F.length("mac") < MAC_LENGTH,
            f"the MAC has fewer than {MAC_LENGTH} characters",
        )
    )
    cleaned = _clean_import_rows(import_rows).withColumn("reason", rejection_reason)
    latest_per_name = (
        cleaned.filter(F.col("reason").isNull())
        .groupBy("name_key")
        .agg(F.max("row_no").alias("row_no"))
    )
    skipped = cleaned.join(latest_per_name, "row_no", "anti").withColumn(
        "action", F.when(F.col("reason").isNull(), "SUPERSEDED").otherwise("REJECTED")
    )

    # A MAC belongs to another name if and only if its min or max owner differs from the row's name.
    owners = (
        _get_existing_macs(devices)
        .groupBy("mac_key")
        .agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
    )
    devices_by_name = devices.select(
        name_key("name").alias("name_key"),
        F.col("machine_id").alias("matched_id"),
        "mac_addresses",
    )
    has_matching_mac = is_true(
        F.exists("mac_addresses", lambda mac: name_key(mac) == F.col("mac_key"))
    )
    action = (
        F.when(F.col("matched_id").isNull(), "NEW")
        .when(
            F.col("matched_id").cast("string").startswith(DISCOVERED_ID_PREFIX),
            "REPLACE_DISCOVERED",
        )
        .when(
            (F.col("first") != F.col("name_key"))
            | (F.col("last") != F.col("name_key")),
            "MAC_CONFLICT",
        )
        .when(has_matching_mac, "REINSTALL")
        .otherwise("CHANGE_MAC")
    )
    latest_with_owners = spread_join(
        cleaned.join(latest_per_name, "row_no", "semi"), owners, "mac_key", "left"
    )
    planned = (
        skewed_left_join(latest_with_owners, devices_by_name, "name_key")
        .withColumn("action", action)
        .withColumn(
            "reason",
            F.when(
                F.col("action") == "MAC_CONFLICT",
                "a device of another name has the MAC",
            ),
        )
    )
    return planned.unionByName(skipped, allowMissingColumns=True).select(
        "row_no", "name", "mac", "collection_name", "matched_id", "action", "reason"
    )


def filter_by_action(plan: DataFrame, *actions: str) -> DataFrame:
    """Return the distinct import rows whose planned action is one of ``actions``."""
    return (
        plan.filter(F.col("action").isin(*actions))
        .select("row_no", "name", "mac", "collection_name")
        .distinct()
    )


def apply_import(devices: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the plan to the device table, adding ``previous_id`` and ``change`` (KEPT, UPDATED or ADDED).

    Inserted devices are numbered eagerly, in import row order, and assigned a contiguous range of unused ids.
    """
    new_values = {"name": F.upper("name"), "mac_addresses": F.array("mac")}
    changes = plan.filter(
        F.col("action").isin("REPLACE_DISCOVERED", "CHANGE_MAC")
    ).select(
        F.col("matched_id").alias("machine_id"),
        "action",
        *[value.alias(f"new_{c}") for c, value in new_values.items()],
    )
    retained_devices = (
        devices.join(changes, "machine_id", "left")
        .filter(~F.col("action").eqNullSafe("REPLACE_DISCOVERED"))
        .withColumns(
            {column: F.coalesce(f"new_{column}", column) for column in new_values}
        )
        .select(
            *devices.columns,
            F.col("machine_id").alias("previous_id"),
            F.when(F.col("action").isNull(), "KEPT")
            .otherwise("UPDATED")
            .alias("change"),
        )
    )
    inserts = numbered(filter_by_action(plan, *INSERT_ACTIONS), "place", "row_no")
    new_devices = inserts.select(
        (
            F.col("place") + _find_free_id_range_start(devices, max(inserts.count(), 1))
        ).alias("machine_id"),
        *[value.alias(column) for column, value in new_values.items()],
        F.lit("ADDED").alias("change"),
    )
    return retained_devices.unionByName(new_devices, allowMissingColumns=True)


def next_free_id(highest_id: int, num_ids: int) -> int:
    """Return the start of the first range of ``num_ids`` ids above ``highest_id`` that avoids the discovered prefix.

    An imported device whose id had that prefix would be replaced again by the next import.
    """
    start_id, scale = max(highest_id, 0) + 1, 1
    while int(DISCOVERED_ID_PREFIX) * scale < start_id + num_ids:
        start_id = max(start_id, (int(DISCOVERED_ID_PREFIX) + 1) * scale)
        scale *= 10
    if start_id + num_ids - 1 > MAX_MACHINE_ID:
        raise ValueError(f"there are no {num_ids} machine ids left above {highest_id}")
    return start_id


def _find_free_id_range_start(devices: DataFrame, num_ids: int) -> int:
    """Return the start of an unused id range above the highest id or, on overflow, the first empty fallback bucket."""
    (highest_id,) = devices.agg(F.max("machine_id")).first()
    if (highest_id or 0) + num_ids <= MAX_MACHINE_ID:
        return next_free_id(highest_id or 0, num_ids)
    in_range = devices.filter(F.col("machine_id") >= FALLBACK_ID_START)
    used_buckets = in_range.selectExpr(
        f"(machine_id - {FALLBACK_ID_START}) DIV {num_ids} AS stretch"
    ).distinct()
    candidates = used_buckets.selectExpr("stretch + 1 AS stretch").union(
        devices.sparkSession.range(1)
    )
    (free_bucket,) = (
        candidates.join(used_buckets, "stretch", "anti").agg(F.min("stretch")).first()
    )
    return FALLBACK_ID_START + free_bucket * num_ids


def _clean_import_rows(import_rows: DataFrame) -> DataFrame:
    return import_rows.select(
        "row_no",
        *[
            trim_or_empty(column).alias(column)
            for column in ("name", "mac", "collection_name")
        ],
        name_key("name").alias("name_key"),
        name_key("mac").alias("mac_key"),
    )


def _get_existing_macs(devices: DataFrame) -> DataFrame:
    macs = devices.select("name", F.explode("mac_addresses").alias("mac"))
    return macs.select(
        name_key("mac").alias("mac_key"), name_key("name").alias("owner")
    )
