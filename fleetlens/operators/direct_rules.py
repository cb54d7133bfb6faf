"""Add devices to and remove devices from collections by updating their direct membership rules.

A direct rule is a device name. Names are trimmed and compared case-insensitively. Both operations
are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import name_key
from fleetlens.operators.joins import skewed_left_join, spread_join


def plan_additions(collections: DataFrame, requests: DataFrame) -> DataFrame:
    """Determine the outcome of each ``(row_no, name, collection_name)`` request for every matching collection.

    The outcome is 'ADDED', 'PRESENT' if the rule already exists, or 'NO_COLLECTION' if no collection matches.
    """
    normalized_requests = requests.select(
        "row_no",
        F.upper(F.trim("name")).alias("rule_name"),
        name_key("name").alias("rule_key"),
        name_key("collection_name").alias("collection_key"),
    )
    collection_lookup = collections.select(
        "collection_id", name_key("name").alias("collection_key")
    )
    rule_keys = F.explode(F.array_distinct(F.transform("direct_rules", name_key)))
    existing_rules = collections.select(
        "collection_id", rule_keys.alias("rule_key"), F.lit(True).alias("exists")
    )
    outcome = F.when(F.col("collection_id").isNull(), "NO_COLLECTION").when(
        F.col("exists"), "PRESENT"
    )
    return (
        skewed_left_join(normalized_requests, collection_lookup, "collection_key")
        .join(existing_rules, ["collection_id", "rule_key"], "left")
        .select(
            "row_no",
            "collection_id",
            "rule_name",
            outcome.otherwise("ADDED").alias("outcome"),
        )
    )


def add_rules(collections: DataFrame, additions: DataFrame) -> DataFrame:
    """Return ``collections`` with the 'ADDED' rules from ``plan_additions`` appended in request order."""
    new_rules = (
        additions.filter(F.col("outcome") == "ADDED")
        .groupBy("collection_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("row_no", "rule_name")))[
                "rule_name"
            ].alias("new_rules")
        )
    )
    distinct_new_rules = F.array_distinct("new_rules")
    return (
        collections.join(new_rules, "collection_id", "left")
        .withColumn(
            "direct_rules",
            F.coalesce(
                F.concat("direct_rules", distinct_new_rules),
                distinct_new_rules,
                "direct_rules",
            ),
        )
        .select(*collections.columns)
    )


def remove_rules(
    collections: DataFrame,
    devices: DataFrame,
    names: DataFrame,
    collection_ids: DataFrame,
) -> DataFrame:
    """Return ``collections`` with the rules matching ``names`` removed from those in ``collection_ids``.

    Rules that match no existing device are kept. Adds a ``rules_removed`` count column.
    """
    keys_to_remove = (
        names.select(name_key("name").alias("rule_key"))
        .filter(F.col("rule_key") != "")
        .distinct()
        .join(
            devices.select(name_key("name").alias("rule_key")).distinct(),
            "rule_key",
            "semi",
        )
        .withColumn("goes", F.lit(True))
    )
    retained_rule = F.when(F.col("goes").isNull(), F.struct("position", "rule"))
    rules = collections.join(collection_ids, "collection_id", "semi").select(
        "collection_id", F.posexplode("direct_rules").alias("position", "rule")
    )
    updated_rules = (
        spread_join(
            rules.withColumn("rule_key", name_key("rule")),
            keys_to_remove,
            "rule_key",
            "left",
        )
        .groupBy("collection_id")
        .agg(
            F.sort_array(F.collect_list(retained_rule))["rule"].alias("kept_rules"),
            F.count("goes").alias("rules_removed"),
        )
    )
    return (
        collections.join(updated_rules, "collection_id", "left")
        .withColumn("direct_rules", F.coalesce("kept_rules", "direct_rules"))
        .select(
            *collections.columns,
            F.coalesce("rules_removed", F.lit(0)).alias("rules_removed")
        )
    )
