"""Resolve device collection membership from direct, include, limiting and exclude rules.

A collection's *level* is the length of its longest dependency chain. Collections are evaluated one level at a
time, in topological order. Rules reference devices by name, so devices with the same name always belong to the
same collections: membership is resolved on names, and machine ids are joined in at the end.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import name_key
from fleetlens.operators.device_collections import (
    EXCLUDE,
    INCLUDE,
    LIMIT,
    get_valid_dependencies,
)
from fleetlens.operators.joins import salted_join, spread_join
from fleetlens.sources.scratch import StagedTable, staged, store_and_count

ROOT_COLLECTION = "SYS000000"


class MembershipResult(NamedTuple):
    """The ``(collection_id, machine_id)`` members, and the ids of collections left unresolved by cycles."""

    members: DataFrame
    unresolved: DataFrame


def compute_effective_members(
    collections: DataFrame, devices: DataFrame, root: str = ROOT_COLLECTION
) -> MembershipResult:
    """Resolve every collection that is not in or downstream of a dependency cycle. Stages intermediate results.

    The root contains every device. Any other collection contains its direct and included devices, provided
    they are in all of its limiting collections and none of its excluded collections.
    """
    is_root = F.col("collection_id") == root
    is_limited_to_root = (F.col("source_id") == root) & (
        F.col("relationship_type") == LIMIT
    )
    rules, max_level = _with_levels(
        get_valid_dependencies(collections).filter(~is_root & ~is_limited_to_root)
    )
    definitions = staged(_build_definitions(collections, rules))

    machines = devices.select("machine_id", name_key("name").alias("name"))
    root_readers = definitions.filter(is_root).select("read_at").scalar()
    root_members = machines.select(
        F.lit(root).alias("collection_id"), root_readers.alias("read_at"), "name"
    ).dropna()
    direct_members = _explode_member_names(
        definitions.filter(~is_root & (F.col("level") == 0))
    ).drop("checks")

    table = StagedTable(collections.sparkSession, "reader")
    resolved = table.add(
        _replicate_by_reader_level(direct_members.unionByName(root_members.distinct()))
    )
    for level in range(1, max_level + 1):
        sources = resolved.filter(F.col("reader") == level)
        resolved = table.add(
            _replicate_by_reader_level(
                _evaluate_membership(
                    definitions.filter(F.col("level") == level), sources
                )
            )
        )

    members = (
        resolved.filter(F.col("copy") == 0)
        .join(machines, "name")
        .select("collection_id", "machine_id")
    )
    return MembershipResult(
        members, definitions.filter(F.col("level") > max_level).select("collection_id")
    )


def _with_levels(rules: DataFrame) -> tuple[DataFrame, int]:
    """Return the rules with their collection's ``level``, and the maximum resolvable level, which cycles exceed.

    Each iteration drops the rules whose source has no pending rules, until a fixed point is reached. A collection's
    level is the iteration that drops its last rule.
    """
    rules, pending_count = store_and_count(staged, rules)
    pending = rules.select("collection_id", "source_id")
    snapshots = []
    previous_count = None
    while pending_count != previous_count:
        snapshots.append(
            pending.select("collection_id", F.lit(len(snapshots) + 1).alias("level"))
        )
        blocked = spread_join(
            pending,
            pending.selectExpr("collection_id AS source_id"),
            "source_id",
            "semi",
        )
        previous_count = pending_count
        pending, pending_count = store_and_count(staged, blocked)
    levels = (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("collection_id")
        .agg(F.max("level").alias("level"))
    )
    return rules.join(levels, "collection_id"), len(snapshots) - 1


def _build_definitions(collections: DataFrame, rules: DataFrame) -> DataFrame:
    """Build one row per collection with its ``level`` and the ``names``, ``includes`` and ``checks`` that define it.

    ``read_at`` lists the levels that depend on the collection, or is ``[0]`` if there are none.
    """
    is_include = F.col("relationship_type") == INCLUDE
    dependencies = rules.groupBy("collection_id", "level").agg(
        F.collect_list(F.when(is_include, F.col("source_id"))).alias("includes"),
        F.collect_list(
            F.when(~is_include, F.struct("source_id", "relationship_type"))
        ).alias("checks"),
    )
    reader_levels = rules.groupBy(F.col("source_id").alias("collection_id")).agg(
        F.sort_array(F.collect_set("level")).alias("read_at")
    )
    direct_names = F.array_remove(
        F.array_distinct(F.transform("direct_rules", name_key)), ""
    )
    return (
        collections.select("collection_id", direct_names.alias("names"))
        .join(dependencies, "collection_id", "left")
        .join(reader_levels, "collection_id", "left")
        .fillna(0, ["level"])
        .withColumn("read_at", F.coalesce("read_at", F.array(F.lit(0))))
    )


def _replicate_by_reader_level(members: DataFrame) -> DataFrame:
    """Emit one ``copy`` of the members per ``reader`` level, so each level scans only the rows it needs."""
    return members.select(
        "collection_id", "name", F.posexplode("read_at").alias("copy", "reader")
    )


def _explode_member_names(definitions: DataFrame) -> DataFrame:
    return definitions.select(
        "collection_id", "read_at", "checks", F.explode("names").alias("name")
    )


def _evaluate_membership(definitions: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the members of the given collections from the members of their sources.

    Candidates are looked up in their limiting and excluding sources, rather than the reverse, so a large
    source is not replicated for every collection limited to it. The include join is salted by name to
    distribute the fan-out of a source that many collections include.
    """
    source_members = sources.selectExpr(
        "collection_id AS source_id", "name", "true AS in_source"
    )
    direct_members = _explode_member_names(definitions)
    includes = definitions.select(
        "collection_id", "read_at", "checks", F.explode("includes").alias("source_id")
    )
    included_members = salted_join(
        source_members, includes, ["source_id"], spread_by="name"
    )
    violates_rule = F.col("in_source").isNotNull() == (
        F.col("relationship_type") == EXCLUDE
    )
    return (
        direct_members.unionByName(included_members.select(*direct_members.columns))
        .select("collection_id", "read_at", "name", F.inline_outer("checks"))
        .join(source_members, ["source_id", "name"], "left")
        .groupBy("collection_id", "read_at", "name")
        .agg(F.count_if(violates_rule).alias("bars"))
        .filter(F.col("bars") == 0)
        .drop("bars")
    )
