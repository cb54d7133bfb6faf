"""Catalog and dependency queries for collections (named groups of devices)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import is_one_of, label, unpadded
from fleetlens.operators.graphs import transitive_closure
from fleetlens.operators.joins import spread_join

LIMIT, INCLUDE, EXCLUDE = 1, 2, 3
RELATIONSHIP_VERBS = {LIMIT: "Limited To", INCLUDE: "Include", EXCLUDE: "Exclude"}
CATALOG_COLUMNS = (
    "name",
    "collection_id",
    "object_path",
    "member_count",
    "limit_to_name",
    "is_reference",
    "last_change",
    "comment",
)


def get_collection_catalog(
    collections: DataFrame,
    id_prefix: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Return collection metadata, optionally filtered by ID prefix (a site code) and by name."""
    if id_prefix is not None:
        collections = collections.filter(
            F.lower("collection_id").startswith(id_prefix.lower())
        )
    if names is not None:
        collections = collections.filter(
            unpadded("name").isin([name.rstrip(" ").lower() for name in names])
        )
    return collections.select(*CATALOG_COLUMNS)


def get_collections_in_folder(collections: DataFrame, folder: str) -> DataFrame:
    """Return the ID and name of each collection in a console folder."""
    return collections.filter(is_one_of("folder_name", folder)).select(
        "collection_id", "name"
    )


def get_direct_dependencies(
    collections: DataFrame, of: DataFrame | None = None
) -> DataFrame:
    """Return each collection's limit, include and exclude dependencies, e.g. 'Include Laptops (FLT00012)'.

    If given, ``of`` is inner-joined on ``collection_id``, which filters the report and adds its other columns.
    """
    dependents = collections.select(
        "collection_id", F.col("name").alias("collection_name"), "dependencies"
    )
    if of is not None:
        dependents = dependents.join(of, "collection_id")
    sources = collections.select(
        F.col("collection_id").alias("source_id"), F.col("name").alias("source_name")
    )
    type_label = label(F.col("relationship_type"), RELATIONSHIP_VERBS)
    relationship = F.concat(
        type_label, F.lit(" "), "source_name", F.lit(" ("), "source_id", F.lit(")")
    )
    passthrough_columns = [
        column for column in dependents.columns if column != "dependencies"
    ]
    return (
        spread_join(
            dependents.select(*passthrough_columns, F.inline("dependencies")),
            sources,
            "source_id",
        )
        .select(
            *passthrough_columns,
            "source_id",
            "source_name",
            relationship.alias("relationship")
        )
        .distinct()
    )


def compute_dependency_closure(collections: DataFrame) -> DataFrame:
    """Return each collection's direct and transitive dependencies, with the minimum hop count."""
    edges = get_valid_dependencies(collections).selectExpr(
        "collection_id AS source", "source_id AS target"
    )
    return transitive_closure(edges).toDF("collection_id", "source_id", "hops")


def get_valid_dependencies(collections: DataFrame) -> DataFrame:
    """Return the distinct dependencies with a known relationship type and an existing source collection."""
    rules = collections.select(
        "collection_id", F.inline(F.array_distinct("dependencies"))
    )
    sources = collections.select(F.col("collection_id").alias("source_id"))
    return spread_join(
        rules.filter(F.col("relationship_type").isin(*RELATIONSHIP_VERBS)),
        sources,
        "source_id",
        "semi",
    )
