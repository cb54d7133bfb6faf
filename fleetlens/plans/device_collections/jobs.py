"""Jobs that report on device collections and their dependencies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlens import defaults
from fleetlens.operators import device_collections, membership
from fleetlens.sources.exports import format_report_name, export_csv, read_csv_export
from fleetlens.sources.parameters import Values, values_table
from fleetlens.sources.scratch import output_folder
from fleetlens.sources.tables import DataDir, read_table
from fleetlens.sources.versions import publish_tables


def collection_catalog_export(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    site_code: str = defaults.SITE_CODE,
    run_date: date = defaults.RUN_DATE,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Export a site's collections, optionally filtered by name, and return the report read back from the export.

    Writes ``Collections_M-d-yyyy`` as CSV with a header, sorted by name, overwriting any report for that date.
    """
    catalog = device_collections.get_collection_catalog(
        read_table(spark, data_dir, "device_collections"), site_code, names
    )
    output_path = output_folder(
        spark, output_dir, format_report_name("Collections", run_date)
    )
    return read_csv_export(
        spark,
        export_csv(catalog.orderBy("name", "collection_id"), output_path),
        catalog.schema,
    )


def collections_in_folder(
    spark: SparkSession, data_dir: DataDir, *, folder: str = defaults.IMPORT_FOLDER
) -> DataFrame:
    """List the collections in one console folder."""
    return device_collections.get_collections_in_folder(
        read_table(spark, data_dir, "device_collections"), folder
    )


def collection_dependencies(
    spark: SparkSession, data_dir: DataDir, *, collection_ids: Values | None = None
) -> DataFrame:
    """List the direct limit, include and exclude dependencies of all collections, or only ``collection_ids``."""
    selected_ids = (
        None
        if collection_ids is None
        else values_table(spark, collection_ids, "collection_id")
    )
    return device_collections.get_direct_dependencies(
        read_table(spark, data_dir, "device_collections"), of=selected_ids
    )


def collection_dependency_closure(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the transitive closure of collection dependencies, with the hop count for each."""
    return device_collections.compute_dependency_closure(
        read_table(spark, data_dir, "device_collections")
    )


def collection_effective_members(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    root: str = membership.ROOT_COLLECTION,
) -> DataFrame:
    """Evaluate the membership rules of all collections.

    Writes ``collection_membership`` with the table ``unresolved``: collections that have no members
    in the result because they are part of a dependency cycle or depend on one.
    """
    collections = read_table(spark, data_dir, "device_collections")
    devices = read_table(spark, data_dir, "devices")
    members, unresolved = membership.compute_effective_members(
        collections, devices, root
    )
    publish_tables(
        spark,
        output_folder(spark, output_dir, "collection_membership"),
        unresolved=unresolved,
    )
    return members
