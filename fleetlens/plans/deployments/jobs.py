"""Jobs that analyze the application deployment states reported by devices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import defaults
from fleetlens.operators import coverage, deployments, device_collections
from fleetlens.operators.membership import ROOT_COLLECTION, compute_effective_members
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir, read_table
from fleetlens.sources.versions import publish_tables


def app_deployment_report(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    application: str = defaults.APPLICATION,
) -> DataFrame:
    """Report one application's deployment state history on valid devices, with human-readable states.

    Writes ``app_deployment_report``, newest message first.
    """
    results, devices, collections = _read_inputs(spark, data_dir)
    report = deployments.build_deployment_report(
        results, devices, _get_application_deployments(collections, application)
    )
    output_path = output_folder(spark, output_dir, "app_deployment_report")
    sorted_report = report.orderBy(
        F.desc("last_message_time"), "computer_name", "assignment_id"
    )
    return publish_tables(spark, output_path, report=sorted_report)["report"]


def app_deployment_pivot(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count devices per application and target collection, pivoted by outcome."""
    return deployments.pivot_deployment_outcomes(*_read_inputs(spark, data_dir))


def app_targeting_review(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    application: str = defaults.APPLICATION,
) -> DataFrame:
    """Explain an application's targeting by listing its target collections' limit, include and exclude rules.

    Writes ``app_targeting_review`` with the tables ``targeted_collections`` and ``dependencies``.
    """
    results, devices, collections = _read_inputs(spark, data_dir)
    targeted = staged(
        deployments.targeted_collections(
            results, devices, _get_application_deployments(collections, application)
        )
    )
    return publish_tables(
        spark,
        output_folder(spark, output_dir, "app_targeting_review"),
        targeted_collections=device_collections.get_collection_catalog(
            collections
        ).join(targeted, "collection_id"),
        dependencies=device_collections.get_direct_dependencies(
            collections, of=targeted
        ),
    )["dependencies"]


def deployment_coverage_run(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    root: str = ROOT_COLLECTION,
) -> DataFrame:
    """Count each deployment's targeted devices by status, along with untargeted devices that report results.

    Writes ``deployment_coverage`` with the table ``exceptions``: the silent, failed and untargeted devices.
    """
    collections = read_table(spark, data_dir, "device_collections")
    devices = read_table(spark, data_dir, "devices")
    results = read_table(spark, data_dir, "deployment_results")
    coverage_report = coverage.deployment_coverage(
        collections,
        compute_effective_members(collections, devices, root),
        devices,
        results,
    )
    exceptions = coverage_report.devices.filter(
        F.col("standing").isin(*coverage.ATTENTION_STATUSES)
    )
    publish_tables(
        spark,
        output_folder(spark, output_dir, "deployment_coverage"),
        exceptions=exceptions,
    )
    return coverage_report.counts


def metered_usage(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    rule_name: str = defaults.APPLICATION,
    as_of: date = defaults.RUN_DATE,
    days: int = deployments.USAGE_DAYS,
) -> DataFrame:
    """List recent usage records for a metered program, with device details."""
    return deployments.metered_usage(
        read_table(spark, data_dir, "devices"), rule_name, as_of, days
    )


def unused_installations(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: date = defaults.RUN_DATE,
    days: int = deployments.USAGE_DAYS,
) -> DataFrame:
    """Count each application's installations with no usage in the lookback period."""
    return deployments.count_unused_installations(
        *_read_inputs(spark, data_dir), as_of, days
    )


def _read_inputs(spark: SparkSession, data_dir: DataDir) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table)
        for table in ("deployment_results", "devices", "device_collections")
    ]


def _get_application_deployments(collections: DataFrame, application: str) -> DataFrame:
    """Stage the application's deployments so Spark sees their small size and filters results without a shuffle."""
    return staged(deployments.assignments(collections, application))
