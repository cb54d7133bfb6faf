"""Jobs that build reports from the latest diagnostic snapshot of each device."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens import defaults
from fleetlens.operators import calendars, compliance, diagnostics, schedules
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir, read_table
from fleetlens.sources.versions import replacement, write_tables

# Sections of the full report. The index includes row counts for COUNTED_SECTIONS only.
COUNTED_SECTIONS = {
    "certificates": compliance.certificate_inventory,
    "cache_items": diagnostics.cache_report,
    "windows": schedules.maintenance_windows,
    "deployments": diagnostics.client_deployments,
    "patches": diagnostics.patch_report,
    "problems": diagnostics.problem_devices,
    "software": diagnostics.software_inventory,
}
OTHER_SECTIONS = {
    "device_profiles": diagnostics.device_profiles,
    "business_hours": schedules.business_hours,
    "firewall_states": diagnostics.firewall_states,
}


def diagnostic_report_run(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Build the full fleet diagnostic report and return its index, which lists every device.

    Writes ``diagnostic_report`` with one table per section plus ``index``, overwriting the previous report.
    Snapshots are selected once for all sections, and the index row counts come from the written tables.
    """
    snapshots = staged(_read_current_snapshots(spark, data_dir))
    sections = {
        name: build_section(snapshots)
        for name, build_section in (COUNTED_SECTIONS | OTHER_SECTIONS).items()
    }
    output_path = output_folder(spark, output_dir, "diagnostic_report")
    with replacement(spark, output_path) as staging_dir:
        written_tables = write_tables(spark, staging_dir, sections)
        index = diagnostics.build_report_index(
            snapshots, {name: written_tables[name] for name in COUNTED_SECTIONS}
        )
        write_tables(spark, staging_dir, {"index": index})
    return spark.read.schema(index.schema).parquet(f"{output_path}/index.parquet")


def device_profiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each device's system, agent and network adapter details."""
    return diagnostics.device_profiles(_read_current_snapshots(spark, data_dir))


def ip_mac_resolution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the network adapter that each device responds on."""
    return diagnostics.resolve_macs(_read_current_snapshots(spark, data_dir))


def gateway_matches(
    spark: SparkSession, data_dir: DataDir, *, candidate_type: str | None = None
) -> DataFrame:
    """Match each device's configured gateways to server roles."""
    return diagnostics.match_gateways(
        _read_current_snapshots(spark, data_dir), candidate_type
    )


def problem_devices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the hardware components that are not working properly."""
    return diagnostics.problem_devices(_read_current_snapshots(spark, data_dir))


def software_inventory(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the installed and running software on each device."""
    return diagnostics.software_inventory(_read_current_snapshots(spark, data_dir))


def cache_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the content in each agent's cache."""
    return diagnostics.cache_report(_read_current_snapshots(spark, data_dir))


def client_deployments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the deployments of all types received by each device."""
    return diagnostics.client_deployments(_read_current_snapshots(spark, data_dir))


def client_patch_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each device's updates and hotfixes."""
    return diagnostics.patch_report(_read_current_snapshots(spark, data_dir))


def firewall_states(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report whether each of a device's three firewall profiles is enabled."""
    return diagnostics.firewall_states(_read_current_snapshots(spark, data_dir))


def maintenance_windows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decode the start time, duration and recurrence of each device's maintenance windows."""
    return schedules.maintenance_windows(_read_current_snapshots(spark, data_dir))


def maintenance_calendar(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    start: datetime = defaults.MONTH_START,
    end: datetime = defaults.MONTH_END,
) -> DataFrame:
    """Compute maintenance intervals per device and maintenance type within ``[start, end)``."""
    return calendars.compute_open_intervals(
        maintenance_windows(spark, data_dir), start, end
    )


def maintenance_window_text(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Format each device's maintenance windows as human-readable text."""
    return schedules.describe_windows(maintenance_windows(spark, data_dir))


def business_hours(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each device's business hours and working days."""
    return schedules.business_hours(_read_current_snapshots(spark, data_dir))


def _read_current_snapshots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return diagnostics.current_snapshots(
        read_table(spark, data_dir, "device_snapshots")
    )
