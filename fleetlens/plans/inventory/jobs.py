"""Jobs that process device records and hardware inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import defaults
from fleetlens.operators import duplicates, hardware, inventory
from fleetlens.sources.buckets import BucketSpec, write_bucketed
from fleetlens.sources.exports import export_csv
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir, are_colocated, read_table
from fleetlens.sources.versions import new_version

INVENTORY_TABLES = ("devices", "hardware_inventory")


def inventory_export(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    site_rules: hardware.SiteRules = defaults.SITE_RULES,
    default_domain: str = defaults.DEFAULT_DOMAIN,
) -> DataFrame:
    """Export active workstations with their hardware, addresses and OS for the asset database.

    Writes ``inventory_export`` as CSV with a header, sorted by machine ID, overwriting the previous export.
    """
    devices = read_table(spark, data_dir, "devices")
    components = read_table(spark, data_dir, "hardware_inventory")
    colocated = are_colocated(spark, data_dir, *INVENTORY_TABLES)
    assets = staged(
        inventory.inventory_export(
            devices, components, site_rules, default_domain, colocated
        )
    )
    export_csv(
        assets.orderBy("machine_id", "name", "owner"),
        output_folder(spark, output_dir, "inventory_export"),
    )
    return assets


def inventory_colocation(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the device and hardware tables by ``machine_id`` and return row counts per bucket.

    Writes a new version of ``colocated_inventory``. Pass it to the inventory jobs as their first data directory
    to join and group by machine without a shuffle. Defaults to one bucket per shuffle partition.
    """
    bucket_spec = BucketSpec(
        "machine_id", buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with new_version(
        spark, output_folder(spark, output_dir, "colocated_inventory")
    ) as version_dir:
        for table in INVENTORY_TABLES:
            write_bucketed(
                read_table(spark, data_dir, table),
                f"{version_dir}/{table}.parquet",
                bucket_spec,
            )
    device_counts, component_counts = (
        read_table(spark, version_dir, table)
        .groupBy(bucket_spec.bucket().alias("bucket"))
        .agg(F.count("*").alias(table))
        for table in INVENTORY_TABLES
    )
    return device_counts.join(component_counts, "bucket", "full").fillna(0)


def active_workstations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List active workstations, including those that have not reported hardware inventory yet."""
    workstations = inventory.filter_active_workstations(
        read_table(spark, data_dir, "devices")
    )
    return workstations.select("machine_id", "name", "full_domain", "last_logon")


def serial_number_report(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    serial: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """List computer serial numbers, optionally filtered by ``name`` or ``serial`` (``name`` takes precedence)."""
    components = read_table(spark, data_dir, "hardware_inventory")
    devices = read_table(spark, data_dir, "devices")
    return inventory.get_serial_numbers(components, devices, serial, name)


def device_classification(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    site_rules: hardware.SiteRules = defaults.SITE_RULES,
) -> DataFrame:
    """Classify computers by site, device type, chassis and normalized manufacturer name."""
    return hardware.classify_devices(
        read_table(spark, data_dir, "hardware_inventory"), site_rules
    )


def operating_system_names(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse operating system captions into a base name and an edition."""
    return hardware.parse_operating_system_names(
        read_table(spark, data_dir, "hardware_inventory")
    )


def hardware_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute CPU, memory and disk totals per machine."""
    return hardware.compute_hardware_totals(
        read_table(spark, data_dir, "hardware_inventory")
    )


def latest_bios(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the latest BIOS record for each machine."""
    components = read_table(spark, data_dir, "hardware_inventory")
    devices = read_table(spark, data_dir, "devices")
    return inventory.get_latest_bios(components, devices)


def latest_encryption(
    spark: SparkSession, data_dir: DataDir, *, drive: str = "C:"
) -> DataFrame:
    """Report the latest encryption status and method of ``drive`` on each computer."""
    return hardware.get_latest_encryption(
        read_table(spark, data_dir, "hardware_inventory"), drive
    )


def address_lists(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each device's MACs and its usable IPv4 addresses and subnets."""
    return inventory.get_address_lists(read_table(spark, data_dir, "devices"))


def device_org_units(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each device's organizational unit (OU)."""
    return inventory.extract_org_units(read_table(spark, data_dir, "devices"))


def duplicate_device_groups(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    placeholder_threshold: int = duplicates.PLACEHOLDER_THRESHOLD,
) -> DataFrame:
    """Group duplicate device records linked by a shared name, board ID or MAC address."""
    return duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "devices"), placeholder_threshold
    )
