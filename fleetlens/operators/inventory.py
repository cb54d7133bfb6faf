"""Asset reports that combine the site's device records with the hardware inventory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.lists import joined
from fleetlens.functions.text import equals_unpadded
from fleetlens.functions.times import utc_text
from fleetlens.operators.hardware import (
    SiteRules,
    chassis_label,
    filter_components,
    get_current_bios,
    device_type,
    compute_hardware_totals,
    parse_operating_system_names,
    resolve_site,
    normalize_manufacturer,
)
from fleetlens.operators.joins import spread_join

# Export columns, in the order the asset database expects.
EXPORT_COLUMNS = (
    "machine_id",
    "site",
    "owner",
    "name",
    "device_type",
    "manufacturer",
    "model",
    "chassis_type",
    "serial_number",
    "domain",
    "cpu_count",
    "cpu_cores",
    "cpu_speed",
    "cpu_name",
    "cpu_manufacturer",
    "cpu_architecture",
    "memory",
    "memory_text",
    "memory_slot_count",
    "bios_date",
    "bios_manufacturer",
    "bios_guid",
    "bios_version",
    "total_disk_space",
    "free_disk_space",
    "mac_address",
    "ip_address",
    "ip_subnet",
    "operating_system",
    "os_edition",
    "last_logon_time",
    "percent_free_storage_space",
)


def filter_active_workstations(devices: DataFrame) -> DataFrame:
    """Return active, non-obsolete workstations, excluding those where either flag is null."""
    return devices.filter(
        equals_unpadded("system_role", "Workstation")
        & F.col("active")
        & ~F.col("obsolete")
    )


def get_address_lists(devices: DataFrame) -> DataFrame:
    """Return each device's MACs and usable IPv4 addresses and subnets as sorted, ';'-delimited strings."""
    return devices.select("machine_id", *_address_columns())


def get_latest_bios(hardware: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each machine's current BIOS record with its SMBIOS GUID from the device table."""
    bios_guids = devices.select("machine_id", F.col("smbios_guid").alias("bios_guid"))
    return get_current_bios(hardware).join(bios_guids, "machine_id", "left")


def inventory_export(
    devices: DataFrame,
    hardware: DataFrame,
    site_rules: SiteRules,
    default_domain: str,
    colocated: bool = False,
) -> DataFrame:
    """Build one asset row per active workstation and distinct computer, enclosure and operating system report.

    All other component kinds are first reduced to one row per machine. The three kinds that can repeat are
    deduplicated on their exported columns before the join, which avoids a shuffle to deduplicate the wide result.
    Inputs that are ``colocated`` by ``machine_id`` are not shuffled at all, so skewed keys are not split.
    """
    workstations = filter_active_workstations(devices).select(
        "machine_id",
        "smbios_guid",
        F.coalesce("full_domain", F.lit(default_domain)).alias("domain"),
        utc_text("last_logon").alias("last_logon_time"),
        *_address_columns(),
    )
    computers = filter_components(hardware, "computer").select(
        "machine_id",
        "name",
        "model",
        F.col("user_name").alias("owner"),
        normalize_manufacturer(F.col("manufacturer")).alias("manufacturer"),
    )
    enclosures = filter_components(hardware, "enclosure").select(
        "machine_id", F.col("chassis_type").alias("chassis_code")
    )
    operating_systems = parse_operating_system_names(hardware).drop("instance_key")
    machines = (
        workstations.join(compute_hardware_totals(hardware), "machine_id")
        .join(
            get_current_bios(hardware).withColumn("has_bios", F.lit(True)),
            "machine_id",
            "left",
        )
        .join(enclosures.distinct(), "machine_id", "left")
        .join(operating_systems.distinct(), "machine_id", "left")
    )
    join_fn = DataFrame.join if colocated else spread_join
    assets = join_fn(computers.distinct(), machines, "machine_id")
    return assets.withColumns(
        {
            "site": resolve_site(F.col("name"), site_rules),
            "device_type": device_type(
                F.col("model"), F.col("serial_number"), F.col("chassis_code")
            ),
            "chassis_type": chassis_label(F.col("chassis_code")),
            "bios_guid": F.when(F.col("has_bios"), F.col("smbios_guid")),
            "operating_system": F.coalesce("operating_system", F.lit("")),
            "os_edition": F.coalesce("os_edition", F.lit("")),
        }
    ).select(*EXPORT_COLUMNS)


def get_serial_numbers(
    hardware: DataFrame,
    devices: DataFrame,
    serial: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Return the computer name, serial number and vendor per BIOS row, optionally filtered by name or serial.

    ``name`` takes precedence if both are given. Both filters ignore case and trailing spaces.
    """
    bios = filter_components(hardware, "bios").select(
        "machine_id", "instance_key", "serial_number", "manufacturer"
    )
    report = bios.join(
        devices.select("machine_id", F.col("name").alias("computer_name")), "machine_id"
    )
    if name:
        report = report.filter(equals_unpadded("computer_name", name))
    elif serial:
        report = report.filter(equals_unpadded("serial_number", serial))
    return report.select(
        "machine_id", "instance_key", "computer_name", "serial_number", "manufacturer"
    )


def extract_org_units(devices: DataFrame) -> DataFrame:
    """Extract each device's organizational unit from the second component of its distinguished name."""
    parent_rdn = F.get(F.split("distinguished_name", r"(?<!\\),", 3), 1)
    return devices.filter(F.col("distinguished_name").isNotNull()).select(
        "machine_id",
        "name",
        F.regexp_replace(parent_rdn, r"\A[^=]*=", "").alias("org_unit"),
    )


def _address_columns() -> list[Column]:
    def is_usable_ipv4(address: Column) -> Column:
        return (
            address.like("%.%.%.%")
            & ~address.startswith("169.")
            & (address != "0.0.0.0")
        )

    return [
        joined(F.sort_array("mac_addresses")).alias("mac_address"),
        joined(F.sort_array(F.filter("ip_addresses", is_usable_ipv4))).alias(
            "ip_address"
        ),
        joined(F.sort_array(F.filter("ip_subnets", is_usable_ipv4))).alias("ip_subnet"),
    ]
