"""Per-machine attributes derived from the hardware inventory, which has one row per reported component."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import classify_by_substring, is_one_of, label
from fleetlens.functions.times import utc_text
from fleetlens.operators.joins import skewed_left_join, spread_join
from fleetlens.operators.ranking import top_n_per_key

# SMBIOS enclosure types, ordered by code starting at 1.
CHASSIS_NAMES = (
    "Other",
    "Unknown",
    "Desktop",
    "Low Profile Desktop",
    "Pizza Box",
    "Mini Tower",
    "Tower",
    "Portable",
    "Laptop",
    "Notebook",
    "Hand Held",
    "Docking Station",
    "All in One",
    "Sub Notebook",
    "Space-Saving",
    "Lunch Box",
    "Main System Chassis",
    "Expansion Chassis",
    "SubChassis",
    "Bus Expansion Chassis",
    "Peripheral Chassis",
    "RAID Chassis",
    "Rack Mount Chassis",
    "Sealed-case PC",
    "Multi-system chassis",
    "Compact PCI",
    "Advanced TCA",
    "Blade",
    "Blade Enclosure",
    "Tablet",
    "Convertible",
    "Detachable",
    "IoT Gateway",
    "Embedded PC",
    "Mini PC",
    "Stick PC",
)
# Enclosure codes that the asset database classifies as notebooks.
NOTEBOOK_CHASSIS = ("8", "9", "10", "11", "12", "14", "18", "21")
# Model and serial number reported by virtual machines. The asterisk is a literal, not a wildcard.
VIRTUAL_MODEL = "VMware Virtual Platform"
VIRTUAL_SERIAL = "VMWare*"
# (substring, canonical name) pairs for vendors; the first match wins.
MANUFACTURERS = (
    ("dell", "Dell"),
    ("ibm", "IBM"),
    ("compaq", "Compaq"),
    ("lenovo", "Lenovo"),
    ("fujitsu", "Fujitsu Siemens"),
    ("hp", "Hewlett-Packard"),
    ("hewlett", "Hewlett-Packard"),
    ("vm", "VMWare"),
)
# Substrings to strip from operating system captions, and editions to match. Both are applied in order.
CAPTION_STOPWORDS = ("enterprise", "standard", "edition", "®", "(R)", ",", "Microsoft")
OS_EDITIONS = ("Standard", "Enterprise", "Datacenter")

ENCRYPTION_COLUMNS = ("conversion_status", "method", "protection_status", "version")

SiteRules = Iterable[tuple[str, str]]


def filter_components(hardware: DataFrame, kind: str) -> DataFrame:
    """Filter the inventory to one component kind, such as ``computer``, ``bios`` or ``disk``."""
    return hardware.filter(F.col("kind") == kind)


def compute_hardware_totals(hardware: DataFrame) -> DataFrame:
    """Aggregate processor, memory and disk totals per machine in a single pass.

    Counts are null for component kinds the machine did not report. A missing or zero core count defaults to 1.
    """

    def component_value(kind: str, column: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(column))

    def count_components(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, 1))

    cores = F.sum(component_value("processor", "cores"))
    memory = F.sum(component_value("memory", "size_mb"))
    disk_size = F.sum(component_value("disk", "size_mb"))
    disk_free = F.sum(component_value("disk", "free_mb"))
    arch = F.when(F.max(component_value("processor", "is_64bit")) > 0, "x64").when(
        count_components("processor") > 0, "x86"
    )
    return hardware.groupBy("machine_id").agg(
        count_components("processor").alias("cpu_count"),
        F.when(cores != 0, cores).otherwise(1).alias("cpu_cores"),
        F.max(component_value("processor", "max_clock_mhz")).alias("cpu_speed"),
        F.min(component_value("processor", "name")).alias("cpu_name"),
        F.min(component_value("processor", "manufacturer")).alias("cpu_manufacturer"),
        arch.alias("cpu_architecture"),
        memory.alias("memory"),
        F.concat(memory.cast("string"), F.lit(" MB")).alias("memory_text"),
        count_components("memory").alias("memory_slot_count"),
        disk_size.alias("total_disk_space"),
        disk_free.alias("free_disk_space"),
        F.try_divide(100.0 * disk_free, disk_size).alias("percent_free_storage_space"),
    )


def get_current_bios(hardware: DataFrame) -> DataFrame:
    """Return the BIOS row with the highest instance key per machine, since report timestamps are unreliable."""
    return top_n_per_key(
        filter_components(hardware, "bios"), per=["machine_id"], by=["instance_key"]
    ).select(
        "machine_id",
        "serial_number",
        F.trim("manufacturer").alias("bios_manufacturer"),
        F.trim("version").alias("bios_version"),
        utc_text("release_date").alias("bios_date"),
    )


def get_latest_encryption(hardware: DataFrame, drive: str = "C:") -> DataFrame:
    """Return the latest encryption state of ``drive`` for each computer, filling missing values with 'N/A'."""
    reports = filter_components(hardware, "encryption").filter(
        is_one_of("drive", drive)
    )
    latest = top_n_per_key(reports, per=["machine_id"], by=["time_key", "instance_key"])
    computers = filter_components(hardware, "computer").select("machine_id").distinct()
    return (
        computers.join(latest, "machine_id", "left")
        .select("machine_id", *ENCRYPTION_COLUMNS)
        .fillna("N/A")
    )


def parse_operating_system_names(hardware: DataFrame) -> DataFrame:
    """Parse each operating system caption into a name and an edition; missing values become empty strings."""
    name = F.coalesce("caption", F.lit(""))
    for stopword in CAPTION_STOPWORDS:
        name = F.regexp_replace(name, f"(?i){re.escape(stopword)}", "")
    edition = classify_by_substring(
        "caption", zip(OS_EDITIONS, OS_EDITIONS, strict=True), F.lit("")
    )
    return filter_components(hardware, "os").select(
        "machine_id",
        "instance_key",
        F.trim(name).alias("operating_system"),
        edition.alias("os_edition"),
    )


def classify_devices(hardware: DataFrame, site_rules: SiteRules) -> DataFrame:
    """Derive the site, device type, chassis label and normalized manufacturer per computer and enclosure."""
    computers = filter_components(hardware, "computer").select(
        "machine_id",
        F.col("instance_key").alias("computer_key"),
        "name",
        "manufacturer",
        "model",
    )
    enclosures = filter_components(hardware, "enclosure").select(
        "machine_id", F.col("instance_key").alias("enclosure_key"), "chassis_type"
    )
    with_serial = spread_join(
        computers, get_current_bios(hardware), "machine_id", "left"
    )
    return skewed_left_join(with_serial, enclosures, "machine_id").select(
        "machine_id",
        "computer_key",
        "enclosure_key",
        resolve_site(F.col("name"), site_rules).alias("site"),
        device_type(
            F.col("model"), F.col("serial_number"), F.col("chassis_type")
        ).alias("device_type"),
        chassis_label(F.col("chassis_type")).alias("chassis_type"),
        normalize_manufacturer(F.col("manufacturer")).alias("manufacturer"),
    )


def resolve_site(name: Column, site_rules: SiteRules) -> Column:
    """Return the site of the first (substring, site) rule matching the computer name, defaulting to 'Global'."""
    return classify_by_substring(name, site_rules, F.lit("Global"))


def device_type(model: Column, serial_number: Column, chassis_code: Column) -> Column:
    """'Virtual Machine', 'Notebook' or, for everything else, 'Desktop'."""
    is_virtual = is_one_of(model, VIRTUAL_MODEL) | is_one_of(
        serial_number, VIRTUAL_SERIAL
    )
    is_notebook = chassis_code.isin(*NOTEBOOK_CHASSIS)
    return (
        F.when(is_virtual, "Virtual Machine")
        .when(is_notebook, "Notebook")
        .otherwise("Desktop")
    )


def chassis_label(chassis_code: Column) -> Column:
    """Format a chassis code as a label such as 'Laptop (9)'. Unknown codes get an empty name; null stays null."""
    name = F.coalesce(
        label(chassis_code, dict(enumerate(CHASSIS_NAMES, start=1))), F.lit("")
    )
    return F.concat(name, F.lit(" ("), chassis_code, F.lit(")"))


def normalize_manufacturer(manufacturer: Column) -> Column:
    """Map known vendors to their canonical name, leaving other values unchanged."""
    return classify_by_substring(manufacturer, MANUFACTURERS, manufacturer)
