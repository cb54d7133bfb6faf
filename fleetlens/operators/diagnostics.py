"""Build the sections of a device's diagnostic report.

The collector uploads many snapshots per device. ``current_snapshots`` selects the latest one; the
other operators here and in ``compliance``, ``readiness`` and ``schedules`` process each input
snapshot independently.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import is_true, null_if_empty
from fleetlens.functions.times import packed_time, utc_text
from fleetlens.operators.ranking import top_n_per_key

POLICY_KINDS = ("baseline", "application", "update")
# Maps the agent's advertisement classes to deployment kinds.
ADVERTISEMENT_KINDS = {
    "CCM_SoftwareDistribution": "package",
    "CCM_TaskSequence": "task_sequence",
}
FIREWALL_PROFILES = ("Domain", "Private", "Public")
REPORT_TIME_FORMAT = "yyyy-MM-dd-HH-mm"


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to the latest snapshot per device. Only columns used downstream are read and shuffled."""
    return top_n_per_key(
        snapshots, per=["machine_id"], by=["collected_at", "snapshot_id"]
    )


def device_profiles(snapshots: DataFrame) -> DataFrame:
    """Return machine, operating system and agent details per network adapter, preferring IPv4 over IPv6."""
    return snapshots.select(
        "machine_id", "machine_name", "facts", F.inline_outer("adapters")
    ).select(
        "machine_id",
        "machine_name",
        "facts.domain",
        "facts.manufacturer",
        "facts.model",
        "facts.memory_mb",
        "facts.os_caption",
        F.when(F.col("facts.os_major") >= 10, 10).otherwise(7).alias("os_family"),
        packed_time(F.col("facts.install_date")).alias("install_date"),
        packed_time(F.col("facts.last_boot")).alias("last_boot"),
        "facts.site_code",
        "facts.agent_version",
        F.col("alias").alias("adapter"),
        F.coalesce("ipv4", "ipv6").alias("ip"),
        F.coalesce("gateway_v4", "gateway_v6").alias("gateway"),
    )


def resolve_macs(snapshots: DataFrame) -> DataFrame:
    """Return the MAC address of each adapter that has a reachable device's first resolved IP address.

    Unreachable and unmatched devices are kept with a null ``mac``.
    """
    ip = F.when(F.col("reachable"), F.get("resolved_ips", 0))
    matching_adapters = F.filter(
        "adapters", lambda adapter: F.array_contains(adapter["ips"], ip)
    )
    return snapshots.select(
        "machine_id",
        "machine_name",
        is_true("reachable").alias("online"),
        ip.alias("ip"),
        F.explode_outer(matching_adapters["mac"]).alias("mac"),
    )


def match_gateways(
    snapshots: DataFrame, candidate_type: str | None = None
) -> DataFrame:
    """Return the server candidates whose first URL segment matches one of the device's gateways.

    ``role_id`` is the last URL segment. Gateway matching is case-sensitive. ``candidate_type`` optionally
    filters the candidates by type, e.g. 'Internet'.
    """
    gateways = snapshots.select(
        "machine_id",
        "server_candidates",
        F.explode(F.split("facts.gateways", ";")).alias("gateway"),
    ).filter(F.col("gateway") != "")
    matching_servers = F.filter(
        "server_candidates",
        lambda server: F.substring_index(server["url"], "/", 1) == F.col("gateway"),
    )
    matches = gateways.select("machine_id", "gateway", F.inline(matching_servers))
    if candidate_type is not None:
        matches = matches.filter(F.lower("type") == candidate_type.lower())
    return matches.withColumn("role_id", F.substring_index("url", "/", -1))


def problem_devices(snapshots: DataFrame) -> DataFrame:
    """Return the Plug and Play devices with a nonzero or null error code."""
    return snapshots.select("machine_id", F.inline("pnp_devices")).filter(
        ~F.col("error_code").eqNullSafe(0)
    )


def cache_report(snapshots: DataFrame) -> DataFrame:
    """Return one row per cache item, with its last-referenced time and the configured cache size."""
    items = snapshots.select("machine_id", "cache_size", F.inline("cache_items"))
    return items.withColumn("last_referenced", packed_time(F.col("last_referenced")))


def software_inventory(snapshots: DataFrame) -> DataFrame:
    """Combine device drivers, security products, programs, processes and services into a long-format table."""
    return _explode_arrays(
        snapshots,
        [
            "kind",
            "name",
            "manufacturer",
            "version",
            "category",
            "location",
            "pid",
            "command_line",
            "status",
        ],
        drivers={
            "kind": F.lit("driver"),
            "name": "name",
            "manufacturer": "manufacturer",
            "version": "version",
        },
        security_products={
            "kind": F.lit("security"),
            "name": "name",
            "category": "category",
        },
        programs={"kind": F.lit("program"), "name": "name", "location": "location"},
        processes={
            "kind": F.lit("process"),
            "name": "name",
            "pid": "pid",
            "command_line": "command_line",
        },
        services={"kind": F.lit("service"), "name": "name", "status": "status"},
    )


def client_deployments(snapshots: DataFrame) -> DataFrame:
    """Return each device's baseline, application, update, package and task sequence deployments."""
    deployments = _explode_arrays(
        snapshots,
        [
            "kind",
            "class_name",
            "deployment_id",
            "package_id",
            "name",
            "start_time",
            "deadline",
        ],
        policy_assignments={
            "kind": "kind",
            "deployment_id": "assignment_id",
            "name": "name",
            "start_time": "start_time",
            "deadline": "deadline",
        },
        advertisements={
            "class_name": "class_name",
            "deployment_id": "advertisement_id",
            "package_id": "package_id",
            "name": "name",
            "start_time": "active_time",
        },
    )
    kind = F.when(F.col("kind").isin(*POLICY_KINDS), F.col("kind"))
    for class_name, deployment_kind in ADVERTISEMENT_KINDS.items():
        kind = kind.when(F.lower("class_name") == class_name.lower(), deployment_kind)
    parsed_times = {
        column: packed_time(F.col(column)) for column in ("start_time", "deadline")
    }
    return (
        deployments.withColumns({"kind": kind, **parsed_times})
        .filter(F.col("kind").isNotNull())
        .drop("class_name")
    )


def patch_report(snapshots: DataFrame) -> DataFrame:
    """Combine managed update states, other installed updates and hotfixes into a long-format table."""
    installed_status = F.lit("Installed")
    return _explode_arrays(
        snapshots.withColumn(
            "others",
            F.filter("installed_updates", lambda update: update["is_installed"]),
        ),
        ["source", "patch_id", "title", "status", "installed_on"],
        client_updates={
            "source": F.lit("update"),
            "patch_id": "update_id",
            "title": "title",
            "status": "status",
        },
        others={"source": F.lit("other"), "title": "title", "status": installed_status},
        hotfixes={
            "source": F.lit("hotfix"),
            "patch_id": "hotfix_id",
            "title": "description",
            "status": installed_status,
            "installed_on": "installed_on",
        },
    )


def firewall_states(snapshots: DataFrame) -> DataFrame:
    """Parse each firewall profile's state: the last word two lines below its heading in the console output."""
    text = F.replace("firewall_output", F.lit("\r"), F.lit(""))

    def extract_state(profile: str) -> Column:
        line = F.regexp_extract(
            text, rf"(?i){profile} Profile[^\n]*\n[^\n]*\n([^\n]*)", 1
        )
        return null_if_empty(F.substring_index(F.rtrim(line), " ", -1)).alias(
            f"{profile.lower()}_state"
        )

    return snapshots.select("machine_id", *map(extract_state, FIREWALL_PROFILES))


def build_report_index(
    snapshots: DataFrame, sections: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each device's report name and row count per section."""
    report_name = F.concat_ws(
        "-", "machine_name", utc_text("collected_at", REPORT_TIME_FORMAT)
    )
    section_dfs = [
        section.select("machine_id", F.lit(title).alias("section"))
        for title, section in sections.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, section_dfs)
        .groupBy("machine_id")
        .agg(
            *[F.count_if(F.col("section") == title).alias(title) for title in sections]
        )
    )
    reports = snapshots.select("machine_id", report_name.alias("report_name"))
    return reports.join(counts, "machine_id", "left").fillna(0, list(sections))


def _explode_arrays(
    snapshots: DataFrame, columns: list[str], **mappings: Mapping[str, str | Column]
) -> DataFrame:
    """Explode several array columns into rows with a common schema, in a single pass over the snapshots.

    Each keyword names an array column and maps output columns to element fields or literals.
    Unmapped output columns are null.
    """

    def align_schema(array_name: str, mapping: Mapping[str, str | Column]) -> Column:
        def to_struct(item: Column) -> Column:
            values = {
                column: item[source] if isinstance(source, str) else source
                for column, source in mapping.items()
            }
            return F.struct(
                *[values.get(column, F.lit(None)).alias(column) for column in columns]
            )

        return F.transform(array_name, to_struct)

    non_null_arrays = F.array_compact(
        F.array(*[align_schema(name, mapping) for name, mapping in mappings.items()])
    )
    return snapshots.select("machine_id", F.inline(F.flatten(non_null_arrays)))
