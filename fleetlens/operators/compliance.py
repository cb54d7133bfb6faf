"""Compliance checks on device snapshots: reboots, certificates, TLS, registry settings and enrollment."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.lists import count_where, holds, joined, length
from fleetlens.functions.text import (
    is_one_of,
    is_true,
    matches,
    null_if_empty,
    parse_unsigned_int,
)
from fleetlens.operators.joins import salted_join

# The first Windows build with Component-Based Servicing.
FIRST_SERVICING_BUILD = 6001
MACHINE_STORES = ("My", "Root", "CA", "SMS")

# TLS 1.2 is built in from this Windows version; older versions need the hotfix. All need these cipher suites.
TLS_BUILT_IN_VERSION = (6, 3)
TLS_HOTFIX = "KB3140245"
REQUIRED_CIPHER_SUITES = (
    "TLS_ECDHE_RSA_WITH_AES_256_GCM_SHA384",
    "TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256",
    "TLS_DHE_RSA_WITH_AES_256_GCM_SHA384",
    "TLS_DHE_RSA_WITH_AES_128_GCM_SHA256",
)

# Registry locations of the update server and enrollments, and the marker for a Primary Refresh Token (PRT).
UPDATE_POLICY_KEY = r"HKLM:\SOFTWARE\Policies\Microsoft\Windows\WindowsUpdate"
UPDATE_SERVER_VALUE = "WUServer"
ENROLLMENTS_KEY = r"HKLM:\SOFTWARE\Microsoft\Enrollments"
DISCOVERY_URL_VALUE = "DiscoveryServiceFullURL"
TOKEN_PRESENT = "AzureAdPrt : YES"


def pending_reboots(snapshots: DataFrame) -> DataFrame:
    """Return each device's five pending-reboot flags and whether any is set, or the error that prevented collection.

    A flag is null where it does not apply: servicing on older builds, and the agent flag if there is no agent.
    """
    return snapshots.select(
        "machine_id",
        F.col("machine_name").alias("computer"),
        *[value.alias(name) for name, value in reboot_columns().items()],
    )


def reboot_columns() -> dict[str, Column]:
    """Return the column expressions of ``pending_reboots``, for reports that need only some of them."""
    reboot = F.col("reboot")
    agent = reboot["agent"]
    is_renamed = ~F.lower(reboot["active_name"]).eqNullSafe(
        F.lower(reboot["configured_name"])
    )
    flags = {
        "servicing": F.when(
            reboot["build"] >= FIRST_SERVICING_BUILD,
            holds(reboot["servicing_keys"], "RebootPending"),
        ),
        "update_required": holds(reboot["update_keys"], "RebootRequired"),
        "computer_rename": is_renamed
        | holds(reboot["netlogon_keys"], "JoinDomain", "AvoidSpnSet"),
        "file_rename": length(reboot["pending_renames"]) > 0,
    }
    agent_pending = F.when(agent.isNotNull(), is_true(agent["hard"] | agent["soft"]))
    columns = {
        **flags,
        "renames": joined(reboot["pending_renames"]),
        "agent_pending": agent_pending,
        "reboot_pending": F.greatest(*flags.values(), agent_pending),
    }
    error = F.when(reboot.isNull(), "not collected").otherwise(reboot["error"])
    return {
        **{name: F.when(error.isNull(), column) for name, column in columns.items()},
        "error": error,
    }


def certificate_compliance(snapshots: DataFrame, serial: str) -> DataFrame:
    """Count the copies of a root certificate in each device's machine and user stores.

    ``compliant`` is false only if the certificate is in the machine store but not the user store, so a
    device with no copies passes; ``in_both_stores`` is the stricter check.
    """

    def count_copies(scope: str) -> Column:
        return count_where(
            "certificates",
            lambda c: is_one_of(c["serial"], serial)
            & is_one_of(c["store"], "Root")
            & is_one_of(c["scope"], scope),
        )

    in_machine_store = F.col("machine_copies") > 0
    in_user_store = F.col("user_copies") > 0
    return snapshots.select(
        "machine_id",
        count_copies("machine").alias("machine_copies"),
        count_copies("user").alias("user_copies"),
    ).withColumns(
        {
            "compliant": ~in_machine_store | in_user_store,
            "in_both_stores": in_machine_store & in_user_store,
        }
    )


def certificate_inventory(
    snapshots: DataFrame,
    stores: Sequence[str] = MACHINE_STORES,
    thumbprint: str | None = None,
) -> DataFrame:
    """List the certificates in the given machine stores.

    ``thumbprint`` is a case-insensitive wildcard pattern: ``*`` matches any text and ``?`` any single character.
    """
    certificates = snapshots.select("machine_id", F.inline("certificates")).filter(
        is_one_of("scope", "machine") & is_one_of("store", *stores)
    )
    if thumbprint is not None:
        escaped = re.sub(r"[\\%_]", r"\\\g<0>", thumbprint)
        certificates = certificates.filter(
            F.col("thumbprint").ilike(escaped.replace("*", "%").replace("?", "_"))
        )
    return certificates.drop("scope", "serial")


def misplaced_root_certificates(snapshots: DataFrame) -> DataFrame:
    """Find machine root certificates that are not self-issued; they cause web servers to reject clients with 403."""
    return (
        certificate_inventory(snapshots, stores=["Root"])
        .filter(~F.lower("issuer").eqNullSafe(F.lower("subject")))
        .select("machine_id", "thumbprint", "subject", "issuer")
    )


def check_tls_readiness(
    snapshots: DataFrame, required_suites: Sequence[str] = REQUIRED_CIPHER_SUITES
) -> DataFrame:
    """Return each device's TLS 1.2 hotfix status and missing cipher suites."""
    version = F.col("facts.os_version")
    status = (
        F.when(~is_true(matches(version, r"[0-9]{1,9}(\.[0-9]{1,9}){1,3}")), "UNKNOWN")
        .when(
            F.split(version, r"\.").try_cast("array<int>")
            >= F.lit(list(TLS_BUILT_IN_VERSION)),
            "NOT_NEEDED",
        )
        .when(holds("hotfixes.hotfix_id", TLS_HOTFIX), "READY")
        .otherwise("HOTFIX_MISSING")
    )
    missing = F.array_join(_missing_suites(required_suites), ";")
    return snapshots.select(
        "machine_id", status.alias("status"), missing.alias("missing_ciphers")
    )


def find_missing_cipher_suites(
    snapshots: DataFrame, required_suites: Sequence[str] = REQUIRED_CIPHER_SUITES
) -> DataFrame:
    """Return one row per device and required cipher suite that is not enabled on it."""
    return snapshots.select(
        "machine_id",
        "machine_name",
        F.explode(_missing_suites(required_suites)).alias("suite"),
    )


def detect_config_drift(snapshots: DataFrame, baseline: DataFrame) -> DataFrame:
    """Report 'OK', 'MISSING' or 'DIFFERENT' for each device and baseline row (setting, path, name, value).

    Paths and names are case-insensitive; values are not. The baseline is only joined, so it can be any size.
    """

    def normalize_keys(entries: DataFrame) -> DataFrame:
        return entries.withColumns({"path": F.lower("path"), "name": F.lower("name")})

    baseline_values = normalize_keys(
        baseline.select("setting", "path", "name", F.col("value").alias("wanted"))
    )
    matches_baseline = is_true(F.col("value") == F.col("wanted"))
    actual = (
        normalize_keys(snapshots.select("machine_id", F.inline("registry")))
        .join(baseline_values, ["path", "name"])
        .groupBy("machine_id", "setting")
        .agg(
            F.when(F.bool_and(matches_baseline), "OK")
            .otherwise("DIFFERENT")
            .alias("status"),
            F.min(F.when(~matches_baseline, F.col("value"))).alias("wrong_value"),
        )
    )
    expected = salted_join(
        snapshots.select("machine_id"),
        baseline.select("setting").distinct(),
        [],
        "machine_id",
    )
    return expected.join(actual, ["machine_id", "setting"], "left").fillna(
        {"status": "MISSING"}
    )


def get_update_sources(snapshots: DataFrame) -> DataFrame:
    """Return the update server URL, host and port for each device that has the setting."""
    return snapshots.filter(F.exists("registry", _is_update_server_setting)).select(
        "machine_id",
        *[value.alias(name) for name, value in update_source_columns().items()],
    )


def update_source_columns() -> dict[str, Column]:
    """Return the column expressions of ``get_update_sources``; they are null for devices without the setting."""
    url = F.get(F.filter("registry", _is_update_server_setting), 0)["value"]
    host, port = (
        F.regexp_extract(url, "//([^/:]*):?([^/]*)", group) for group in (1, 2)
    )
    return {
        "url": url,
        "host": null_if_empty(F.lower(host)),
        "port": parse_unsigned_int(port, max_digits=5),
    }


def get_enrollment_status(snapshots: DataFrame, discovery_url: str) -> DataFrame:
    """Count each device's enrollments that use the discovery URL, and check for a Primary Refresh Token."""
    key_pattern = re.escape(ENROLLMENTS_KEY.lower()) + r"\\[^\\]+"

    def is_enrollment(entry: Column) -> Column:
        matches_url = is_one_of(entry["name"], DISCOVERY_URL_VALUE) & is_one_of(
            entry["value"], discovery_url
        )
        return matches_url & matches(F.lower(entry["path"]), key_pattern)

    keys = F.transform(F.filter("registry", is_enrollment)["path"], F.lower)
    return snapshots.select(
        "machine_id",
        length(F.array_distinct(keys)).alias("enrollments"),
        is_true(F.col("join_output").contains(TOKEN_PRESENT)).alias("has_token"),
    )


def _missing_suites(required_suites: Sequence[str]) -> Column:
    return F.array_compact(
        F.array(
            *[
                F.when(~holds("cipher_suites", suite), suite)
                for suite in required_suites
            ]
        )
    )


def _is_update_server_setting(entry: Column) -> Column:
    return is_one_of(entry["name"], UPDATE_SERVER_VALUE) & is_one_of(
        entry["path"], UPDATE_POLICY_KEY
    )
