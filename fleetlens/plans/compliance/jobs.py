"""Jobs that run compliance checks on the latest diagnostic snapshot of each device."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import defaults
from fleetlens.operators import compliance, readiness
from fleetlens.operators.diagnostics import current_snapshots
from fleetlens.operators.readiness import DEFAULT_THRESHOLDS, Thresholds
from fleetlens.sources.baselines import Setting, build_baseline_table
from fleetlens.sources.exports import export_csv, export_json
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir, read_table


def hardware_readiness(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Check whether each device meets the hardware requirements for the OS upgrade.

    Writes ``hardware_readiness`` with one compact JSON line per device, overwriting the previous results.
    """
    results = staged(
        readiness.hardware_readiness(
            _read_current_snapshots(spark, data_dir), thresholds
        )
    )
    json_records = results.selectExpr(
        "machine_id AS machineId",
        "return_code AS returnCode",
        "return_result AS returnResult",
        "return_reason AS returnReason",
        "logging",
    )
    export_json(json_records, output_folder(spark, output_dir, "hardware_readiness"))
    return results.drop("logging")


def readiness_checks(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Check each device's storage, memory, TPM, CPU and Secure Boot against the upgrade requirements."""
    return readiness.run_readiness_checks(
        _read_current_snapshots(spark, data_dir), thresholds
    )


def readiness_log_text(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each device's upgrade readiness result with the log text of every check."""
    return readiness.hardware_readiness(
        _read_current_snapshots(spark, data_dir), thresholds
    ).drop("overridden")


def upgrade_readiness_by_site(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count upgrade readiness results and blocking checks per site and manufacturer, with subtotals."""
    return readiness.summarize_readiness_by_site(
        _read_current_snapshots(spark, data_dir), thresholds
    )


def cpu_refusal_reasons(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report why each unsupported CPU is rejected for the upgrade, with its details formatted as in the log."""
    return readiness.get_cpu_rejection_reasons(_read_current_snapshots(spark, data_dir))


def cpu_support(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check whether the upgrade supports each device's CPU generation."""
    return readiness.check_cpu_support(_read_current_snapshots(spark, data_dir))


def pending_reboot_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Report which devices have a pending reboot, and why.

    Writes devices that responded to ``pending_reboots`` as CSV with a header, overwriting the previous
    report, and appends a 'computer,error' line for each remaining device to ``pending_reboot_errors``.
    """
    report = staged(
        compliance.pending_reboots(_read_current_snapshots(spark, data_dir))
    )
    has_error = F.col("error").isNotNull()
    export_csv(
        report.filter(~has_error).drop("error"),
        output_folder(spark, output_dir, "pending_reboots"),
    )
    errors = report.filter(has_error).select("computer", "error")
    errors.write.mode("append").csv(
        output_folder(spark, output_dir, "pending_reboot_errors"), escape='"'
    )
    return report


def tls_readiness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check that each device's OS and cipher suites support TLS 1.2."""
    return compliance.check_tls_readiness(_read_current_snapshots(spark, data_dir))


def missing_cipher_suites(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the cipher suites that each device still needs to enable for TLS 1.2."""
    return compliance.find_missing_cipher_suites(
        _read_current_snapshots(spark, data_dir)
    )


def certificate_compliance(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    serial: str = defaults.ROOT_CERTIFICATE_SERIAL,
) -> DataFrame:
    """Check that a root certificate is installed in the machine and user stores of each device."""
    return compliance.certificate_compliance(
        _read_current_snapshots(spark, data_dir), serial
    )


def certificate_inventory(
    spark: SparkSession, data_dir: DataDir, *, thumbprint: str | None = None
) -> DataFrame:
    """List each device's machine certificates, optionally filtered by a thumbprint pattern such as 'ab12*'."""
    return compliance.certificate_inventory(
        _read_current_snapshots(spark, data_dir), thumbprint=thumbprint
    )


def misplaced_root_certificates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find non-root certificates in machine root stores."""
    return compliance.misplaced_root_certificates(
        _read_current_snapshots(spark, data_dir)
    )


def config_drift(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    baseline: str | Iterable[Setting] | DataFrame = "workstation",
) -> DataFrame:
    """Compare each device's registry with a built-in baseline or a custom table of path, name and value."""
    return compliance.detect_config_drift(
        _read_current_snapshots(spark, data_dir), build_baseline_table(spark, baseline)
    )


def tls_registry_fixes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the registry values that must be set on each device to enable TLS 1.2."""
    baseline = build_baseline_table(spark, "tls")
    drift = compliance.detect_config_drift(
        _read_current_snapshots(spark, data_dir), baseline
    ).filter(F.col("status") != "OK")
    return drift.join(baseline, "setting").select(
        "machine_id", "path", "name", "value", "status", "wrong_value"
    )


def update_sources(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the update server configured by policy on each device."""
    return compliance.get_update_sources(_read_current_snapshots(spark, data_dir))


def enrollment_status(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    discovery_url: str = defaults.ENROLLMENT_URL,
) -> DataFrame:
    """Report whether each device is enrolled in cloud management and signed in."""
    return compliance.get_enrollment_status(
        _read_current_snapshots(spark, data_dir), discovery_url
    )


def _read_current_snapshots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return current_snapshots(read_table(spark, data_dir, "device_snapshots"))
