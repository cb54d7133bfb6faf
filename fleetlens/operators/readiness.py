"""Hardware readiness checks for the operating system upgrade."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.bits import extract_bits
from fleetlens.functions.lists import holds
from fleetlens.functions.text import is_one_of, is_true, label, mentions, trim_or_empty
from fleetlens.operators.totals import with_grand_total


@dataclass(frozen=True)
class Thresholds:
    """Minimum hardware requirements. Clock speed must exceed its threshold; the other values may equal theirs."""

    disk_gb: int = 64
    memory_gb: int = 4
    clock_mhz: int = 1000
    logical_cores: int = 2
    address_width: int = 64


DEFAULT_THRESHOLDS = Thresholds()
PASS = "PASS"
FAIL = "FAIL"
UNDETERMINED = "UNDETERMINED"
# Maps each check's result column to its name in probes, reasons and log text, in reporting order.
CHECKS = {
    "storage": "Storage",
    "memory": "Memory",
    "tpm": "TPM",
    "processor": "Processor",
    "secure_boot": "SecureBoot",
}
RETURN_RESULTS = {
    0: "CAPABLE",
    1: "NOT CAPABLE",
    -1: "UNDETERMINED",
    -2: "FAILED TO RUN",
}

# Processor vendors and architecture codes as Windows reports them.
INTEL = "GenuineIntel"
AMD = "AuthenticAMD"
QUALCOMM = "Qualcomm Technologies Inc"
X86_ARCHITECTURES, ARM64_ARCHITECTURE = (0, 9), 12
# Intel family 6 models whose stepping 9 spans two generations, mapped to the newer generation's platform id.
NEWER_INTEL_PLATFORMS = {142: 16, 158: 8}
# This older processor is exempt, but only in these two device models.
EXEMPT_CPU = "i7-7820hq cpu @ 2.90ghz"
EXEMPT_MODELS = ("surface studio 2", "precision 5520")

CPU_REJECTION_REASONS = {
    "NO_VENDOR": "it names no vendor",
    "ARCHITECTURE": "its architecture is neither x86 nor ARM64",
    "VENDOR": "its vendor is not accepted for this architecture",
    "ATOMICS": "it lacks atomic instructions",
    "PLATFORM": "it is of the older of two generations that share its model number",
    "FAMILY": "its family is too old or unknown",
}
NOT_COLLECTED_MESSAGE = (
    "No check was run, because the device's readiness facts were not collected."
)

MIN_TPM_VERSION = 2
GIB = 1 << 30


def check_cpu_support(snapshots: DataFrame) -> DataFrame:
    """Return each device's CPU model and stepping, and whether the CPU family is supported."""
    model, stepping = _model_and_stepping()
    return snapshots.select(
        "machine_id",
        model.alias("cpu_model"),
        stepping.alias("stepping"),
        _is_supported_cpu().alias("supported"),
    )


def get_cpu_rejection_reasons(snapshots: DataFrame) -> DataFrame:
    """Return the rejection reason, if any, and the log-formatted ``details`` for each probed CPU."""
    probed = _with_checks(snapshots, DEFAULT_THRESHOLDS).filter(
        F.col("processor") != UNDETERMINED
    )
    with_rejections = probed.withColumn("refusal", _cpu_rejection())
    return with_rejections.select(
        "machine_id", "refusal.reason", _cpu_details().alias("details")
    )


def run_readiness_checks(
    snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return PASS, FAIL or UNDETERMINED for each of the five checks, or nulls if no data was collected."""
    return _with_checks(snapshots, thresholds).select("machine_id", *CHECKS)


def hardware_readiness(
    snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report each device's return code, result label, failed checks and log text explaining each check."""
    failed_checks = [
        F.when(F.col(check) == FAIL, f"{name}, ") for check, name in CHECKS.items()
    ]
    results = _with_return_code(snapshots, thresholds).withColumn(
        "refusal", _cpu_rejection()
    )
    return results.select(
        "machine_id",
        "return_code",
        label(F.col("return_code"), RETURN_RESULTS).alias("return_result"),
        F.concat_ws("", *failed_checks).alias("return_reason"),
        "overridden",
        _log_text().alias("logging"),
    )


def summarize_readiness_by_site(
    snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count readiness results and blocking checks by site and manufacturer, with site and fleet rollups."""
    return_code = F.col("return_code")
    count_conditions = {
        "devices": F.lit(True),
        "capable": return_code == 0,
        "not_capable": return_code == 1,
        "unknown": return_code < 0,
        **{check: (return_code == 1) & (F.col(check) == FAIL) for check in CHECKS},
    }
    counts = (
        _with_return_code(snapshots, thresholds)
        .groupBy("facts.site_code", "facts.manufacturer")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    rolled_up = with_grand_total(
        counts, ["site_code", "manufacturer"], sums=list(count_conditions)
    )
    level = label(F.col("depth"), {0: "fleet", 1: "site", 2: "manufacturer"})
    return rolled_up.select(
        level.alias("level"), "site_code", "manufacturer", *count_conditions
    )


def _readiness_field(name: str) -> Column:
    return F.col(f"readiness.{name}")


def _with_checks(snapshots: DataFrame, thresholds: Thresholds) -> DataFrame:
    def passes_if(condition: Column) -> Column:
        return F.when(condition, PASS).otherwise(FAIL)

    secure_boot = F.lower(_readiness_field("secure_boot"))
    results = {
        "storage": passes_if(_disk_gb() >= thresholds.disk_gb),
        "memory": passes_if(_memory_gb() >= thresholds.memory_gb),
        "tpm": passes_if(
            _readiness_field("tpm_present") & (_tpm_major_version() >= MIN_TPM_VERSION)
        ),
        "processor": passes_if(
            (_readiness_field("address_width") == thresholds.address_width)
            & (_readiness_field("clock_mhz") > thresholds.clock_mhz)
            & (_readiness_field("logical_cores") >= thresholds.logical_cores)
            & F.col("is_supported_cpu")
        ),
        # Firmware that supports secure boot passes even if the feature is disabled.
        "secure_boot": F.when(secure_boot.isin("on", "off"), PASS)
        .when(secure_boot == "unsupported", FAIL)
        .otherwise(UNDETERMINED),
    }

    def get_check_result(check: str) -> Column:
        return F.when(
            holds(_readiness_field("failed_probes"), CHECKS[check]), UNDETERMINED
        ).otherwise(results[check])

    snapshots = snapshots.withColumn("is_supported_cpu", _is_supported_cpu())
    return snapshots.withColumns(
        {
            check: F.when(_readiness_field("collected"), get_check_result(check))
            for check in CHECKS
        }
    )


def _with_return_code(snapshots: DataFrame, thresholds: Thresholds) -> DataFrame:
    is_exempt = mentions(_readiness_field("cpu_name"), EXEMPT_CPU) & is_one_of(
        F.trim(_readiness_field("model")), *EXEMPT_MODELS
    )
    is_overridden = is_true(_readiness_field("collected") & is_exempt)
    results = F.array(*CHECKS)
    return_code = (
        F.when(~is_true(_readiness_field("collected")), -2)
        .when(is_overridden, 0)
        .when(F.array_contains(results, FAIL), 1)
        .when(F.array_contains(results, UNDETERMINED), -1)
        .otherwise(0)
    )
    return _with_checks(snapshots, thresholds).withColumns(
        {"overridden": is_overridden, "return_code": return_code}
    )


def _disk_gb() -> Column:
    return F.rint(_readiness_field("os_disk_bytes") / GIB)


def _memory_gb() -> Column:
    total_bytes = F.aggregate(
        F.array_compact(_readiness_field("memory_bytes")),
        F.lit(0.0),
        lambda acc, size: acc + size,
    )
    return F.rint(total_bytes / GIB)


def _tpm_major_version() -> Column:
    """Parse and round the first number of a comma-separated version such as '2.0, 0, 1.59'."""
    version = F.regexp_extract(
        _readiness_field("tpm_version"), r"\A *([0-9]+(?:\.[0-9]+)?) *(?:,|\z)", 1
    )
    return F.rint(version.try_cast("double"))


def _model_and_stepping() -> tuple[Column, Column]:
    return extract_bits(_readiness_field("cpu_revision"), 8, 8), extract_bits(
        _readiness_field("cpu_revision"), 0, 8
    )


def _is_supported_cpu() -> Column:
    vendor = F.lower(_readiness_field("cpu_vendor"))
    family = _readiness_field("cpu_family")
    architecture = _readiness_field("architecture")
    model, stepping = _model_and_stepping()

    is_old_intel = (family >= 6) & (model <= 95) & ~((family == 6) & (model == 85))
    for shared_model, platform_id in NEWER_INTEL_PLATFORMS.items():
        is_shared_model = (family == 6) & (model == shared_model) & (stepping == 9)
        is_old_intel |= is_shared_model & ~_readiness_field("platform_id").eqNullSafe(
            platform_id
        )
    is_old_amd = (family < 23) | ((family == 23) & model.isin(1, 17))
    has_atomics = _readiness_field("arm_atomics") | (
        extract_bits(_readiness_field("cp4030"), 20, 4) >= 2
    )

    is_known_x86 = (
        architecture.isin(*X86_ARCHITECTURES) & family.isNotNull() & model.isNotNull()
    )
    return is_true(
        F.when(vendor == INTEL.lower(), is_known_x86 & ~is_old_intel)
        .when(vendor == AMD.lower(), is_known_x86 & ~is_old_amd)
        .when(
            vendor == QUALCOMM.lower(),
            (architecture == ARM64_ARCHITECTURE) & has_atomics,
        )
    )


def _format_facts(template: str, *field_names: str) -> Column:
    """Fill each '%s' in the template with a readiness field, rendering nulls as empty strings."""
    return F.format_string(
        template,
        *[
            F.coalesce(_readiness_field(name).cast("string"), F.lit(""))
            for name in field_names
        ],
    )


def _cpu_rejection() -> Column:
    """Build a struct of the CPU rejection ``reason`` (null if none) and the ``note`` that upgrade dashboards expect."""

    def build_result(reason: Column | str, note: Column | str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(note).alias("note"))

    vendor = F.lower(_readiness_field("cpu_vendor"))
    architecture = _readiness_field("architecture")
    is_arm = architecture == ARM64_ARCHITECTURE
    is_rejected = ~F.col("is_supported_cpu")
    model, stepping = _model_and_stepping()
    depends_on_platform = (
        (vendor == INTEL.lower())
        & (_readiness_field("cpu_family") == 6)
        & (stepping == 9)
        & model.isin(*NEWER_INTEL_PLATFORMS)
    )
    platform_note = F.format_string(
        "PlatformId %d", F.coalesce(_readiness_field("platform_id"), F.lit(-1))
    )
    cpu_info = _format_facts(
        "Manufacturer: %s, Architecture: %s, CPUFamily: %s, ProcessorRevision: %s",
        *("cpu_vendor", "architecture", "cpu_family", "cpu_revision"),
    )
    is_known_architecture = is_true(
        architecture.isin(*X86_ARCHITECTURES, ARM64_ARCHITECTURE)
    )
    return (
        F.when(
            trim_or_empty(vendor) == "",
            build_result("NO_VENDOR", "Manufacturer is null or empty"),
        )
        .when(
            ~is_known_architecture,
            build_result(
                "ARCHITECTURE", F.concat(F.lit("Unsupported CPU category. "), cpu_info)
            ),
        )
        .when(
            is_arm & (vendor != QUALCOMM.lower()),
            build_result(
                "VENDOR", "The processor isn't currently supported for Windows 11"
            ),
        )
        .when(
            is_arm & is_rejected,
            build_result(
                "ATOMICS", "Processor does not implement ARM v8.1 atomic instruction"
            ),
        )
        .when(
            ~is_arm & ~is_one_of(vendor, INTEL, AMD),
            build_result("VENDOR", F.concat(F.lit("Unsupported "), cpu_info)),
        )
        .when(
            depends_on_platform,
            build_result(F.when(is_rejected, "PLATFORM"), platform_note),
        )
        .otherwise(build_result(F.when(is_rejected, "FAMILY"), ""))
    )


def _cpu_details() -> Column:
    details = _format_facts(
        "{AddressWidth=%s; MaxClockSpeed=%s; NumberOfLogicalCores=%s; Manufacturer=%s; Caption=%s; ",
        *("address_width", "clock_mhz", "logical_cores", "cpu_vendor", "cpu_caption"),
    )
    return F.concat(details, "refusal.note", F.lit("}"))


def _log_text() -> Column:
    """Build one '<check>: <finding>. <result>; ' entry per check, in the format that upgrade dashboards parse."""

    def format_size(attribute: str, gigabytes: Column, null_message: str) -> Column:
        return F.when(gigabytes.isNull(), null_message).otherwise(
            F.format_string(f"{attribute}=%.0fGB", gigabytes)
        )

    rejection_message = F.concat(
        F.lit("Not supported, because "),
        label(F.col("refusal.reason"), CPU_REJECTION_REASONS),
    )
    tpm_message = (
        F.when(
            _readiness_field("tpm_present"),
            F.format_string("TPMVersion=%s", _readiness_field("tpm_version")),
        )
        .when(~_readiness_field("tpm_present"), "TPMVersion=False")
        .otherwise("TPM is null")
    )
    # Each check's finding and the fallback text used when its result is undetermined.
    findings = {
        "storage": (
            format_size("OSDiskSize", _disk_gb(), "Storage is null"),
            "OSDiskSize=Undetermined",
        ),
        "memory": (
            format_size("System_Memory", _memory_gb(), "Memory is null"),
            "System_Memory=Undetermined",
        ),
        "tpm": (tpm_message, "TPMVersion=Undetermined"),
        "processor": (
            F.concat_ws(" ", _cpu_details(), rejection_message),
            "Processor=Undetermined",
        ),
        "secure_boot": (
            F.when(F.col("secure_boot") == PASS, "Capable").otherwise("Not capable"),
            "Undetermined",
        ),
    }

    def format_entry(name: str, finding: Column, result: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), finding, F.lit(". "), result, F.lit("; "))

    entries = [
        format_entry(
            CHECKS[check],
            F.when(F.col(check) == UNDETERMINED, fallback).otherwise(finding),
            F.col(check),
        )
        for check, (finding, fallback) in findings.items()
    ]
    exemption_entry = F.when(
        F.col("overridden"),
        format_entry("i7-7820hq CPU", F.trim(_readiness_field("model")), F.lit(PASS)),
    )
    return F.when(
        _readiness_field("collected"), F.concat_ws("", *entries, exemption_entry)
    ).otherwise(NOT_COLLECTED_MESSAGE)
