"""Built-in baselines of registry settings, each a sequence of (path, name, value) tuples."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.parameters import literal_table
from fleetlens.sources.tables import require_columns

Setting = tuple[str, str, str]

TLS_12_KEY = r"HKLM:\SYSTEM\CurrentControlSet\Control\SecurityProviders\SCHANNEL\Protocols\TLS 1.2"
AGENT_LOGGING_KEY = r"HKLM:\Software\Microsoft\CCM\Logging"
DISTRIBUTION_POINT_KEY = r"HKLM:\SOFTWARE\Microsoft\SMS\DP"
SOFTWARE_KEYS = (r"HKLM:\SOFTWARE\Microsoft", r"HKLM:\SOFTWARE\Wow6432Node\Microsoft")

TLS_12_PROTOCOL = (
    (rf"{TLS_12_KEY}\Client", "Enabled", "1"),
    (rf"{TLS_12_KEY}\Client", "DisabledByDefault", "0"),
    (rf"{TLS_12_KEY}\Server", "Enabled", "1"),
    (rf"{TLS_12_KEY}\Server", "DisabledByDefault", "0"),
)

BASELINES: dict[str, tuple[Setting, ...]] = {
    # TLS 1.2 enabled, normal agent logging, and mail deleted by a delegate kept in its owner's mailbox.
    "workstation": (
        *TLS_12_PROTOCOL,
        (
            r"HKLM:\SOFTWARE\Microsoft\.NETFramework\v4.0.30319",
            "SchUseStrongCrypto",
            "1",
        ),
        (rf"{AGENT_LOGGING_KEY}\@GLOBAL", "LogLevel", "1"),
        (
            r"HKCU:\Software\Microsoft\Office\16.0\Outlook\options\general",
            "DelegateWastebasketStyle",
            "4",
        ),
    ),
    # All settings required for Windows, both .NET runtimes and WinHTTP to use TLS 1.2 (64-bit and 32-bit).
    "tls": (
        *TLS_12_PROTOCOL,
        *(
            (rf"{software_key}\.NETFramework\{runtime}", name, "1")
            for software_key in SOFTWARE_KEYS
            for runtime in ("v2.0.50727", "v4.0.30319")
            for name in (
                "AspNetEnforceViewStateMac",
                "SchUseStrongCrypto",
                "SystemDefaultTlsVersions",
            )
        ),
        *(
            (
                rf"{software_key}\Windows\CurrentVersion\Internet Settings\WinHttp",
                "DefaultSecureProtocols",
                "2720",
            )
            for software_key in SOFTWARE_KEYS
        ),
    ),
    # Agent logging settings to restore after troubleshooting.
    "agent_logging": (
        (rf"{AGENT_LOGGING_KEY}\@GLOBAL", "LogLevel", "1"),
        (rf"{AGENT_LOGGING_KEY}\@GLOBAL", "LogMaxSize", "10485760"),
        (rf"{AGENT_LOGGING_KEY}\@GLOBAL", "LogMaxHistory", "10"),
        (rf"{AGENT_LOGGING_KEY}\DebugLogging", "Enabled", "False"),
    ),
    # Fast network boot and verbose logging on distribution points.
    "distribution_point": (
        (DISTRIBUTION_POINT_KEY, "RamDiskTFTPWindowSize", "8"),
        (DISTRIBUTION_POINT_KEY, "RamDiskTFTPBlockSize", "16384"),
        (rf"{DISTRIBUTION_POINT_KEY}\Logging\@GLOBAL", "LogMaxSize", "10485760"),
        (rf"{DISTRIBUTION_POINT_KEY}\Logging\@GLOBAL", "LogMaxHistory", "10"),
        (rf"{DISTRIBUTION_POINT_KEY}\Logging\@GLOBAL", "LogLevel", "0"),
    ),
}


def build_baseline_table(
    spark: SparkSession, baseline: str | Iterable[Setting] | DataFrame
) -> DataFrame:
    """Return a baseline as a DataFrame with the columns ``setting``, ``path``, ``name`` and ``value``.

    Accepts a built-in baseline name or a list of settings, both numbered sequentially from 1, or a
    DataFrame. If the DataFrame has no ``setting`` column, it is derived from ``path`` and ``name``.
    """
    if isinstance(baseline, DataFrame):
        require_columns(
            baseline.schema, "path STRING, name STRING, value STRING", "the baseline"
        )
        has_ids = "setting" in baseline.columns
        return (
            baseline
            if has_ids
            else baseline.withColumn("setting", F.concat_ws("\\", "path", "name"))
        )
    if isinstance(baseline, str):
        if baseline not in BASELINES:
            raise ValueError(
                f"unknown baseline {baseline!r}; choose from {', '.join(BASELINES)}"
            )
        baseline = BASELINES[baseline]
    rows = [
        (setting_id, *setting) for setting_id, setting in enumerate(baseline, start=1)
    ]
    return literal_table(
        spark, rows, "setting INT, path STRING, name STRING, value STRING"
    )
