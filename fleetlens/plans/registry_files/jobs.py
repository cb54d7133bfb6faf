"""Jobs that read registry exports from the ``registry_exports`` table or the bundles under ``bundle_root``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import registry_files
from fleetlens.sources.daily_tables import append_new
from fleetlens.sources.raw_files import FileTree
from fleetlens.sources.scratch import open_writers, output_folder
from fleetlens.sources.sizing import halved_tasks
from fleetlens.sources.tables import DataDir, read_table

# Exports are detected by header, regardless of file name. These names are included even if the header is corrupt.
EXPORT_FILE_PATTERN = r"(?i)(?:\.reg|(?:\A|/)RegKey_[^/]*\.txt)\z"
# Ranges of 2**SNAPSHOT_RUN_BITS consecutive snapshot IDs share a partition, so a load scans few partitions.
SNAPSHOT_RUN_BITS = 16
DIVISIONS = 1024
# Each task writes one file per (section, division) partition and only sorts if it needs more files than this.
MAX_OPEN_FILES = 64


def registry_export_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    bundle_root: str | None = None
) -> DataFrame:
    """Parse registry export files into a single table of paths, names and values, and return that table.

    Appends values to ``registry_values/section=accepted``, and malformed lines and unreadable files, with their
    raw content and error, to ``registry_values/section=quarantine``. Ingestion is idempotent.
    """
    partition_cols = {
        "section": F.when(F.isnull("error"), "accepted").otherwise("quarantine"),
        "division": F.pmod(
            F.shiftright("snapshot_id", SNAPSHOT_RUN_BITS), F.lit(DIVISIONS)
        ),
    }
    values_df = registry_files.parse_exports(
        _read_exports(spark, data_dir, bundle_root)
    ).withColumns(partition_cols)
    output_path = output_folder(spark, output_dir, "registry_values")
    # Parsed values are not reshuffled. Exports are shuffled at half their size, so halve the bytes per task.
    with halved_tasks(spark), open_writers(spark, MAX_OPEN_FILES):
        stored_df = append_new(
            values_df,
            output_path,
            ["export_id", "line_no"],
            ["section"],
            period="division",
            is_dealt=True,
        )
    return stored_df.drop("raw_text", "raw_content", *partition_cols)


def registry_changes(
    spark: SparkSession, data_dir: DataDir, *, bundle_root: str | None = None
) -> DataFrame:
    """List the registry values that were added, removed or changed on a device between two snapshots."""
    values_df = registry_files.parse_exports(
        _read_exports(spark, data_dir, bundle_root)
    )
    with halved_tasks(spark):
        return registry_files.detect_registry_changes(
            values_df, read_table(spark, data_dir, "device_snapshots")
        )


def _read_exports(
    spark: SparkSession, data_dir: DataDir, bundle_root: str | None
) -> DataFrame:
    if bundle_root is None:
        return read_table(spark, data_dir, "registry_exports")
    tree = FileTree(spark, bundle_root)
    is_export = registry_files.is_export(F.col("head")) | F.col("name").rlike(
        EXPORT_FILE_PATTERN
    )
    files_df = tree.contents(tree.files().filter(is_export | F.isnotnull("reason")))
    return registry_files.build_exports_table(
        files_df, read_table(spark, data_dir, "device_snapshots")
    )
