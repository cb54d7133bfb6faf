"""Diagnostic bundles: folders of text files collected from one device at one time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import parse_utc_timestamp
from fleetlens.operators.lines import computed_once, deduplicate_lines

BUNDLES_FOLDER = "bundles"
# A valid folder name is the device name followed by this suffix.
FOLDER_SUFFIX = "-yyyy-MM-dd-HH-mm"
FOLDER_SUFFIX_PATTERN = "-[0-9]{4}(?:-[0-9]{2}){4}"


def bundle_lines(lines: DataFrame) -> DataFrame:
    """Return deduplicated lines under ``bundles/<folder>/<file>`` with the machine and time from the folder name.

    Both are null unless the folder name is a device name followed by a valid date and time.
    """
    raw_lines = lines.filter(F.col("path").startswith(f"{BUNDLES_FOLDER}/")).select(
        "path", "line_no", "line"
    )
    with_parts = computed_once(
        deduplicate_lines(raw_lines), "parts", F.split("path", "/", 3)
    )
    folder = F.get("parts", 1)
    file = F.get("parts", 2)
    with_metadata = with_bundle_metadata(with_parts, folder).filter(
        (folder != "") & (file != "")
    )
    return with_metadata.select(
        "path", "line_no", "machine", "collected_at", file.alias("file"), "line"
    )


def with_bundle_metadata(df: DataFrame, folder: Column) -> DataFrame:
    """Add ``machine`` (uppercased) and ``collected_at`` from the folder name, or nulls if the name is invalid."""
    day = folder.substr(-16, 10)
    hour = folder.substr(-5, 2)
    minute = folder.substr(-2, 2)
    timestamp = parse_utc_timestamp(
        F.concat(day, F.lit(" "), hour, F.lit(":"), minute, F.lit(":00"))
    )
    parsed = computed_once(
        df,
        "collected_at",
        F.when(folder.rlike(rf"(?s).{FOLDER_SUFFIX_PATTERN}\z"), timestamp),
    )
    machine_name = F.left(folder, F.length(folder) - len(FOLDER_SUFFIX))
    return parsed.withColumn(
        "machine", F.when(F.col("collected_at").isNotNull(), F.upper(machine_name))
    )


def strip_bundles_prefix(column: str) -> Column:
    """Remove the leading ``bundles/`` from a file path column."""
    return F.regexp_replace(column, rf"\A{BUNDLES_FOLDER}/", "")


def find_invalid_folders(lines: DataFrame) -> DataFrame:
    """Count the files and lines of each folder in the ``bundle_lines`` output whose name could not be parsed."""
    return (
        lines.filter(F.col("collected_at").isNull())
        .groupBy(F.split_part("path", F.lit("/"), F.lit(2)).alias("folder"))
        .agg(F.count_distinct("file").alias("files"), F.count("*").alias("lines"))
    )
