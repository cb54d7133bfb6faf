"""Export reports as CSV, JSON or Parquet for users and downstream systems. Each export replaces the previous one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetlens.sources.versions import replacement

# RFC 4180 quoting. Preserves leading and trailing whitespace, line breaks and microseconds.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def format_report_name(prefix: str, report_date: date) -> str:
    """Return a report name such as 'Collections_3-1-2025'."""
    return f"{prefix}_{report_date.month}-{report_date.day}-{report_date.year}"


def export_csv(rows: DataFrame, output: str) -> str:
    """Write ``rows`` as CSV to the ``output`` directory and return its path.

    Every part file has a header, and sort order is preserved across files in file name order. Array columns are
    joined with ';'.
    """
    array_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    ]
    flat_df = rows.withColumns(
        {
            name: F.array_join(F.col(name).cast("array<string>"), ";")
            for name in array_cols
        }
    )
    with replacement(rows.sparkSession, output) as write_path:
        flat_df.write.options(**CSV_OPTIONS).csv(write_path)
    return output


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``export_csv`` and validate its header. CSV does not distinguish empty strings from nulls."""
    # charToEscapeQuoteEscaping defaults to NUL here, which would drop a NUL next to a quote.
    options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "charToEscapeQuoteEscaping": '"',
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **options).csv(path)


def export_json(rows: DataFrame, output: str) -> str:
    """Write ``rows`` as compact JSON Lines to the ``output`` directory and return its path."""
    with replacement(rows.sparkSession, output) as write_path:
        rows.write.json(write_path, ignoreNullFields=False)
    return output


def export_parquet(rows: DataFrame, output: str) -> str:
    """Write ``rows`` as Parquet to the ``output`` directory and return its path."""
    with replacement(rows.sparkSession, output) as write_path:
        rows.write.parquet(write_path)
    return output
