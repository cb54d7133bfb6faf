"""Read the input tables with their declared schemas."""

from collections.abc import Iterator, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetlens.sources import buckets, folders
from fleetlens.sources.schemas import TABLES

# One or more directories of ``<table>.parquet`` files or directories. The first that contains a table
# takes precedence, so one job's output can be overlaid on its input to feed the next job.
DataDir = str | Sequence[str]


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns from its declared schema."""


def find_table(spark: SparkSession, data_dir: DataDir, table: str) -> str | None:
    """Return the table's path, or None if no directory contains it."""
    search_dirs = [data_dir] if isinstance(data_dir, str) else data_dir
    paths = (f"{directory.rstrip('/')}/{table}.parquet" for directory in search_dirs)
    return next((path for path in paths if folders.exists(spark, path)), None)


def read_table(spark: SparkSession, data_dir: DataDir, table: str) -> DataFrame:
    """Read a table with its declared schema, raising an error if a declared column is missing."""
    path = _resolve_validated_path(spark, data_dir, table)
    if bucket_spec := buckets.get_bucket_spec(spark, path):
        return buckets.read_bucketed(spark, path, TABLES[table], bucket_spec)
    return spark.read.schema(TABLES[table]).parquet(path)


def are_colocated(spark: SparkSession, data_dir: DataDir, *tables: str) -> bool:
    """Return whether all the tables are bucketed with the same bucket spec."""
    bucket_specs = {
        buckets.get_bucket_spec(spark, _resolve_validated_path(spark, data_dir, table))
        for table in tables
    }
    return len(bucket_specs) == 1 and None not in bucket_specs


def read_table_stream(
    spark: SparkSession,
    data_dir: DataDir,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    parent_dir, name = _resolve_validated_path(spark, data_dir, table).rsplit("/", 1)
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can match either a single file or a directory.
    return reader.parquet(f"{parent_dir}/{{{name}}}")


def require_columns(
    actual: StructType, declared: StructType | str, source: str
) -> None:
    """Raise ``MissingColumnsError`` unless every declared column and nested field is present."""
    expected = DataType.fromDDL(declared) if isinstance(declared, str) else declared
    actual_names = {name.lower() for name in _field_names(actual)}
    missing = [
        name for name in _field_names(expected) if name.lower() not in actual_names
    ]
    if missing:
        raise MissingColumnsError(f"{source} lacks {', '.join(missing)}")


def _resolve_validated_path(spark: SparkSession, data_dir: DataDir, table: str) -> str:
    if table not in TABLES:
        raise ValueError(f"unknown table {table!r}; choose from {', '.join(TABLES)}")
    path = find_table(spark, data_dir, table)
    if path is None:
        raise FileNotFoundError(f"no {table}.parquet in {data_dir}")
    _validate_stored_schema(spark, path, table, folders.modified_at(spark, path))
    return path


@lru_cache(maxsize=256)
def _validate_stored_schema(
    spark: SparkSession, path: str, table: str, modified_at: int
) -> None:
    """Validate the stored schema once per table modification, since missing Parquet columns are read as nulls."""
    require_columns(spark.read.parquet(path).schema, TABLES[table], path)


def _field_names(data_type: DataType, prefix: str = "") -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _field_names(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type.fields:
            yield prefix + field.name
            yield from _field_names(field.dataType, f"{prefix}{field.name}.")
