"""Read and write bucketed tables, which Spark can join and aggregate on the bucket key without a shuffle.

Spark only gets bucketing metadata from its catalog. The bucket spec is therefore stored in ``<table>.buckets``
next to the table, and the directory is registered in the catalog only while it is being written or opened.
Other readers see plain Parquet.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import folders


class BucketSpec(NamedTuple):
    """The number of ``buckets`` and the ``key`` column that rows are hashed and sorted by."""

    key: str
    buckets: int

    def bucket(self) -> Column:
        """Return an expression for each row's bucket ID."""
        return F.pmod(F.hash(self.key), F.lit(self.buckets))


def get_bucket_spec(spark: SparkSession, path: str) -> BucketSpec | None:
    """Return the bucket spec of the table at ``path``, or None if it is not bucketed."""
    parsed_names = (
        name.rpartition("-")
        for name in folders.list_entry_names(spark, _bucket_metadata_dir(path))
    )
    return next(
        (BucketSpec(key, int(num_buckets)) for key, _, num_buckets in parsed_names),
        None,
    )


def write_bucketed(df: DataFrame, path: str, spec: BucketSpec) -> None:
    """Write a new table with one sorted file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(spec.buckets, spec.key)
        .write.bucketBy(spec.buckets, spec.key)
        .sortBy(spec.key)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=folders.qualify_path(spark, path)
        )
    folders.create_file(
        spark, f"{_bucket_metadata_dir(path)}/{spec.key}-{spec.buckets}"
    )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, spec: BucketSpec
) -> DataFrame:
    """Read a table with its bucket spec visible to the query planner."""
    location = (
        folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY (`{spec.key}`) SORTED BY (`{spec.key}`)"
            f" INTO {spec.buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def _bucket_metadata_dir(path: str) -> str:
    return f"{path.removesuffix('.parquet')}.buckets"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its data files intact."""
    table_name = f"fleetlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
