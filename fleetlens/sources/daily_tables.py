"""Append-only Parquet tables, partitioned by day, with idempotent loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.sources import folders
from fleetlens.sources.scratch import staged
from fleetlens.sources.sizing import estimate_task_count

DAY_COLUMN = "day"
# Table-relative path of the tombstones for rows superseded by a more complete version.
SUPERSEDED = "_superseded/rows.parquet"
# Table-relative path of the tombstones for whole groups of rows, such as those from a replaced file.
TOMBSTONES_PATH = "_superseded/groups.parquet"


def append_new(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    sections: Sequence[str] = (),
    grows_by: str | None = None,
    period: str = DAY_COLUMN,
    may_repeat: bool = True,
    retiring: DataFrame | None = None,
    also_sought_in: Column | None = None,
    is_dealt: bool = False,
) -> DataFrame:
    """Append the rows that are not already in the table, and return the full table.

    The table is partitioned by the ``sections`` columns and then by ``period``. The key lookup scans only the null
    period, the incoming rows' periods and those given by ``also_sought_in``. A row with an existing key is skipped
    unless its ``grows_by`` value is greater, in which case it supersedes the existing row (e.g. a line that was
    only partially written when first loaded). Rows are deduplicated against the table itself, so an interrupted
    load can be completed by rerunning it. Pass ``may_repeat=False`` to skip the lookup when all rows are known
    to be new. Rows that match a row in ``retiring`` are soft-deleted.
    Set ``is_dealt`` if ``df`` is already repartitioned for writing; its partitioning is kept unless the lookup runs.
    """
    spark = df.sparkSession
    partition_cols = [*sections, period]
    schema = df.schema
    num_tasks = estimate_task_count(df)
    if retiring is not None:
        retiring.hint("rebalance").write.mode("append").parquet(
            f"{path}/{TOMBSTONES_PATH}"
        )
    if may_repeat and any(
        "=" in name for name in folders.list_entry_names(spark, path)
    ):
        df = staged(df)
        lookup_period = (
            period
            if also_sought_in is None
            else F.explode(F.array(period, also_sought_in))
        )
        periods = [
            value for (value,) in df.select(lookup_period).dropna().distinct().collect()
        ]
        existing_df = read_current(spark, path, schema).filter(
            F.col(period).isin(periods) | F.col(period).isNull()
        )
        incoming_df = df.alias("offered")
        existing_df = existing_df.alias("stored")
        keys_match = [F.col(f"offered.{key}") == F.col(f"stored.{key}") for key in keys]
        supersedes = (
            F.col(f"offered.{grows_by}") > F.col(f"stored.{grows_by}")
            if grows_by
            else F.lit(False)
        )
        if grows_by:
            superseded_df = existing_df.join(
                incoming_df, [*keys_match, supersedes], "semi"
            ).select(*keys, grows_by)
            superseded_df.hint("rebalance").write.mode("append").parquet(
                f"{path}/{SUPERSEDED}"
            )
        df, is_dealt = (
            incoming_df.join(existing_df, [*keys_match, ~supersedes], "anti"),
            False,
        )
    if not is_dealt:
        # Both strategies write one or two files for a low-volume day and split a high-volume one. Each task sorts
        # its output and rebalancing uses compressed size, so range-partition large loads for even row counts.
        is_large = num_tasks > spark.sparkContext.defaultParallelism
        df = (
            df.repartitionByRange(num_tasks, *partition_cols, *keys)
            if is_large
            else df.hint("rebalance", *partition_cols)
        )
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)
    return read_current(spark, path, schema)


def read_current(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table, or only the given ``files``, excluding superseded and soft-deleted rows. A missing table is empty."""
    if files is None:
        files = [path] if folders.exists(spark, path) else []
    df = (
        spark.read.schema(schema)
        .options(**{"basePath": path} if files else {})
        .parquet(*files)
    )
    for tombstone_dir in (f"{path}/{SUPERSEDED}", f"{path}/{TOMBSTONES_PATH}"):
        if any(
            name.startswith("part-")
            for name in folders.list_entry_names(spark, tombstone_dir)
        ):
            tombstones_df = spark.read.parquet(tombstone_dir)
            df = df.join(tombstones_df, tombstones_df.columns, "anti")
    return df.select(*schema.names)
