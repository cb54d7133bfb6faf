"""Subtotals over pre-aggregated groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_grand_total(
    groups: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    others: Sequence[Column] = (),
) -> DataFrame:
    """Roll up the groups by ``keys``, adding ``depth``, the number of keys each row is grouped by.

    Rolling up pre-aggregated groups avoids replicating every raw row once per level. Unlike a plain
    rollup, this returns a grand total row, with sums of 0, even when the input is empty.
    """
    placeholder = groups.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("_is_real")
    )
    return (
        groups.withColumn("_is_real", F.lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
            F.bool_or("_is_real").alias("_is_real"),
            *[F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in sums],
            *others,
        )
        .filter(F.col("_is_real") | (F.col("depth") == 0))
        .drop("_is_real")
    )
