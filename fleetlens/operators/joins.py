"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits the skewed partitions of a shuffle join, but only if both sides come
directly from their own shuffle and nothing downstream relies on the join's partitioning. Joining to an
aggregate on the same key, or grouping by that key afterwards, silently disables the optimization. These helpers
keep joins eligible for it. They add no cost when one side is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 64


def spread_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``rows.join(other, on, how)``, planned so that AQE can split skewed keys in ``rows``."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return _hide_partitioning(
        rows.join(_hide_partitioning(other, join_keys[0]), join_keys, how), join_keys[0]
    )


def skewed_left_join(rows: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Left join with skew handling for the right side, which AQE would otherwise split only in an inner join."""
    unmatched = spread_join(rows, other.select(on).distinct(), on, "anti")
    return spread_join(other, rows, on).unionByName(unmatched, allowMissingColumns=True)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join after salting ``rows`` with a hash of ``spread_by`` and replicating ``other`` once per salt.

    AQE detects skew from the size of a join's input. Use this when the cost comes from the size of its output.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")
    )
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    keys = [*on, "_salt"]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted.repartition(partitions, *keys)
        .join(replicated.repartition(partitions, *keys), keys, how)
        .drop("_salt")
    )


def _hide_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Hide the partitioning on ``key`` from the planner by passing the column through a no-op explode."""
    return rows.withColumn(key, F.explode(F.array(key)))
