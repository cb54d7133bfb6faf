"""Select the top N rows per key without shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName

# Up to this rank, Spark applies the limit within each input partition before the shuffle
# (spark.sql.optimizer.windowGroupLimitThreshold).
MAP_SIDE_RANK_LIMIT = 1000
NUM_SALTS = 256


def top_n_per_key(
    df: DataFrame, per: Sequence[ColumnOrName], by: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per key, sorted descending on the ``by`` columns with nulls last.

    Regardless of key skew, at most ``count`` rows per input partition (or per salt, for large
    counts) reach the task that ranks a key.
    """
    if count > MAP_SIDE_RANK_LIMIT:
        df = _top_n_by_window(
            df, [*per, F.pmod(F.xxhash64(*by), F.lit(NUM_SALTS))], by, count
        )
    return _top_n_by_window(df, per, by, count)


def _top_n_by_window(
    df: DataFrame, per: Sequence[ColumnOrName], by: Sequence[str], count: int
) -> DataFrame:
    window = Window.partitionBy(*per).orderBy(*[F.desc(column) for column in by])
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") <= count)
        .drop("_rank")
    )
