"""Distributed row numbering that avoids moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.sources.scratch import staged

# monotonically_increasing_id stores the row offset in this many low bits and the partition id in the upper bits.
ROW_OFFSET_BITS = 33


def numbered(rows: DataFrame, name: str, *order: ColumnOrName) -> DataFrame:
    """Add a column ``name`` with consecutive zero-based row numbers in the given order.

    Rows are range-partitioned and numbered within each partition. Only partition sizes are collected to the driver.
    """
    sorted_rows = staged(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, ROW_OFFSET_BITS)
    row_offset = F.col(name).bitwiseAND((1 << ROW_OFFSET_BITS) - 1)
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    partition_offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    return sorted_rows.withColumn(
        name, F.lit(partition_offsets)[partition_id.cast("int")] + row_offset
    )
