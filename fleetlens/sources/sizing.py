"""Choose the task count for steps that hold their rows in memory.

Spark sizes scans and shuffles by compressed bytes. Log text expands twentyfold or more when decompressed,
so steps that sort or hash whole lines set their task count explicitly.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources import folders
from fleetlens.sources.settings import changed_setting

STORED_BYTES_PER_TASK = 4 << 20
# Maximum number of files sampled to estimate a table's size.
MAX_SAMPLED_FILES = 128
TASK_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count as one per few megabytes of input files, with at least one per core."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sizes = [
        folders.size(spark, unquote(file))
        for file in files[:: ceil(len(files) / MAX_SAMPLED_FILES) or 1]
    ]
    estimated_bytes = sum(sizes) * len(files) / max(len(sizes), 1)
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(estimated_bytes / STORED_BYTES_PER_TASK),
    )


@contextmanager
def halved_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily halve the target shuffle partition size. Only affects shuffles sized by adaptive query execution."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with ExitStack() as stack:
        for setting in TASK_SIZE_SETTINGS:
            stack.enter_context(
                changed_setting(
                    spark, setting, lambda size: ceil(parse_bytes(size) / 2)
                )
            )
        yield
