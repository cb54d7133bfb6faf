"""Shared helpers for the log parsers, whose input follows the ``log_lines`` schema.

Order-dependent operations run per *block* of consecutive lines, and only one or two rows per block are
carried forward to later blocks. A single large file therefore gets the same parallelism as many small
files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ranking import top_n_per_key
from fleetlens.sources.sizing import estimate_task_count

BLOCK_BITS = 13


def line_block_id() -> Column:
    """Return the id of the block that contains ``line_no``."""
    return F.shiftright("line_no", BLOCK_BITS).alias("block")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate rows and add a ``block`` column.

    A plain ``distinct`` would buffer all text of an input split in memory. This repartitions by block first, with
    a partition count that scales with the input size. Adjacent lines stay together, so they compress well.
    """
    return (
        lines.select("*", line_block_id())
        .repartition(estimate_task_count(lines), "path", "block")
        .distinct()
    )


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining its expression into downstream filters."""
    return rows.withColumn(name, F.explode(F.array(value)))


def length_without_partial_char(text: str) -> Column:
    """Return the line length excluding a truncated trailing character, so that the complete line is longer."""
    return F.length(F.rtrim(text, F.lit("\N{REPLACEMENT CHARACTER}")))


def tail(entries: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` entries of each file."""
    return top_n_per_key(entries, per=["path"], by=["line_no"], count=count)
