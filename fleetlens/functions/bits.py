"""Bit field extraction from packed integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName


def extract_bits(col: ColumnOrName, offset: int, width: int) -> Column:
    """Extract ``width`` bits starting at ``offset`` (0 is the least significant bit) as an integer."""
    return F.shiftright(col, offset).bitwiseAND((1 << width) - 1).cast("int")
