"""Array column expressions that treat null arrays as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.functions.text import is_one_of, is_true


def length(items: ColumnOrName) -> Column:
    """Return the number of elements, including nulls."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def count_where(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy the predicate."""
    return length(F.filter(items, predicate))


def holds(items: ColumnOrName, *values: str) -> Column:
    """Check whether the array contains any of the values, ignoring case. Never returns null."""
    return is_true(F.exists(items, lambda item: is_one_of(item, *values)))


def joined(items: ColumnOrName, separator: str = ";") -> Column:
    """Join the non-null elements in array order, or return null if there are none."""
    return F.when(F.exists(items, F.isnotnull), F.array_join(items, separator))
