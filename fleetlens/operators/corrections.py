"""Apply a table of keyed updates and deletes to any target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPDATE, DELETE, KEEP = "UPDATE", "DELETE", "KEEP"


def review_corrections(
    target: DataFrame, corrections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all target rows with their corrected values and an ``action``: 'UPDATE', 'DELETE' or 'KEEP'.

    ``corrections`` has the key columns, an ``op`` ('update' or 'delete') and the columns to set, where null
    leaves the value unchanged. The join on keys is null-safe. If a key has several corrections, a delete takes
    precedence; otherwise each column's maximum value is used. Any other ``op`` fails the job.
    """
    update_cols = [
        column for column in corrections.columns if column not in (*keys, "op")
    ]
    unknown_cols = [column for column in update_cols if column not in target.columns]
    if unknown_cols:
        raise ValueError(
            f"the corrections set columns that the table lacks: {', '.join(unknown_cols)}"
        )
    op = F.upper("op")
    validated_op = F.when(op.isin(UPDATE, DELETE), op).otherwise(
        F.raise_error(F.format_string("unknown op %s", "op"))
    )
    deduplicated = corrections.groupBy(
        *[F.col(key).alias(f"_key_{key}") for key in keys]
    ).agg(
        F.min(validated_op).alias("_op"),
        *[F.max(column).alias(f"_new_{column}") for column in update_cols],
    )
    return (
        target.join(
            deduplicated,
            [F.col(key).eqNullSafe(F.col(f"_key_{key}")) for key in keys],
            "left",
        )
        .withColumns(
            {column: F.coalesce(f"_new_{column}", column) for column in update_cols}
        )
        .select(*target.columns, F.coalesce("_op", F.lit(KEEP)).alias("action"))
    )


def apply_corrections(
    target: DataFrame, corrections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply updates and deletes to ``target``. See ``review_corrections`` for the format of ``corrections``."""
    return (
        review_corrections(target, corrections, keys)
        .filter(F.col("action") != DELETE)
        .drop("action")
    )
