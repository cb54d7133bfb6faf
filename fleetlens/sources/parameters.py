"""Convert a job's list arguments to DataFrames."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

# A short user-supplied list, or a single-column DataFrame of any size.
Values = Iterable[str | int] | DataFrame


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from a literal in the query plan, so Spark knows it is small and starts no Python workers."""
    row_type = DataType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed = F.from_json(F.lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def values_table(
    spark: SparkSession, values: Values, column: str, data_type: str = "STRING"
) -> DataFrame:
    """Return the values as a single-column DataFrame."""
    if isinstance(values, DataFrame):
        return values.toDF(column)
    if isinstance(values, str):
        raise TypeError(f"expected a list of values for {column}, not one text")
    return literal_table(spark, [(value,) for value in values], f"{column} {data_type}")
