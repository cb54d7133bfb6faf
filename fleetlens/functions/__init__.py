"""Column expressions shared by the operators, using only built-in Spark functions."""

from pyspark.sql import Column

ColumnOrName = Column | str
