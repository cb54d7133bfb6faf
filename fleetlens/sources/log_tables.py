"""Append-only tables for parsed logs (see ``daily_tables``)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from fleetlens.functions.times import utc_date
from fleetlens.operators.joins import spread_join
from fleetlens.sources.daily_tables import DAY_COLUMN, append_new, read_current
from fleetlens.sources.scratch import staged
from fleetlens.sources.sizing import estimate_task_count

LINE_KEY = ("path", "line_no")
# Each task sorts the rows it writes; this many rows take a few tens of megabytes.
ROWS_PER_TASK = 100_000
# Runs of 2**8 consecutive lines are written together to improve compression.
LINE_RUN_BITS = 8

# Row counts keyed by days since the Unix epoch. The None key counts rows with a null day.
DailyRowCounts = Mapping[int | None, int]


@dataclass(frozen=True)
class LogTable:
    """A table with the DDL schema ``columns``, partitioned by the date of the ``time`` column.

    Stored rows also include their source file's ``generation``. If ``has_quarantine`` is set, rows with a null
    timestamp go to a separate quarantine partition.
    """

    name: str
    time: str
    columns: str
    keys: Sequence[str] = LINE_KEY
    has_quarantine: bool = False

    @property
    def names(self) -> list[str]:
        """The column names."""
        return DataType.fromDDL(self.columns).names

    def add(
        self,
        df: DataFrame,
        base_path: str,
        deduplicate: bool = True,
        retiring: DataFrame | None = None,
        daily_counts: DailyRowCounts | None = None,
    ) -> DataFrame:
        """Append new rows to the table under ``base_path`` (see ``append_new``) and return all incoming rows.

        Passing ``daily_counts`` avoids the sampling pass needed to range-partition a large load.
        """
        df = df if "generation" in df.columns else df.withColumn("generation", F.lit(0))
        output_df = df = df.withColumn(DAY_COLUMN, utc_date(self.time))
        if self.has_quarantine:
            df = staged(df)
            output_df = _with_partition_columns(df)
        num_tasks = (
            max(
                estimate_task_count(df),
                ceil(sum(daily_counts.values()) / ROWS_PER_TASK),
            )
            if daily_counts
            else 0
        )
        should_repartition = num_tasks > df.sparkSession.sparkContext.defaultParallelism
        append_new(
            (
                _repartition_by_day(output_df, self.keys, daily_counts, num_tasks)
                if should_repartition
                else output_df
            ),
            f"{base_path}/{self.name}",
            [*self.keys, "generation"],
            sections=["section"] if self.has_quarantine else [],
            grows_by="raw_length" if "raw_length" in df.columns else None,
            may_repeat=deduplicate,
            retiring=retiring,
            also_sought_in=_extract_day_from_line() if self.has_quarantine else None,
            is_dealt=should_repartition,
        )
        return df

    def read(
        self,
        spark: SparkSession,
        base_path: str,
        where: Column | None = None,
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if nothing has been loaded.

        ``where`` can filter on ``day``, and ``files`` restricts the scan to the given Parquet files.
        """
        schema = DataType.fromDDL(f"{self.columns}, generation INT, {DAY_COLUMN} DATE")
        df = read_current(spark, f"{base_path}/{self.name}", schema, files)
        return (df if where is None else df.filter(where)).select(*self.names)


def _repartition_by_day(
    df: DataFrame, keys: Sequence[str], daily_counts: DailyRowCounts, num_tasks: int
) -> DataFrame:
    """Repartition into evenly sized ranges in day order, combining low-volume days and splitting high-volume ones."""
    days = sorted(daily_counts.keys() - {None})
    row_counts = [daily_counts.get(day, 0) for day in (None, *days)]
    offsets = list(accumulate(row_counts, initial=0))
    day_index = F.zeroifnull(
        F.array_position(F.lit(days), F.unix_date(DAY_COLUMN))
    ).cast("int")
    hash_cols = [
        F.shiftright(key, LINE_RUN_BITS) if key == "line_no" else key for key in keys
    ]
    position = F.lit(offsets)[day_index] + F.pmod(
        F.xxhash64(*hash_cols), F.lit(row_counts)[day_index]
    )
    return df.repartitionById(
        num_tasks, (position / sum(row_counts) * num_tasks).cast("int")
    )


def _with_partition_columns(df: DataFrame) -> DataFrame:
    """Assign partition columns so that a later load's key lookup can find quarantined rows.

    An invalid row takes the day of its file's last valid row, which any load that repeats it also contains. Invalid
    rows after that one may be partially written and reappear with rows from other days, so their day stays null.
    """
    valid_df = df.dropna(subset=DAY_COLUMN)
    invalid_df = df.filter(F.isnull(DAY_COLUMN))
    last_df = valid_df.groupBy("path").agg(
        F.max("line_no").alias("last_no"),
        F.max_by(DAY_COLUMN, "line_no").alias("last_day"),
    )
    quarantine_df = spread_join(invalid_df, last_df, "path", "left").withColumn(
        DAY_COLUMN, F.expr("if(line_no < last_no, last_day, NULL)")
    )
    return valid_df.withColumn("section", F.lit("accepted")).union(
        quarantine_df.select(*valid_df.columns, F.lit("quarantine"))
    )


def _extract_day_from_line() -> Column:
    """Extract the date from an invalid line, whose prefix may already be stored as a valid row under that day."""
    return F.regexp_extract("raw_text", r"(?<!\S)[1-9]\d{3}-\d\d-\d\d", 0).try_cast(
        "date"
    )


WEB_TABLE = LogTable(
    "web_log",
    "ts",
    """
    path STRING, line_no BIGINT, host STRING, ts TIMESTAMP, client_ip STRING, method STRING, uri STRING,
    status INT, time_taken BIGINT, fields MAP<STRING, STRING>, error STRING, raw_text STRING, raw_length INT
    """,
    has_quarantine=True,
)
TRACE_TABLE = LogTable(
    "trace_log",
    "local_ts",
    """
    path STRING, line_no BIGINT, host STRING, valid BOOLEAN, message STRING, local_ts TIMESTAMP, bias INT,
    component STRING, context STRING, severity INT, thread STRING, source_file STRING, raw_text STRING,
    raw_length INT
    """,
    has_quarantine=True,
)
BUNDLE_TABLE = LogTable(
    "bundle_lines",
    "collected_at",
    "path STRING, line_no BIGINT, machine STRING, collected_at TIMESTAMP, file STRING, line STRING, raw_length INT",
)
MATCH_TABLE = LogTable(
    "log_matches",
    "local_ts",
    "path STRING, line_no BIGINT, pattern STRING, machine STRING, local_ts TIMESTAMP, message STRING",
    keys=(*LINE_KEY, "pattern"),
)
