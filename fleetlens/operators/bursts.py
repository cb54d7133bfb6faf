"""Sessionize each machine's messages into runs separated by inactivity gaps. A run of several messages is a burst.

Time slots are as long as the maximum gap, so messages in the same slot always belong to the same run.
Messages are therefore pre-aggregated per slot, which Spark does before the shuffle, and only the slots
are sorted. A machine has at most 48 half-hour slots a day, regardless of message volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import period_number

MAX_GAP = timedelta(minutes=30)
MIN_BURST_MESSAGES = 3


def aggregate_message_slots(
    messages: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Compute the ``messages`` count, ``first_ts`` and ``last_ts`` per machine and time slot."""
    return (
        messages.groupBy(
            "machine_id",
            period_number("ts", max_gap // timedelta(seconds=1)).alias("slot"),
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("messages"),
        )
        .drop("slot")
    )


def merge_runs(
    intervals: DataFrame,
    max_gap: timedelta = MAX_GAP,
    partition_key: Column | None = None,
) -> DataFrame:
    """Merge slots or runs that overlap or are at most ``max_gap`` apart, per machine and ``partition_key``."""
    intervals = intervals.withColumn(
        "period", F.lit(0) if partition_key is None else partition_key
    )
    window = Window.partitionBy("machine_id", "period").orderBy("first_ts")
    prev_end = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn(
            "starts_anew",
            F.unix_micros("first_ts") - F.unix_micros(prev_end) > _to_micros(max_gap),
        )
        .withColumn("run", F.count_if("starts_anew").over(window))
        .groupBy("machine_id", "period", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("messages").alias("messages"),
        )
        .drop("period", "run")
    )


def find_adjacent_runs(
    runs: DataFrame, slots: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return merge candidates: runs within ``max_gap`` of the time range of the same machine's new slots."""
    earliest = F.timestamp_micros(
        F.unix_micros(F.min("first_ts")) - _to_micros(max_gap)
    )
    latest = F.timestamp_micros(F.unix_micros(F.max("last_ts")) + _to_micros(max_gap))
    bounds = slots.groupBy(F.col("machine_id").alias("sender")).agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    return runs.join(
        bounds,
        F.expr("machine_id = sender AND last_ts >= earliest AND first_ts <= latest"),
        "semi",
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
