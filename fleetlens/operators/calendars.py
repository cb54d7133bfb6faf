"""Expand recurring maintenance windows into the intervals in which a device is open for servicing.

Only occurrences that can overlap the requested range are generated, arithmetically, however old the schedule is.
Times are epoch microseconds until the final conversion to timestamps.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import timestamp_literal, utc_date

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE
LAST_WEEK, LAST_DAY = 5, 0


def compute_open_intervals(
    windows: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the (``opens``, ``closes``) intervals between ``start`` and ``end`` per machine and window type.

    ``windows`` holds rows of ``schedules.maintenance_windows``. Overlapping or adjacent occurrences are merged. A
    window is skipped if it has no servicing type, start time or duration, or if its rule specifies no valid day.
    """
    earliest, latest = (
        F.unix_micros(timestamp_literal(bound)) for bound in (start, end)
    )
    rules = (
        windows.filter("window_type BETWEEN 1 AND 5 AND duration_minutes > 0")
        .drop("window_id")
        .distinct()
    )
    # Treat back-to-back occurrences as a single one that lasts until the end of the range.
    is_continuous = F.expr(
        "recurrence = 'INTERVAL' AND period BETWEEN 1 AND duration_minutes"
    )
    first = F.unix_micros("start_time")
    duration = F.when(is_continuous, latest - first).otherwise(
        F.col("duration_minutes").cast("long") * MINUTE
    )
    rules = rules.withColumns(
        {
            "first": first,
            "duration": duration,
            "earliest": earliest - duration,
            "latest": latest,
        }
    )

    recurrence = F.col("recurrence")
    period = F.when(F.col("period") > 0, F.col("period").cast("long"))
    week_day = F.when(F.col("week_day").between(1, 7), F.col("week_day"))
    weekly_anchor = (
        F.col("first") + (week_day - F.dayofweek(utc_date("start_time"))) * DAY
    )
    start_times = (
        F.when((recurrence == "NONE") | is_continuous, F.array("first"))
        .when(
            recurrence == "INTERVAL",
            _periodic_occurrences(F.col("first"), period * MINUTE),
        )
        .when(
            recurrence == "WEEKLY",
            _periodic_occurrences(weekly_anchor, period * 7 * DAY),
        )
        .when(recurrence.startswith("MONTHLY"), _monthly_occurrences(period, week_day))
    )
    intervals = (
        rules.withColumn("begins", F.explode(start_times))
        .withColumns(
            {
                "opens": F.greatest("begins", earliest),
                "closes": F.least(F.expr("begins + duration"), latest),
            }
        )
        .filter("begins >= first AND opens < closes")
    )
    return _merged(intervals.select("machine_id", "window_type", "opens", "closes"))


def _periodic_occurrences(anchor: Column, step: Column) -> Column:
    """Return the times ``anchor + n * step`` (integer ``n >= 0``) between ``earliest`` and ``latest``."""
    start = F.greatest(
        anchor, F.col("earliest") + F.pmod(anchor - F.col("earliest"), step)
    )
    return F.when(start <= F.col("latest"), F.sequence(start, F.col("latest"), step))


def _monthly_occurrences(period: Column, week_day: Column) -> Column:
    """Return the start time for each month from ``earliest`` to ``latest``, or null for months the rule skips."""

    def month_index(micros_column: str) -> Column:
        day = utc_date(F.timestamp_micros(micros_column))
        return F.year(day) * 12 + F.month(day) - 1

    def occurrence_start(month: Column) -> Column:
        month_start = F.make_date(
            F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)
        )
        days = F.dayofmonth(F.last_day(month_start))
        nth = (
            F.pmod(week_day - F.dayofweek(month_start), F.lit(7))
            + 7 * F.col("week_order")
            - 6
        )
        by_week = F.when(
            F.col("week_order").between(1, LAST_WEEK),
            F.when(nth > days, nth - 7).otherwise(nth),
        )
        by_date = F.when(F.col("month_day") == LAST_DAY, days).when(
            F.col("month_day") <= days, F.col("month_day")
        )
        start = (
            F.unix_date(month_start) + F.coalesce(by_week, by_date) - 1
        ) * DAY + F.pmod("first", F.lit(DAY))
        return F.when((month - month_index("first")) % period == 0, start)

    return F.transform(
        F.sequence(month_index("earliest"), month_index("latest")), occurrence_start
    )


def _merged(intervals: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("machine_id", "window_type").orderBy("opens")
    prev_end = F.max("closes").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("reopens", F.col("opens") > prev_end)
        .withColumn("span", F.count_if("reopens").over(window_spec))
        .groupBy("machine_id", "window_type", "span")
        .agg(
            F.timestamp_micros(F.min("opens")).alias("opens"),
            F.timestamp_micros(F.max("closes")).alias("closes"),
        )
        .drop("span")
    )
