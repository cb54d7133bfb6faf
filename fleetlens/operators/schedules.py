"""Decode device maintenance windows and business hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.bits import extract_bits
from fleetlens.functions.text import label, matches, null_if_empty
from fleetlens.operators.lines import computed_once

# Service window type labels, matching those used by the agent.
WINDOW_TYPES = {
    1: "All Programs Service Window",
    2: "Program Service Window",
    3: "Reboot Required Service Window",
    4: "Software Update Service Window",
    5: "OSD Service Window",
    6: "Business Hours",
}
BUSINESS_HOURS_TYPE = 6
RECURRENCES = {
    1: "NONE",
    2: "INTERVAL",
    3: "WEEKLY",
    4: "MONTHLY_WEEKDAY",
    5: "MONTHLY_DATE",
}
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
WEEK_ORDERS = ("first", "second", "third", "fourth", "last")


def maintenance_windows(snapshots: DataFrame) -> DataFrame:
    """Decode the start time, duration and recurrence of each service window, excluding business hours.

    A schedule token is 64 bits encoded as 16 hex digits; invalid tokens decode to nulls. ``period`` is in
    minutes, weeks or months, depending on the recurrence.
    """
    token = F.when(matches(F.col("token"), "[0-9A-Fa-f]{16}"), F.col("token"))
    token_halves = [
        F.conv(F.substring(token, start, 8), 16, 10).cast("bigint") for start in (1, 9)
    ]
    windows = (
        snapshots.select("machine_id", F.inline("service_windows"))
        .filter(~F.col("window_type").eqNullSafe(BUSINESS_HOURS_TYPE))
        .transform(
            computed_once,
            "bits",
            F.shiftleft(token_halves[0], 32).bitwiseOR(token_halves[1]),
        )
        .withColumn("recurrence", label(_token_field(42, 3), RECURRENCES))
    )
    start_time = F.try_make_timestamp_ltz(
        years=_token_field(20, 6) + 1970,
        months=_token_field(16, 4),
        days=_token_field(11, 5),
        hours=_token_field(6, 5),
        mins=_token_field(0, 6),
        secs=F.lit(0),
        timezone=F.lit("UTC"),
    )
    period = _by_recurrence(
        INTERVAL=_to_minutes(
            minutes=_token_field(45, 6),
            hours=_token_field(51, 5),
            days=_token_field(56, 5),
        ),
        WEEKLY=_token_field(48, 3),
        MONTHLY_WEEKDAY=_token_field(48, 4),
        MONTHLY_DATE=_token_field(50, 4),
    )
    return windows.select(
        "machine_id",
        "window_id",
        "window_type",
        label(F.col("window_type"), WINDOW_TYPES).alias("type_label"),
        start_time.alias("start_time"),
        _to_minutes(
            minutes=_token_field(26, 6),
            hours=_token_field(32, 5),
            days=_token_field(37, 5),
        ).alias("duration_minutes"),
        "recurrence",
        period.alias("period"),
        _by_recurrence(
            WEEKLY=_token_field(45, 3), MONTHLY_WEEKDAY=_token_field(45, 3)
        ).alias("week_day"),
        _by_recurrence(MONTHLY_WEEKDAY=_token_field(52, 3)).alias("week_order"),
        _by_recurrence(MONTHLY_DATE=_token_field(45, 5)).alias("month_day"),
    )


def describe_windows(windows: DataFrame) -> DataFrame:
    """Decoded maintenance windows in words, such as 'Every 2 weeks on Saturday' for '00:04:30' (DD:HH:MM)."""

    def format_period(unit: str) -> Column:
        plural = F.concat(
            F.lit("Every "), F.col("period").cast("string"), F.lit(f" {unit}s")
        )
        return F.when(F.col("period") == 1, f"Every {unit}").otherwise(plural)

    def format_quantity(quantity: Column, unit: str) -> Column:
        return F.when(quantity == 1, f"1 {unit}").when(
            quantity > 1, F.format_string(f"%d {unit}s", quantity)
        )

    parts = map(
        format_quantity, _split_duration(F.col("period")), ("day", "hour", "minute")
    )
    interval = F.concat(
        F.lit("Every "),
        F.coalesce(null_if_empty(F.concat_ws(", ", *parts)), F.lit("0 minutes")),
    )
    week_day = label(F.col("week_day"), dict(enumerate(DAY_NAMES, start=1)))
    week_order = label(F.col("week_order"), dict(enumerate(WEEK_ORDERS, start=1)))
    month_day = F.when(F.col("month_day") == 0, "the last day").otherwise(
        F.format_string("day %d", "month_day")
    )
    schedule = _by_recurrence(
        NONE=F.lit("Once"),
        INTERVAL=interval,
        WEEKLY=F.concat(format_period("week"), F.lit(" on "), week_day),
        MONTHLY_WEEKDAY=F.concat(
            format_period("month"), F.lit(" on the "), week_order, F.lit(" "), week_day
        ),
        MONTHLY_DATE=F.concat(format_period("month"), F.lit(" on "), month_day),
    )
    minutes = F.col("duration_minutes")
    duration = F.format_string("%02d:%02d:%02d", *_split_duration(minutes))
    return computed_once(windows, "schedule", schedule).select(
        "machine_id",
        "window_id",
        "type_label",
        "start_time",
        F.when(minutes.isNotNull(), duration).alias("duration"),
        "schedule",
    )


def business_hours(snapshots: DataFrame) -> DataFrame:
    """Return each device's working hours and day names. ``working_days`` is null for an invalid day mask."""
    day_mask = F.col("working_hours.day_mask")
    working_days = F.concat_ws(
        " ",
        *[
            F.when(extract_bits(day_mask, bit, 1) == 1, name)
            for bit, name in enumerate(DAY_NAMES)
        ],
    )
    return snapshots.select(
        "machine_id",
        "working_hours.start_hour",
        "working_hours.end_hour",
        F.when(day_mask.between(0, 127), working_days).alias("working_days"),
    )


def _token_field(offset: int, width: int) -> Column:
    """Extract a bit field from the schedule token, with ``offset`` counted from the most significant bit."""
    return extract_bits("bits", 64 - offset - width, width)


def _to_minutes(minutes: Column, hours: Column, days: Column) -> Column:
    return minutes + 60 * hours + 1440 * days


def _split_duration(minutes: Column) -> tuple[Column, Column, Column]:
    return F.floor(minutes / 1440), F.floor(minutes / 60) % 24, minutes % 60


def _by_recurrence(**values: Column) -> Column:
    return F.coalesce(
        *[F.when(F.col("recurrence") == name, value) for name, value in values.items()]
    )
