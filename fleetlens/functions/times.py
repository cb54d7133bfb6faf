"""Timestamp parsing, truncation and formatting in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DATABASE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def timestamp_literal(value: date) -> Column:
    """Build a timestamp literal, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return F.lit(value if value.tzinfo else value.replace(tzinfo=UTC))


def parse_utc_timestamp(iso_text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSS]`` as a UTC timestamp, returning null if it is invalid.

    The cast also accepts looser formats, so callers must validate the format first.
    """
    return F.when(
        ~iso_text.startswith("0000"),
        F.concat(iso_text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def packed_time(text: Column) -> Column:
    """Parse a leading ``yyyyMMddHHmmss`` as a UTC timestamp, returning null if it is invalid."""
    iso_text = F.regexp_replace(
        F.substring(text, 1, 14), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return F.when(text.rlike(r"\A[0-9]{14}"), parse_utc_timestamp(iso_text))


def period_number(ts: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def period_start(ts: ColumnOrName, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its minute, hour or other fixed-length period."""
    return F.timestamp_seconds(period_number(ts, period_seconds) * period_seconds)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_text(ts: ColumnOrName, pattern: str = DATABASE_TIME_FORMAT) -> Column:
    """Format the timestamp in UTC. Uses ``to_csv`` because ``date_format`` does not accept a time zone."""
    return F.when(
        F.isnotnull(ts),
        F.to_csv(F.struct(ts), {"timeZone": "UTC", "timestampFormat": pattern}),
    )
