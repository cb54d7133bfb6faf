"""Device activity reports: agent health and per-device event timelines."""

from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import is_true, trim_or_empty
from fleetlens.functions.times import timestamp_literal
from fleetlens.operators.joins import spread_join
from fleetlens.operators.numbering import numbered
from fleetlens.sources.scratch import staged, store_and_count

SILENT_HOURS, STALE_HOURS = 168, 720
# Remediation action for each verdict other than 'HEALTHY'.
WORK_LISTS = {
    "NO_AGENT": "install_agent",
    "SILENT": "repair_agent",
    "INVENTORY_STALE": "resend_inventory",
}
EVENT_COLUMNS = ("ts", "source", "ref", "code", "detail")
# A machine is a hot key if its event count exceeds this fraction of an average shuffle partition.
HOT_KEY_FRACTION = 0.25


def get_unique_ip_owners(devices: DataFrame) -> DataFrame:
    """Map each ``client_ip`` to its ``machine_id``, excluding addresses shared by multiple devices."""
    grouped_by_ip = devices.select(
        "machine_id", F.explode("ip_addresses").alias("client_ip")
    ).groupBy("client_ip")
    unique_owner = F.when(
        F.min("machine_id") == F.max("machine_id"), F.min("machine_id")
    )
    return grouped_by_ip.agg(unique_owner.alias("machine_id")).dropna()


def client_health(
    devices: DataFrame,
    hardware: DataFrame,
    messages: DataFrame,
    results: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    silent_hours: int = SILENT_HOURS,
    stale_hours: int = STALE_HOURS,
) -> DataFrame:
    """Return each non-obsolete device's last activity per channel up to ``as_of``, and its health ``verdict``.

    The verdict is the first that applies: 'NO_AGENT' (not a client), 'SILENT' (no recent activity on any channel),
    'INVENTORY_STALE' (no recent inventory) or 'HEALTHY'. Requests count as activity only with a 2xx or 3xx status.
    """
    as_of_ts = timestamp_literal(as_of)
    current_devices = devices.filter(~is_true("obsolete"))

    def get_latest_ts(
        df: DataFrame, ts_column: str, key: str = "machine_id"
    ) -> DataFrame:
        return (
            df.filter(F.col(ts_column) <= as_of_ts)
            .groupBy(key)
            .agg(F.max(ts_column).alias("latest"))
        )

    def is_stale(ts_column: str, hours: int) -> Column:
        return ~is_true(
            F.unix_micros(as_of_ts) - F.unix_micros(ts_column)
            <= timedelta(hours=hours) // timedelta(microseconds=1)
        )

    last_success_by_ip = get_latest_ts(
        requests.filter("status BETWEEN 200 AND 399"), "ts", key="client_ip"
    )
    channels = {
        "last_inventory": get_latest_ts(hardware, "time_key"),
        "last_message": get_latest_ts(
            messages.filter("kind IN ('status', 'state')"), "received_at"
        ),
        "last_result": get_latest_ts(results, "received_at"),
        "last_request": get_latest_ts(
            last_success_by_ip.join(get_unique_ip_owners(current_devices), "client_ip"),
            "latest",
        ),
    }
    report = current_devices.select("machine_id", "name", "is_client")
    for name, timestamps in channels.items():
        report = report.join(
            timestamps.withColumnRenamed("latest", name), "machine_id", "left"
        )
    conditions = (
        ~is_true("is_client"),
        is_stale("last_seen", silent_hours),
        is_stale("last_inventory", stale_hours),
    )
    verdict = F.coalesce(*map(F.when, conditions, WORK_LISTS), F.lit("HEALTHY"))
    return (
        report.withColumn("last_seen", F.greatest(*channels))
        .withColumn("verdict", verdict)
        .drop("is_client")
    )


def build_timeline(
    devices: DataFrame,
    trace_records: DataFrame,
    requests: DataFrame,
    messages: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Build a UTC event timeline for each ``machine`` name, numbered by ``seq``. Stages intermediate results.

    Each event has a ``source``, a ``ref`` identifying the source record, a ``code`` and a ``detail``. A request is
    attributed to a device only if no other device has the same IP address.
    """
    line_ref = "concat(path, ':', line_no)"
    trace_events = trace_records.selectExpr(
        "host",
        "timestamp_micros(unix_micros(local_ts) - bias * 60000000L)",
        "'trace'",
        line_ref,
        "severity",
        "message",
    )
    message_events = messages.filter("kind IN ('status', 'state')").selectExpr(
        "machine_id",
        "ts",
        "kind",
        "string(record_id)",
        "if(kind = 'status', message_id, state_id)",
        "if(kind = 'status', component, topic_id)",
    )
    result_ref = "concat_ws(':', machine_id, assignment_id, ci_id)"
    deployment_events = results.selectExpr(
        "machine_id",
        "last_message_time",
        "'deployment'",
        result_ref,
        "state",
        "deployment_type",
    )
    device_requests = spread_join(requests, get_unique_ip_owners(devices), "client_ip")
    events_by_id = (
        message_events.union(deployment_events)
        .distinct()
        .union(
            device_requests.selectExpr(
                "machine_id", "ts", "'web'", line_ref, "status", "uri"
            )
        )
    )
    named_events = spread_join(
        events_by_id.toDF("machine_id", *EVENT_COLUMNS),
        devices.select("machine_id", "name"),
        "machine_id",
    )
    events = (
        named_events.select("name", *EVENT_COLUMNS)
        .union(trace_events)
        .select(F.upper(trim_or_empty("name")).alias("machine"), *EVENT_COLUMNS)
        .filter("machine <> '' AND ts IS NOT NULL")
    )
    events, total = store_and_count(staged, events)
    skewed_counts = _find_skewed_machines(events, total)
    is_skewed = F.col("machine").isin(list(skewed_counts))
    return _number_events_by_machine(events.filter(~is_skewed)).union(
        _number_events_by_global_sort(events.filter(is_skewed), skewed_counts)
    )


def _find_skewed_machines(events: DataFrame, total: int) -> dict[str, int]:
    """Return event counts for machines that are hot keys. Collects at most a few per shuffle partition."""
    skew_threshold = (
        HOT_KEY_FRACTION
        * total
        / int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return dict(
        events.groupBy("machine")
        .count()
        .filter(F.col("count") > skew_threshold)
        .collect()
    )


def _number_events_by_machine(events: DataFrame) -> DataFrame:
    """Number events in a single pass with a window function, which processes each machine in one task."""
    seq = F.row_number().over(Window.partitionBy("machine").orderBy(*EVENT_COLUMNS))
    return events.select("machine", seq.cast("long").alias("seq"), *EVENT_COLUMNS)


def _number_events_by_global_sort(
    events: DataFrame, event_counts: dict[str, int]
) -> DataFrame:
    """Number events using known ``event_counts`` and a global sort, which distributes each machine across tasks."""
    # The sort reads its input twice, so first rebalance these rows, which are scattered among other machines' rows.
    sorted_events = numbered(
        events.hint("rebalance", "machine"), "place", "machine", *EVENT_COLUMNS
    )
    machines = sorted(event_counts)
    offsets = F.lit(list(accumulate(map(event_counts.get, machines), initial=0)))
    offset = F.element_at(
        offsets, F.array_position(F.lit(machines), F.col("machine")).cast("int")
    )
    return sorted_events.select(
        "machine", (F.col("place") - offset + 1).alias("seq"), *EVENT_COLUMNS
    )
