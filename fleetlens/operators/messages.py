"""Status message counts and state message decoding for the site's message feed."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.functions.text import label, mentions
from fleetlens.functions.times import timestamp_literal, utc_date
from fleetlens.operators.ranking import top_n_per_key
from fleetlens.operators.totals import with_grand_total

UPDATE_DETECTION = 500
ASSIGNMENT_COMPLIANCE = 300
ASSIGNMENT_EVALUATION = 302
NOT_REQUIRED, MISSING, INSTALLED = 1, 2, 3
# State names by topic type and state id.
STATE_NAMES = {
    UPDATE_DETECTION: {
        NOT_REQUIRED: "NOT_REQUIRED",
        MISSING: "MISSING",
        INSTALLED: "INSTALLED",
    },
    ASSIGNMENT_COMPLIANCE: {1: "COMPLIANT", 2: "NONCOMPLIANT"},
    ASSIGNMENT_EVALUATION: {1: "ACTIVATED", 2: "SUCCESS", 3: "FAILED"},
}

DEFAULT_TOP_N = 10
NOISY_SENDER_FRACTION = 0.002
# Per-partition sketches are merged in this many groups before the final single-task merge.
SKETCH_MERGE_GROUPS = 128


def get_messages_by_kind(
    messages: DataFrame, kind: str, *columns: ColumnOrName
) -> DataFrame:
    """Select ``record_id`` and the given columns for one message kind, deduplicating redeliveries."""
    return (
        messages.filter(F.col("kind") == kind).select("record_id", *columns).distinct()
    )


def count_status_messages_since(messages: DataFrame, day: date) -> DataFrame:
    """Count status messages per day after ``day``, adding a grand total row with a null day."""
    recent_messages = messages.filter(
        F.col("ts") >= timestamp_literal(day + timedelta(days=1))
    )
    daily_counts = (
        get_messages_by_kind(recent_messages, "status", utc_date("ts").alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("messages"))
    )
    return with_grand_total(daily_counts, ["day"], sums=["messages"]).drop("depth")


def count_status_messages(messages: DataFrame) -> DataFrame:
    """Count status messages by message id, lower-cased component, raw id and OS error."""
    status_messages = get_messages_by_kind(
        messages, "status", "message_id", "component", "raw_id", "os_error"
    )
    return status_messages.groupBy(
        "message_id", F.lower("component").alias("component"), "raw_id", "os_error"
    ).agg(F.count("*").alias("messages"))


def get_top_status_messages(counts: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most frequent (message id, component) pairs in the output of ``count_status_messages``."""
    return _rank_by_frequency(
        counts, ["message_id", "component"], count, "message_rank"
    )


def get_top_status_errors(counts: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most frequent (raw id, OS error) pairs in the output of ``count_status_messages``."""
    return _rank_by_frequency(counts, ["raw_id", "os_error"], count, "error_rank")


def match_message_ids(messages: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Join the top messages and top errors on frequency to find the likely message id for each raw id.

    A match is ``ambiguous`` if its frequency appears more than once on either side.
    """
    counts = count_status_messages(messages)
    pairs = get_top_status_messages(counts, count).join(
        get_top_status_errors(counts, count), "messages", "full"
    )
    is_matched = F.col("message_rank").isNotNull() & F.col("error_rank").isNotNull()
    has_ties = F.count("*").over(Window.partitionBy("messages")) > 1
    return pairs.select(
        "message_rank",
        "message_id",
        "component",
        "error_rank",
        "raw_id",
        "os_error",
        "messages",
        (is_matched & has_ties).alias("ambiguous"),
    )


def find_noisy_senders(
    messages: DataFrame, min_fraction: float = NOISY_SENDER_FRACTION
) -> DataFrame:
    """Find (machine, message id) pairs that account for more than ``min_fraction`` of all status messages.

    A fixed-size frequent-items sketch avoids shuffling every pair. Its error is below a quarter of
    ``min_fraction``, so a cutoff at three quarters reports every pair above ``min_fraction`` and
    none below half of it.
    """
    status_messages = get_messages_by_kind(
        messages, "status", "machine_id", "message_id"
    ).dropna()
    max_pairs = math.ceil(2 / min_fraction)
    max_items_tracked = math.ceil(16 / min_fraction)
    sketch = F.expr(
        f"approx_top_k_accumulate(concat_ws(' ', machine_id, message_id), {max_items_tracked})"
    )
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_pairs})"
    )
    return (
        status_messages.withColumn(
            "merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS
        )
        .groupBy("merger")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Group by a constant: a global aggregate would try to combine sketches even on empty input.
        .groupBy(F.lit(True))
        .agg(frequent_items.alias("frequent"), F.sum("total").alias("total"))
        .select("total", F.inline("frequent"))
        .filter(F.col("count") >= 0.75 * min_fraction * F.col("total"))
        .select(
            F.substring_index("item", " ", 1).cast("bigint").alias("machine_id"),
            F.substring_index("item", " ", -1).cast("int").alias("message_id"),
            F.col("count").alias("messages"),
        )
    )


def decode_state_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Return state messages whose topic contains the given update or deployment id, adding ``state_name``."""
    topic_messages = messages.filter(mentions("topic_id", topic))
    state_name_exprs = [
        F.when(F.col("topic_type") == topic_type, label(F.col("state_id"), names))
        for topic_type, names in STATE_NAMES.items()
    ]
    state_messages = get_messages_by_kind(
        topic_messages,
        "state",
        "machine_id",
        "topic_type",
        "state_id",
        "topic_id",
        "ts",
        "sent",
    )
    return state_messages.withColumn("state_name", F.coalesce(*state_name_exprs))


def get_update_detections(messages: DataFrame) -> DataFrame:
    """Return update detection messages, adding the lower-cased topic id as ``update_id``."""
    is_detection = (F.col("kind") == "state") & (
        F.col("topic_type") == UPDATE_DETECTION
    )
    return messages.filter(is_detection & F.col("topic_id").isNotNull()).withColumn(
        "update_id", F.lower("topic_id")
    )


def get_current_update_states(messages: DataFrame) -> DataFrame:
    """Return the latest state of each update on each machine."""
    detections = get_update_detections(messages).filter(F.col("machine_id").isNotNull())
    latest = top_n_per_key(
        detections, per=["machine_id", "update_id"], by=["ts", "record_id"]
    )
    return latest.select("machine_id", "update_id", "state_id")


def find_unneeded_updates(messages: DataFrame) -> DataFrame:
    """Return the ids of updates that have only ever been reported as not required."""
    return (
        get_update_detections(messages)
        .groupBy("update_id")
        .agg(
            F.bool_and(F.col("state_id").eqNullSafe(NOT_REQUIRED)).alias("is_unneeded")
        )
        .filter("is_unneeded")
        .select("update_id")
    )


def summarize_update_compliance(messages: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count machines by current state for each update and join its latest catalog revision."""

    def count_machines(state: int) -> Column:
        return F.count_if(F.col("state_id") == state)

    metrics = {
        "not_required": count_machines(NOT_REQUIRED),
        "missing": count_machines(MISSING),
        "installed": count_machines(INSTALLED),
        "other": F.count("*")
        - count_machines(NOT_REQUIRED)
        - count_machines(MISSING)
        - count_machines(INSTALLED),
        "percent_installed": F.try_divide(
            100.0 * count_machines(INSTALLED),
            count_machines(INSTALLED) + count_machines(MISSING),
        ),
    }
    catalog = top_n_per_key(
        revisions.withColumn("update_id", F.lower("update_id")),
        per=["update_id"],
        by=["revision_id"],
    )
    return (
        get_current_update_states(messages)
        .groupBy("update_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(catalog, "update_id", "left")
        .select("update_id", "title", "declined", *metrics)
    )


def _rank_by_frequency(
    counts: DataFrame, keys: list[str], count: int, rank_column: str
) -> DataFrame:
    order = [F.desc("messages"), *keys]
    top_counts = (
        counts.groupBy(*keys)
        .agg(F.sum("messages").alias("messages"))
        .orderBy(*order)
        .limit(count)
    )
    return top_counts.select(
        F.row_number().over(Window.orderBy(*order)).alias(rank_column),
        *keys,
        "messages",
    )
