"""Update catalog maintenance: count, decline and purge updates, and prune the event history."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import is_true
from fleetlens.functions.times import timestamp_literal
from fleetlens.operators.joins import skewed_left_join, spread_join
from fleetlens.operators.messages import get_messages_by_kind

GRACE_DAYS = 30
# The namespace and the ids of the events that record synchronizations with the upstream server.
SYNC_NAMESPACE = 2
SYNC_EVENTS = (381, 382, 384, 386, 387, 389)


class Catalog(NamedTuple):
    """The revisions of all updates, and the bundle and prerequisite edges between them."""

    revisions: DataFrame
    edges: DataFrame


def count_updates(revisions: DataFrame) -> DataFrame:
    """Return one row with counts of total, live, superseded, declined and obsolete updates."""
    is_declined = F.col("declined")
    is_superseded = F.col("is_superseded")
    return revisions.agg(
        F.count("*").alias("total_updates"),
        F.count_if(~is_declined).alias("live_updates"),
        F.count_if(is_superseded).alias("superseded"),
        F.count_if(is_superseded & ~is_declined).alias("superseded_live"),
        F.count_if(is_declined).alias("declined"),
        F.count_if(is_superseded & is_declined).alias("superseded_declined"),
        F.count_distinct(F.when(F.col("is_obsolete"), F.col("local_update_id"))).alias(
            "obsolete"
        ),
    )


def validate_grace_days(days: int) -> None:
    """Raise ``ValueError`` unless the grace period is an integer from 1 to 99 days."""
    if isinstance(days, bool) or not isinstance(days, int) or not 1 <= days <= 99:
        raise ValueError(f"the grace period must be 1 to 99 whole days, not {days!r}")


def find_superseded_candidates(
    revisions: DataFrame, as_of: datetime, days: int = GRACE_DAYS
) -> DataFrame:
    """Return the latest revisions that are superseded, not yet declined and older than the grace period."""
    validate_grace_days(days)
    is_old = F.col("created") < timestamp_literal(as_of - timedelta(days=days))
    return revisions.filter(
        F.col("is_superseded")
        & ~F.col("declined")
        & F.col("is_latest_revision")
        & is_old
    ).select("revision_id", "local_update_id", "update_id", "title", "created")


def look_up_updates(revisions: DataFrame, update_ids: DataFrame) -> DataFrame:
    """Return the revisions of each requested ``update_id``, ignoring case. An unknown id yields one row of nulls."""
    requested_ids = (
        update_ids.select(F.lower("update_id").alias("update_id")).dropna().distinct()
    )
    return skewed_left_join(
        requested_ids,
        revisions.withColumn("update_id", F.lower("update_id")),
        "update_id",
    )


def decline_revisions(
    revisions: DataFrame, to_decline: DataFrame, join_key: str
) -> DataFrame:
    """Return all revisions, with ``declined`` set on those that match ``to_decline`` on ``join_key``."""
    decline_flags = to_decline.select(join_key, F.lit(True).alias("_chosen")).distinct()
    return (
        spread_join(revisions, decline_flags, join_key, "left")
        .withColumn("declined", F.coalesce("_chosen", "declined"))
        .select(*revisions.columns)
    )


def get_declined_revisions(revisions: DataFrame) -> DataFrame:
    """Return all revisions of the updates that have at least one declined revision."""
    declined_updates = revisions.filter("declined").select("local_update_id").distinct()
    return spread_join(revisions, declined_updates, "local_update_id", "semi")


def build_removal_report(removed: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the latest id and title, revision count and distinct edge count of each removed update."""
    updates = removed.groupBy("local_update_id").agg(
        F.max_by(F.struct("update_id", "title"), "revision_id").alias("latest"),
        F.count("*").alias("revisions"),
    )
    endpoints = edges.distinct().withColumn(
        "end", F.explode(F.array("revision_id", "target_revision_id"))
    )
    edge_counts = (
        endpoints.join(
            removed.select(F.col("revision_id").alias("end"), "local_update_id"), "end"
        )
        .groupBy("local_update_id")
        .agg(F.count_distinct(*edges.columns).alias("edges"))
    )
    return updates.join(edge_counts, "local_update_id", "left").select(
        "local_update_id",
        "latest.*",
        "revisions",
        F.coalesce("edges", F.lit(0)).alias("edges"),
    )


def remove_revisions(catalog: Catalog, to_remove: DataFrame) -> Catalog:
    """Return the catalog without the given ``revision_id``s and their incoming and outgoing edges."""
    revision_ids = to_remove.select("revision_id")
    edges = catalog.edges
    for join_key in ("revision_id", "target_revision_id"):
        edges = spread_join(edges, revision_ids.toDF(join_key), join_key, "anti")
    return Catalog(
        catalog.revisions.join(revision_ids, "revision_id", "anti"),
        edges.select(*catalog.edges.columns),
    )


def catalog_events(messages: DataFrame) -> DataFrame:
    """Return the deduplicated update server events from the site's message feed."""
    return get_messages_by_kind(messages, "catalog", "ts", "namespace_id", "event_id")


def purge_sync_history(events: DataFrame) -> DataFrame:
    """Drop synchronization history events. Events with a null namespace or event id are kept."""
    return events.filter(
        ~is_true(
            (F.col("namespace_id") == SYNC_NAMESPACE)
            & F.col("event_id").isin(*SYNC_EVENTS)
        )
    )
