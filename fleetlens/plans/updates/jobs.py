"""Reporting and cleanup jobs for the update catalog.

Each job that modifies the catalog publishes all affected tables atomically as one version, so an update
is never partially deleted and an interrupted job is safe to rerun.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import defaults
from fleetlens.operators import messages, update_catalog, update_deletion
from fleetlens.operators.update_catalog import GRACE_DAYS, Catalog
from fleetlens.plans.updates import maintenance
from fleetlens.sources.parameters import Values, values_table
from fleetlens.sources.scratch import output_folder, staged
from fleetlens.sources.tables import DataDir, find_table, read_table
from fleetlens.sources.trace_files import RunLog
from fleetlens.sources.versions import publish_tables


def catalog_maintenance_run(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    step: str | None = None,
    as_of: datetime = defaults.AS_OF,
    days: int = GRACE_DAYS,
) -> DataFrame:
    """Run all cleanup steps in order, or a single ``step``, and return the catalog counts before and after.

    The steps are sync_history_purge, superseded_update_decline, obsolete_update_purge and
    declined_update_purge. Writes ``catalog_maintenance`` with the updated ``update_revisions``,
    ``revision_edges`` and ``catalog_events``, and appends to ``catalog_maintenance_log``.
    """
    steps = maintenance.select_steps(step, as_of, days)
    tables = maintenance.Tables(
        *_read_catalog(spark, data_dir), _read_catalog_events(spark, data_dir)
    )
    log = RunLog(spark, output_folder(spark, output_dir, "catalog_maintenance_log"))
    return maintenance.run(
        tables, steps, output_folder(spark, output_dir, "catalog_maintenance"), log
    )


def update_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count live, superseded, declined and obsolete catalog entries to check whether a cleanup is needed."""
    return update_catalog.count_updates(read_table(spark, data_dir, "update_revisions"))


def superseded_update_decline(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    days: int = GRACE_DAYS,
    test_run: bool = False,
) -> DataFrame:
    """Decline the superseded updates older than ``days`` (1 to 99) and return them, oldest first.

    Writes ``superseded_update_decline`` with the updated ``update_revisions`` and the ``declined_updates``.
    Set ``test_run`` for a dry run.
    """
    revisions_df = read_table(spark, data_dir, "update_revisions")
    candidates_df = update_catalog.find_superseded_candidates(revisions_df, as_of, days)
    report_df = candidates_df.orderBy("created", "revision_id")
    if not test_run:
        publish_tables(
            spark,
            output_folder(spark, output_dir, "superseded_update_decline"),
            update_revisions=update_catalog.decline_revisions(
                revisions_df, candidates_df, "local_update_id"
            ),
            declined_updates=report_df,
        )
    return report_df


def listed_update_decline(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    update_ids: Values | None = None,
    test_run: bool = False,
) -> DataFrame:
    """Look up and decline ``update_ids``, defaulting to the updates that no device needs.

    Writes ``listed_update_decline`` with the updated ``update_revisions``. Set ``test_run`` for a dry run.
    """
    if update_ids is None:
        update_ids = messages.find_unneeded_updates(
            read_table(spark, data_dir, "site_messages")
        )
    revisions_df = read_table(spark, data_dir, "update_revisions")
    targets_df = staged(
        update_catalog.look_up_updates(
            revisions_df, values_table(spark, update_ids, "update_id")
        )
    )
    if not test_run:
        output_path = output_folder(spark, output_dir, "listed_update_decline")
        publish_tables(
            spark,
            output_path,
            update_revisions=update_catalog.decline_revisions(
                revisions_df, targets_df, "revision_id"
            ),
        )
    return targets_df.select(
        "update_id",
        "revision_id",
        "title",
        "created",
        "is_superseded",
        F.col("declined").alias("declined_before"),
        F.when(F.col("revision_id").isNotNull(), True).alias("declined_after"),
    )


def update_deletion_plan(
    spark: SparkSession, data_dir: DataDir, *, local_update_ids: Values | None = None
) -> DataFrame:
    """Report whether each obsolete (or specified) update can be deleted and which revisions must be retained."""
    catalog = _read_catalog(spark, data_dir)
    return update_deletion.plan_deletion(
        catalog, _resolve_target_updates(spark, catalog, local_update_ids)
    )


def obsolete_update_purge(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    local_update_ids: Values | None = None,
) -> DataFrame:
    """Delete the obsolete (or specified) updates and their unshared children, and return the deleted revisions.

    Writes ``obsolete_update_purge`` with the remaining ``update_revisions`` and ``revision_edges`` and
    the ``blocked_updates``, which are still referenced.
    """
    catalog = _read_catalog(spark, data_dir)
    purge_result = update_deletion.purge_updates(
        catalog, _resolve_target_updates(spark, catalog, local_update_ids)
    )
    revisions_df, edges_df = update_catalog.remove_revisions(
        catalog, purge_result.deleted
    )
    output_path = output_folder(spark, output_dir, "obsolete_update_purge")
    publish_tables(
        spark,
        output_path,
        update_revisions=revisions_df,
        revision_edges=edges_df,
        blocked_updates=purge_result.blocked,
    )
    return purge_result.deleted


def declined_update_purge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Remove the declined updates and return their titles.

    Writes ``declined_update_purge`` with the remaining ``update_revisions`` and ``revision_edges`` and
    the ``removed_updates``.
    """
    catalog = _read_catalog(spark, data_dir)
    declined_df = update_catalog.get_declined_revisions(catalog.revisions)
    revisions_df, edges_df = update_catalog.remove_revisions(catalog, declined_df)
    return publish_tables(
        spark,
        output_folder(spark, output_dir, "declined_update_purge"),
        update_revisions=revisions_df,
        revision_edges=edges_df,
        removed_updates=update_catalog.build_removal_report(declined_df, catalog.edges),
    )["removed_updates"]


def sync_history_purge(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Purge the synchronization history from the update server's events and return the remaining events.

    Writes ``sync_history_purge`` with the remaining ``catalog_events``.
    """
    remaining_df = update_catalog.purge_sync_history(
        _read_catalog_events(spark, data_dir)
    )
    output_path = output_folder(spark, output_dir, "sync_history_purge")
    return publish_tables(spark, output_path, catalog_events=remaining_df)[
        "catalog_events"
    ]


def update_compliance_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """For each update, count the devices where it is missing and those where it is installed."""
    messages_df = read_table(spark, data_dir, "site_messages")
    revisions_df = read_table(spark, data_dir, "update_revisions")
    return messages.summarize_update_compliance(messages_df, revisions_df)


def state_message_lookup(
    spark: SparkSession, data_dir: DataDir, *, topic: str = defaults.STATE_TOPIC
) -> DataFrame:
    """Decode the device state messages for one update or deployment into human-readable text."""
    return messages.decode_state_messages(
        read_table(spark, data_dir, "site_messages"), topic
    )


def _read_catalog(spark: SparkSession, data_dir: DataDir) -> Catalog:
    return Catalog(
        read_table(spark, data_dir, "update_revisions"),
        read_table(spark, data_dir, "revision_edges"),
    )


def _read_catalog_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read ``catalog_events`` from a previous cleanup, falling back to the events in the message feed."""
    if find_table(spark, data_dir, "catalog_events"):
        return read_table(spark, data_dir, "catalog_events")
    return update_catalog.catalog_events(read_table(spark, data_dir, "site_messages"))


def _resolve_target_updates(
    spark: SparkSession, catalog: Catalog, local_update_ids: Values | None
) -> DataFrame:
    if local_update_ids is None:
        return update_deletion.find_obsolete_updates(catalog.revisions)
    return values_table(spark, local_update_ids, "local_update_id", "BIGINT")
