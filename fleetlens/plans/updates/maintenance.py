"""Update catalog cleanup steps, with their orchestration and logging."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import update_catalog, update_deletion
from fleetlens.operators.update_catalog import Catalog
from fleetlens.sources.scratch import staged
from fleetlens.sources.trace_files import RunLog
from fleetlens.sources.versions import publish_tables


class Tables(NamedTuple):
    """The tables a cleanup can modify. Deleting the edges of ``removed`` revisions is deferred until write time."""

    update_revisions: DataFrame
    revision_edges: DataFrame
    catalog_events: DataFrame
    removed: DataFrame | None = None

    def without(self, revisions_df: DataFrame) -> "Tables":
        """Return a copy with the given revisions removed."""
        ids_df = revisions_df.select("revision_id")
        removed_df = ids_df if self.removed is None else self.removed.union(ids_df)
        return self._replace(
            update_revisions=self.update_revisions.join(ids_df, "revision_id", "anti"),
            removed=removed_df,
        )

    def catalog(self) -> Catalog:
        """Return a catalog of the remaining revisions and edges."""
        unpruned = Catalog(self.update_revisions, self.revision_edges)
        edges_df = (
            unpruned.edges
            if self.removed is None
            else update_catalog.remove_revisions(unpruned, self.removed).edges
        )
        return Catalog(unpruned.revisions, edges_df)


Step = Callable[[Tables], Tables]


def select_steps(step_name: str | None, as_of: datetime, days: int) -> dict[str, Step]:
    """Return all steps in order, or only ``step_name``. Validates the arguments before any step runs."""
    update_catalog.validate_grace_days(days)
    steps = {
        "sync_history_purge": _purge_sync_history,
        "superseded_update_decline": partial(
            _decline_superseded, as_of=as_of, days=days
        ),
        "obsolete_update_purge": _purge_obsolete,
        "declined_update_purge": _purge_declined,
    }
    if step_name is not None and step_name not in steps:
        raise ValueError(f"unknown step {step_name!r}; choose from {', '.join(steps)}")
    return steps if step_name is None else {step_name: steps[step_name]}


def run(
    tables: Tables, steps: dict[str, Step], output_path: str, log: RunLog
) -> DataFrame:
    """Apply the steps in sequence, publish the result and return the counts before and after.

    Steps materialize only their small intermediate results; the large tables are written once, at the end.
    """
    spark = tables.update_revisions.sparkSession
    before_counts_df = _count(tables, "before", log)
    for name, step in steps.items():
        with log.step(name):
            tables = step(tables)
    with log.step("publish"):
        output_tables = dict(
            zip(
                Tables._fields, [*tables.catalog(), tables.catalog_events], strict=False
            )
        )
        tables = Tables(**publish_tables(spark, output_path, **output_tables))
    return before_counts_df.unionByName(_count(tables, "after", log))


def _count(tables: Tables, stage: str, log: RunLog) -> DataFrame:
    event_count = tables.catalog_events.agg(F.count("*")).scalar()
    counts_df = staged(
        update_catalog.count_updates(tables.update_revisions).withColumn(
            "catalog_events", event_count
        )
    )
    summary = ", ".join(
        f"{name}={count}" for name, count in counts_df.first().asDict().items()
    )
    log.write("counts", f"Counts {stage}: {summary}")
    return counts_df.select(F.lit(stage).alias("stage"), "*")


def _purge_sync_history(tables: Tables) -> Tables:
    return tables._replace(
        catalog_events=staged(update_catalog.purge_sync_history(tables.catalog_events))
    )


def _decline_superseded(tables: Tables, as_of: datetime, days: int) -> Tables:
    revisions_df = tables.update_revisions
    candidates_df = staged(
        update_catalog.find_superseded_candidates(revisions_df, as_of, days).select(
            "local_update_id"
        )
    )
    return tables._replace(
        update_revisions=update_catalog.decline_revisions(
            revisions_df, candidates_df, "local_update_id"
        )
    )


def _purge_obsolete(tables: Tables) -> Tables:
    targets_df = update_deletion.find_obsolete_updates(tables.update_revisions)
    return tables.without(
        update_deletion.purge_updates(tables.catalog(), targets_df).deleted
    )


def _purge_declined(tables: Tables) -> Tables:
    return tables.without(
        staged(
            update_catalog.get_declined_revisions(tables.update_revisions).select(
                "revision_id"
            )
        )
    )
