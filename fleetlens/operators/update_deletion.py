"""Delete updates from the catalog without breaking the remaining updates.

An edge makes its ``revision_id`` a *referrer* of its ``target_revision_id``. An update is blocked while
any of its revisions has a referrer. The deletion *candidates* of an unblocked update are its revisions,
its bundled children that cannot be deployed on their own and, if it is locally published, the locally
published categories that are a prerequisite of any revision.

The update server iterates over the candidates once, in descending revision id order, and keeps each revision
that has a referrer outside the candidate set at that point. Equivalently, a revision is kept if it has a
referrer that was never a candidate, or a kept referrer with a higher id. This can be computed as graph
reachability, with no sequential scan.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import is_true
from fleetlens.operators.graphs import reachable
from fleetlens.operators.joins import salted_join, spread_join
from fleetlens.operators.update_catalog import Catalog
from fleetlens.sources.scratch import staged, store_and_count, store_and_tally

# Every local target is paired with every shared category; salting spreads that cross join across tasks.
NUM_CATEGORY_SALTS = 256
LINKS_PER_ROW = 8192


class PurgeResult(NamedTuple):
    """The deleted revisions with the pass that deleted each, and the ids of the updates that remain blocked."""

    deleted: DataFrame
    blocked: DataFrame


def find_obsolete_updates(revisions: DataFrame) -> DataFrame:
    """Return the ``local_update_id`` of each update that the server has marked obsolete."""
    return revisions.filter("is_obsolete").select("local_update_id").distinct()


def plan_deletion(catalog: Catalog, targets: DataFrame) -> DataFrame:
    """Plan the deletion of each target ``local_update_id`` in isolation. Stages intermediate results.

    A blocked target has one row with the action 'BLOCKED'. Other targets have one row per candidate revision,
    with the action 'DELETE' or 'KEPT'. Every shared category is a candidate of every local target, but a
    category with no links to the other candidates is always kept. Those rows skip the traversal and are
    appended last.
    """
    links = staged(_edges_to_links(catalog.edges).drop("edge_type").distinct())
    referrer_counts = links.groupBy("revision_id").agg(F.count("*").alias("referrers"))
    target_revisions = spread_join(
        catalog.revisions, targets, "local_update_id", "semi"
    )
    target_status = staged(
        target_revisions.join(referrer_counts, "revision_id", "left")
        .groupBy(F.col("local_update_id").alias("target_id"))
        .agg(
            (F.count("referrers") > 0).alias("is_blocked"),
            F.bool_or("is_locally_published").alias("is_local"),
        )
    )
    unblocked = target_status.filter(~F.col("is_blocked"))
    categories = staged(_find_shared_categories(catalog))
    candidates = staged(_get_entries_to_traverse(catalog, links, unblocked, categories))
    internal_links = staged(_find_links_within_targets(links, candidates))

    # Compare counts to detect referrers outside the candidate set. This avoids joining each set to all
    # the referrers of a category that most of the catalog requires.
    internal_counts = internal_links.groupBy("target_id", "revision_id").agg(
        F.count("*").alias("listed_referrers")
    )
    externally_referenced = (
        spread_join(candidates, referrer_counts, "revision_id")
        .join(internal_counts, ["target_id", "revision_id"], "left")
        .filter(~F.col("referrers").eqNullSafe(F.col("listed_referrers")))
    )

    def make_node(revision_column: str) -> Column:
        return F.struct("target_id", F.col(revision_column).alias("revision_id"))

    descending_links = internal_links.filter(F.col("referrer") > F.col("revision_id"))
    retained = reachable(
        externally_referenced.select(make_node("revision_id").alias("node")),
        descending_links.select(
            make_node("referrer").alias("source"),
            make_node("revision_id").alias("target"),
        ),
    ).select("node.*", F.lit("KEPT").alias("action"))
    blocked = target_status.filter("is_blocked").select(
        "target_id", F.lit("BLOCKED").alias("action")
    )
    plan = candidates.join(retained, ["target_id", "revision_id"], "left").fillna(
        {"action": "DELETE"}
    )
    isolated = _pair_targets_with_categories(unblocked, categories).join(
        candidates, ["target_id", "revision_id"], "anti"
    )
    plan = plan.unionByName(isolated.withColumn("action", F.lit("KEPT")))
    return plan.unionByName(blocked, allowMissingColumns=True)


def purge_updates(catalog: Catalog, targets: DataFrame) -> PurgeResult:
    """Delete all target ``local_update_id``s that can be deleted. Stages intermediate results.

    Each pass, numbered in ``round_no``, combines the candidates of all unblocked targets, so a child shared
    only among them is also deleted. This can unblock more targets for the next pass. Targets in a cycle
    remain blocked.

    The catalog is read once to compute the candidates' reference counts. Each pass processes only the pending
    candidates and decrements their counts for the links of the revisions it deletes.
    """
    targets = targets.select("local_update_id").distinct()
    states = []
    pending = _get_candidates_with_ref_counts(catalog, targets)
    is_unblocked = _is_unblocked()
    while True:
        state, counts = store_and_tally(
            pending, free=is_unblocked, local=is_unblocked & F.col("is_local")
        )
        states.append(state)
        if not counts["free"]:
            break
        pending = state.filter("round_no IS NULL")
        pending = _apply_deletion_pass(
            pending,
            _filter_deletable(_get_unblocked_candidates(pending, counts["local"] > 0)),
            len(states),
        )
    deleted_rows = reduce(DataFrame.unionByName, states).filter(
        "round_no IS NOT NULL AND part = 0"
    )
    deleted = staged(deleted_rows.select("revision_id", "local_update_id", "round_no"))
    remaining = spread_join(catalog.revisions, targets, "local_update_id", "semi").join(
        deleted, "revision_id", "anti"
    )
    return PurgeResult(deleted, remaining.select("local_update_id").distinct())


def _edges_to_links(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "revision_id AS referrer", "target_revision_id AS revision_id", "edge_type"
    )


def _is_dependent_child() -> Column:
    return ~F.col("explicitly_deployable")


def _is_local_category() -> Column:
    return F.col("is_locally_published") & (F.col("update_type") == "Category")


def _find_shared_categories(catalog: Catalog) -> DataFrame:
    """Return the locally published categories that are a prerequisite of any revision."""
    required = (
        _edges_to_links(catalog.edges)
        .filter(F.col("edge_type") == "prerequisite")
        .select("revision_id")
        .distinct()
    )
    return (
        catalog.revisions.filter(_is_local_category())
        .select("revision_id")
        .join(required, "revision_id", "semi")
    )


def _pair_targets_with_categories(
    unblocked: DataFrame, categories: DataFrame
) -> DataFrame:
    """Cross join the locally published targets with the categories."""
    local_targets = unblocked.filter("is_local").select("target_id")
    return salted_join(
        local_targets, categories, [], spread_by="target_id", salts=NUM_CATEGORY_SALTS
    )


def _get_entries_to_traverse(
    catalog: Catalog, links: DataFrame, unblocked: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the distinct ``(target_id, revision_id)`` pairs whose outcome depends on the target's other candidates.

    These are the targets' revisions and children, the categories they reference, and the few
    categories that have outgoing links or are referenced by another category.
    """
    revisions = catalog.revisions
    target_revisions = revisions.selectExpr(
        "local_update_id AS target_id", "revision_id"
    ).join(unblocked, "target_id")
    children = (
        _edges_to_links(catalog.edges)
        .filter(F.col("edge_type") == "bundle")
        .join(target_revisions.withColumnRenamed("revision_id", "referrer"), "referrer")
        .join(revisions.filter(_is_dependent_child()), "revision_id", "semi")
    )
    targets_and_children = staged(
        target_revisions.unionByName(children.select(*target_revisions.columns))
    )
    referenced_categories = links.join(categories, "revision_id", "semi").join(
        targets_and_children.filter("is_local").withColumnRenamed(
            "revision_id", "referrer"
        ),
        "referrer",
    )
    linked_categories = (
        links.join(categories.toDF("referrer"), "referrer", "semi")
        .select(F.explode(F.array("referrer", "revision_id")).alias("revision_id"))
        .join(categories, "revision_id", "semi")
        .distinct()
    )
    parts = (
        targets_and_children,
        referenced_categories,
        _pair_targets_with_categories(unblocked, linked_categories),
    )
    return reduce(
        DataFrame.unionByName,
        [part.select("target_id", "revision_id") for part in parts],
    ).distinct()


def _find_links_within_targets(links: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each ``(target_id, referrer, revision_id)`` where both endpoints are candidates of that target.

    Each link is joined on its less frequent endpoint first, so the links of a revision that appears in
    very many candidate sets are not replicated once per set.
    """
    counts = candidates.groupBy("revision_id").agg(F.count("*").alias("lists"))
    referrer_is_rarer = F.col("referrer_lists") <= F.col("lists")
    return (
        spread_join(
            spread_join(links, counts.toDF("referrer", "referrer_lists"), "referrer"),
            counts,
            "revision_id",
        )
        .withColumn(
            "rare_end",
            F.when(referrer_is_rarer, F.col("referrer")).otherwise(
                F.col("revision_id")
            ),
        )
        .withColumn(
            "common_end",
            F.when(referrer_is_rarer, F.col("revision_id")).otherwise(
                F.col("referrer")
            ),
        )
        .join(candidates.withColumnRenamed("revision_id", "rare_end"), "rare_end")
        .join(
            candidates.withColumnRenamed("revision_id", "common_end"),
            ["target_id", "common_end"],
            "semi",
        )
        .select("target_id", "referrer", "revision_id")
    )


def _get_candidates_with_ref_counts(catalog: Catalog, targets: DataFrame) -> DataFrame:
    """Return all potential purge candidates with their reference counts.

    ``referrers`` counts all incoming links and ``requirers`` only the prerequisite links. A target's revisions
    also have ``blockers``, the total reference count across that target. ``refers_to`` holds a revision's
    outgoing links to candidates; large arrays are split across rows numbered by ``part``. A target with a
    non-candidate referrer is permanently blocked and is excluded up front.
    """
    nodes = staged(
        spread_join(
            catalog.revisions,
            targets.withColumn("is_target", F.lit(True)),
            "local_update_id",
            "left",
        )
        .select(
            "revision_id",
            "local_update_id",
            is_true("is_target").alias("is_target"),
            F.col("is_locally_published").alias("is_local"),
            _is_dependent_child().alias("is_child"),
            _is_local_category().alias("is_category"),
        )
        .filter("is_target OR is_child OR is_category")
    )
    incoming = (
        _edges_to_links(catalog.edges)
        .distinct()
        .join(nodes.select("revision_id", "local_update_id"), "revision_id")
    )
    referrers = nodes.selectExpr("revision_id AS referrer", "is_target AS by_target")
    links = staged(incoming.join(referrers, "referrer", "left"))
    ref_counts = links.groupBy("revision_id").agg(
        F.expr("count(*) AS referrers"),
        F.expr("count_if(edge_type = 'prerequisite') AS requirers"),
        F.expr("bool_or(by_target AND edge_type = 'bundle') AS is_bundled"),
    )
    blocker_counts = links.groupBy("local_update_id").agg(
        F.expr("count(*) AS blockers"), F.expr("bool_or(by_target IS NULL) AS is_stuck")
    )
    return (
        spread_join(
            nodes.join(ref_counts, "revision_id", "left"),
            blocker_counts,
            "local_update_id",
            "left",
        )
        .join(
            _chunk_outgoing_links(links.filter("by_target IS NOT NULL")),
            "revision_id",
            "left",
        )
        .selectExpr(
            *("revision_id", "local_update_id", "is_local", "is_category", "refers_to"),
            *(
                f"zeroifnull({name}) AS {name}"
                for name in ("referrers", "requirers", "part")
            ),
            "is_child AND is_bundled AS is_child",
            "CASE WHEN is_target AND is_stuck IS NOT TRUE THEN zeroifnull(blockers) END AS blockers",
            "int(NULL) AS round_no",
        )
        .filter("blockers IS NOT NULL OR is_child OR is_category")
    )


def _chunk_outgoing_links(links: DataFrame) -> DataFrame:
    """Split each referrer's links into chunks by hash. The link to the lowest revision id is always in ``part`` 0."""
    num_chunks = F.ceil(F.count("*") / LINKS_PER_ROW).alias("parts")
    referrer_stats = links.groupBy("referrer").agg(
        num_chunks, F.min("revision_id").alias("least")
    )
    chunk_id = F.pmod(
        F.hash("revision_id").cast("long") - F.hash("least"), "parts"
    ).alias("part")
    outgoing_links = F.collect_list(F.struct("revision_id", "edge_type"))
    grouped = spread_join(links, referrer_stats, "referrer").groupBy(
        "referrer", chunk_id
    )
    return grouped.agg(outgoing_links).toDF("revision_id", "part", "refers_to")


def _is_unblocked() -> Column:
    """Check whether a revision is pending and belongs to a target with no remaining referrers."""
    return F.expr("blockers = 0 AND round_no IS NULL")


def _get_unblocked_candidates(pending: DataFrame, has_local_target: bool) -> DataFrame:
    """Return the candidates of all unblocked targets. ``is_held`` flags those with a referrer outside that set."""
    bundled = (
        pending.filter(_is_unblocked())
        .select(F.inline("refers_to"))
        .filter("edge_type = 'bundle'")
    )
    is_shared_category = F.expr("is_category AND requirers > 0") & F.lit(
        has_local_target
    )
    is_candidate = (
        _is_unblocked()
        | F.expr("is_child AND edge_type IS NOT NULL")
        | is_shared_category
    )
    candidates = pending.join(bundled.distinct(), "revision_id", "left").filter(
        is_candidate
    )
    internal_counts = (
        candidates.select(F.inline("refers_to")).groupBy("revision_id").count()
    )
    is_held_expr = "referrers > zeroifnull(count) AS is_held"
    return candidates.join(internal_counts, "revision_id", "left").selectExpr(
        "revision_id", "refers_to", is_held_expr
    )


def _filter_deletable(candidates: DataFrame) -> DataFrame:
    """Drop the candidates flagged ``is_held`` and those reachable from them along strictly decreasing ids.

    Retention rarely propagates beyond one hop, so the full graph traversal runs only when it could.
    """
    propagates = F.col("is_held") & F.exists(
        "refers_to", lambda link: link["revision_id"] < F.col("revision_id")
    )

    def get_descending_links(df: DataFrame) -> DataFrame:
        links = df.selectExpr(
            "revision_id AS source", "explode(refers_to.revision_id) AS target"
        )
        return links.filter("source > target")

    candidates, num_propagating = store_and_count(staged, candidates, propagates)
    if num_propagating:
        first_hop = (
            get_descending_links(candidates.filter("is_held"))
            .selectExpr("target AS revision_id", "true AS is_held")
            .distinct()
        )
        remaining = (
            candidates.filter("NOT is_held")
            .drop("is_held")
            .join(first_hop, "revision_id", "left")
        )
        candidates, num_propagating = store_and_count(
            staged, remaining.fillna({"is_held": False}), propagates
        )
    if not num_propagating:
        return candidates.filter("NOT is_held")
    retained = reachable(
        candidates.filter("is_held").selectExpr("revision_id AS node"),
        get_descending_links(candidates),
    )
    return candidates.join(retained.toDF("revision_id"), "revision_id", "anti")


def _apply_deletion_pass(
    pending: DataFrame, deleted: DataFrame, pass_no: int
) -> DataFrame:
    """Set ``round_no`` on the deleted revisions and decrement the counts for links from and to them."""
    decrements = F.expr(
        "struct(count(edge_type) AS referrers, count_if(edge_type = 'prerequisite') AS requirers,"
        " bool_or(edge_type IS NULL) AS itself) AS lost"
    )
    changes = deleted.select(F.inline("refers_to")).unionByName(
        deleted.select("revision_id"), allowMissingColumns=True
    )
    joined = pending.join(
        changes.groupBy("revision_id").agg(decrements), "revision_id", "left"
    )
    removed_refs = F.expr(
        "sum(if(part > 0, 0, if(lost.itself, referrers, lost.referrers))) AS freed"
    )
    updated_counts = {
        name: F.col(name) - F.zeroifnull(f"lost.{name}")
        for name in ("referrers", "requirers")
    }
    updated_counts["blockers"] = F.col("blockers") - F.zeroifnull("freed")
    return (
        spread_join(
            joined,
            joined.groupBy("local_update_id").agg(removed_refs).dropna(),
            "local_update_id",
            "left",
        )
        .withColumns(
            updated_counts | {"round_no": F.when(F.col("lost.itself"), pass_no)}
        )
        .drop("lost", "freed")
    )
