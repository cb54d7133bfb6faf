"""Naive pure-Python reference implementations of the graph jobs and log parsers, operating on lists of rows."""

import re
from collections import defaultdict
from datetime import datetime
from functools import cache


def prune_referenced_revisions(candidates: set[int], edges: set[tuple]) -> set[int]:
    """Drop candidates referenced from outside the remaining set, in a single pass in descending ID order."""
    referrers = defaultdict(set)
    for referrer, revision, _ in edges:
        if revision in candidates:
            referrers[revision].add(referrer)
    remaining = set(candidates)
    for revision in sorted(candidates, reverse=True):
        if referrers[revision] - remaining:
            remaining.remove(revision)
    return remaining


def deletion_list(
    update_id: int, revisions: dict[int, dict], edges: set[tuple]
) -> set[int] | None:
    """Return the candidate revisions to delete for an update, or None if its deletion is blocked."""
    update_revisions = {
        revision_id
        for revision_id, row in revisions.items()
        if row["local_update_id"] == update_id
    }
    if any(revision in update_revisions for _, revision, _ in edges):
        return None
    is_local = any(
        revisions[revision_id].get("is_locally_published")
        for revision_id in update_revisions
    )
    candidates = set(update_revisions)
    for referrer, revision, edge_type in edges:
        row = revisions.get(revision, {})
        if (
            edge_type == "bundle"
            and referrer in update_revisions
            and row.get("explicitly_deployable") is False
        ):
            candidates.add(revision)
        if (
            edge_type == "prerequisite"
            and is_local
            and row.get("is_locally_published")
            and row["update_type"] == "Category"
        ):
            candidates.add(revision)
    return candidates


def deletion_plan(revision_rows: list[dict], edge_rows: list[dict]) -> set[tuple]:
    """Return (update, revision, action) rows, evaluating each obsolete update independently."""
    revisions, edges = _build_catalog(revision_rows, edge_rows)
    plan = set()
    for update_id in _obsolete_update_ids(revision_rows):
        candidates = deletion_list(update_id, revisions, edges)
        if candidates is None:
            plan.add((update_id, None, "BLOCKED"))
        else:
            to_delete = prune_referenced_revisions(candidates, edges)
            plan |= {
                (update_id, revision, "DELETE" if revision in to_delete else "KEPT")
                for revision in candidates
            }
    return plan


def purge(revision_rows: list[dict], edge_rows: list[dict]) -> set[tuple]:
    """Return the (revision, update, pass) rows deleted by purging all obsolete updates."""
    revisions, edges = _build_catalog(revision_rows, edge_rows)
    purged_rows, pass_no = set(), 1
    while True:
        candidate_sets = [
            deletion_list(update_id, revisions, edges) or set()
            for update_id in _obsolete_update_ids(revision_rows)
        ]
        to_delete = prune_referenced_revisions(set().union(*candidate_sets), edges)
        if not to_delete:
            return purged_rows
        purged_rows |= {
            (revision, revisions.pop(revision)["local_update_id"], pass_no)
            for revision in to_delete
        }
        edges = {edge for edge in edges if not to_delete.intersection(edge[:2])}
        pass_no += 1


def collection_members(
    collections: list[dict], devices: list[dict], root_id: str
) -> dict[str, frozenset | None]:
    """Map each collection to its machine IDs, or to None if it is part of a cycle or depends on one."""
    collections_by_id = {row["collection_id"]: row for row in collections}
    machine_ids_by_name = defaultdict(set)
    for device in devices:
        machine_ids_by_name[_normalize_name(device.get("name"))].add(
            device["machine_id"]
        )

    def get_source_ids(collection_id: str, *relationship_types: int) -> list[str]:
        dependencies = (
            []
            if collection_id == root_id
            else collections_by_id[collection_id].get("dependencies") or []
        )
        return [
            d["source_id"]
            for d in dependencies
            if d
            and d["relationship_type"] in relationship_types
            and d["source_id"] in collections_by_id
        ]

    resolved = set()
    while ready := {
        c
        for c in collections_by_id.keys() - resolved
        if resolved.issuperset(get_source_ids(c, 1, 2, 3))
    }:
        resolved |= ready

    @cache
    def resolve_members(collection_id: str) -> frozenset:
        if collection_id == root_id:
            return frozenset(device["machine_id"] for device in devices)
        names = {
            _normalize_name(rule)
            for rule in collections_by_id[collection_id].get("direct_rules") or []
        } - {""}
        included = frozenset().union(
            *[machine_ids_by_name[name] for name in names],
            *map(resolve_members, get_source_ids(collection_id, 2)),
        )
        limited = included.intersection(
            *map(resolve_members, get_source_ids(collection_id, 1))
        )
        return limited.difference(
            *map(resolve_members, get_source_ids(collection_id, 3))
        )

    return {
        collection_id: (
            resolve_members(collection_id) if collection_id in resolved else None
        )
        for collection_id in collections_by_id
    }


def shortest_distances(edges: set[tuple], start) -> dict:
    """Return the minimum hop count (at least one) from ``start`` to each reachable node."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target
            for source, target in edges
            if source in frontier and target not in distances
        }
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def classify_web_lines(lines: list[str]) -> list[bool]:
    """Return whether each data line of a web log is a valid request."""
    valid_flags, field_names = [], []
    for line in filter(None, lines):
        if line.startswith("#Fields: "):
            field_names = line.split(" ")[1:]
        elif not line.startswith("#"):
            values = line.split(" ")
            fields = (
                dict(zip(reversed(field_names), reversed(values), strict=True))
                if len(values) == len(field_names)
                else {}
            )
            valid_flags.append(
                _is_valid_timestamp(f"{fields.get('date')} {fields.get('time')}")
            )
    return valid_flags


def trace_messages(lines: list[str]) -> list[str | None]:
    """Return the message of each trace log record, with None for invalid records."""
    tag_pattern = r'<time="(.{8})\.\d{3}[+-]?\d{1,4}" date="(.{5})-(.{4})"'
    tag_pattern += (
        "".join(
            f' {name}="[^"]*"'
            for name in ("component", "context", "type", "thread", "file")
        )
        + ">"
    )
    messages = []
    for record in "\n".join(["", *lines]).split("\n<![LOG[")[1:]:
        message, _, metadata = record.partition("]LOG]!>")
        match = re.match(tag_pattern, metadata)
        messages.append(
            message
            if match and _is_valid_timestamp(match.expand(r"\3-\2 \1"))
            else None
        )
    return messages


def _is_valid_timestamp(text: str) -> bool:
    try:
        return str(datetime.fromisoformat(text)) == text and len(text) == 19
    except ValueError:
        return False


def _build_catalog(
    revision_rows: list[dict], edge_rows: list[dict]
) -> tuple[dict[int, dict], set[tuple]]:
    edges = {
        (row["revision_id"], row["target_revision_id"], row["edge_type"])
        for row in edge_rows
    }
    return {
        row["revision_id"]: {"update_type": None, **row} for row in revision_rows
    }, edges


def _obsolete_update_ids(revision_rows: list[dict]) -> set[int]:
    return {row["local_update_id"] for row in revision_rows if row.get("is_obsolete")}


def _normalize_name(name: str | None) -> str:
    return (name or "").strip(" ").lower()
