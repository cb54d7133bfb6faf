import random
import re

import pytest

from fleetlens.operators import update_deletion
from fleetlens.operators.update_catalog import Catalog
from fleetlens.operators.update_deletion import (
    find_obsolete_updates,
    plan_deletion,
    purge_updates,
)
from fleetlens.plans.updates import jobs
from fleetlens.sources.scratch import store_and_tally
from tests import models
from tests.support import (
    get_physical_plan,
    read_published_table,
    rows,
    read_stored_rows,
    table,
)

EDGE_TYPES = {">": "bundle", "~": "prerequisite"}


def sketch(spark, edge_spec: str, obsolete=(50,), **flags) -> Catalog:
    """Build a catalog with one revision per update, where 'a>b' means a bundles b and 'a~b' means a requires b."""
    edges = [
        (int(src), int(dst), EDGE_TYPES[symbol])
        for src, symbol, dst in re.findall(r"(\d+)([>~])(\d+)", edge_spec)
    ]
    revision_ids = {
        *obsolete,
        *[endpoint for edge in edges for endpoint in edge[:2]],
    } - set(flags.get("missing", ()))
    revisions = [
        {
            "revision_id": revision_id,
            "local_update_id": revision_id,
            "update_id": str(revision_id),
            "is_obsolete": revision_id in obsolete,
            "explicitly_deployable": revision_id in flags.get("deployable", ()),
            "is_locally_published": revision_id in flags.get("local", ()),
            "update_type": (
                "Category" if revision_id in flags.get("categories", ()) else "Software"
            ),
        }
        for revision_id in revision_ids
    ]
    edge_rows = [
        dict(zip(("revision_id", "target_revision_id", "edge_type"), edge, strict=True))
        for edge in edges
    ]
    return Catalog(
        table(spark, "update_revisions", revisions),
        table(spark, "revision_edges", edge_rows),
    )


@pytest.mark.parametrize(
    ("edges", "flags", "expected"),
    [
        pytest.param("90~50", {}, {None: "BLOCKED"}, id="a referrer blocks"),
        pytest.param(
            "90~50",
            {"missing": [90]},
            {None: "BLOCKED"},
            id="even one that the catalog lacks",
        ),
        pytest.param(
            "50>40 40>30",
            {},
            {50: "DELETE", 40: "DELETE"},
            id="grandchildren are not listed",
        ),
        pytest.param(
            "50>40",
            {"deployable": [40]},
            {50: "DELETE"},
            id="deployable children are not listed",
        ),
        pytest.param(
            "50>40 90>40", {}, {50: "DELETE", 40: "KEPT"}, id="shared children are kept"
        ),
        pytest.param(
            "50>40 50>30 90>40 40~30",
            {},
            {50: "DELETE", 40: "KEPT", 30: "KEPT"},
            id="keeping spreads down",
        ),
        pytest.param(
            "50>40 50>30 90>30 30~40",
            {},
            {50: "DELETE", 40: "DELETE", 30: "KEPT"},
            id="but not up",
        ),
        pytest.param(
            "50~10 90~20 90~30",
            {"local": [50, 10, 20], "categories": [10, 20, 30]},
            {50: "DELETE", 20: "KEPT", 10: "DELETE"},
            id="local targets list all required local categories",
        ),
    ],
)
def test_deletion_plan_for_single_target(spark, edges, flags, expected):
    catalog = sketch(spark, edges, **flags)
    assert (
        dict(
            rows(
                plan_deletion(catalog, find_obsolete_updates(catalog.revisions)),
                "revision_id",
                "action",
            )
        )
        == expected
    )


def test_purge_merges_deletion_lists_retries_blocked_targets_and_skips_cycles(spark):
    catalog = sketch(
        spark, "50>40 51>40 50~52 52~53 60~61 61~60", obsolete=(50, 51, 52, 53, 60, 61)
    )
    result = purge_updates(catalog, find_obsolete_updates(catalog.revisions))
    assert dict(rows(result.deleted, "revision_id", "round_no")) == {
        40: 1,
        50: 1,
        51: 1,
        52: 2,
        53: 3,
    }
    assert rows(result.blocked) == [(60,), (61,)]


def random_catalog(seed: int) -> tuple[list[dict], list[dict]]:
    """Generate 30 disjoint revision graphs with null flags, cycles, duplicate edges and dangling references."""
    rng = random.Random(seed)
    revisions, edges = [], []
    for base_id in range(0, 3000, 100):
        revision_ids = rng.sample(range(base_id, base_id + 100), 12)
        for index, revision_id in enumerate(revision_ids[:-1]):
            revisions.append(
                {
                    "revision_id": revision_id,
                    "local_update_id": base_id
                    + (index if index < 2 else rng.randrange(1, 10)),
                    "update_id": str(revision_id),
                    "is_obsolete": index < 2
                    or rng.choice([True, None, False, False, False, False]),
                    "explicitly_deployable": rng.choice(
                        [True, None, False, False, False, False]
                    ),
                    "is_locally_published": rng.choice([True, None, False, False]),
                    "update_type": rng.choice(["Category", None, *["Software"] * 6]),
                }
            )
        edge_tuples = [
            (revision_ids[0], child_id, "bundle")
            for child_id in rng.sample(revision_ids[1:], 8)
        ]
        edge_tuples += [
            (*rng.choices(revision_ids[1:], k=2), rng.choice([*EDGE_TYPES.values()]))
            for _ in range(11)
        ]
        edges += [
            {"revision_id": src, "target_revision_id": dst, "edge_type": edge_type}
            for src, dst, edge_type in edge_tuples + edge_tuples[-2:]
        ]
    return revisions, edges


@pytest.mark.parametrize("seed", range(3))
def test_plan_and_purge_match_reference_model(spark, seed):
    revisions, edges = random_catalog(seed)
    catalog = Catalog(
        table(spark, "update_revisions", revisions),
        table(spark, "revision_edges", edges),
    )
    targets_df = find_obsolete_updates(catalog.revisions)
    plan = rows(plan_deletion(catalog, targets_df))
    deleted = rows(purge_updates(catalog, targets_df).deleted)
    assert len(plan) == len(set(plan)) and set(plan) == models.deletion_plan(
        revisions, edges
    )
    assert deleted == sorted(models.purge(revisions, edges))


@pytest.mark.parametrize("fleet", ["small_fleet", "damaged_fleet", "empty_fleet"])
def test_jobs_match_reference_model_on_full_fleet(spark, request, tmp_path, fleet):
    data_dir = request.getfixturevalue(fleet)
    revisions = read_stored_rows(data_dir, "update_revisions")
    edges = read_stored_rows(data_dir, "revision_edges")
    plan = rows(jobs.update_deletion_plan(spark, data_dir))
    assert len(plan) == len(set(plan)) and set(plan) == models.deletion_plan(
        revisions, edges
    )

    deleted = rows(jobs.obsolete_update_purge(spark, data_dir, str(tmp_path)))
    assert deleted == sorted(models.purge(revisions, edges))
    deleted_revision_ids = {revision_id for revision_id, _, _ in deleted}
    remaining_revisions = [
        row for row in revisions if row["revision_id"] not in deleted_revision_ids
    ]
    obsolete_update_ids = {
        row["local_update_id"] for row in revisions if row["is_obsolete"]
    }
    output_dir = tmp_path / "obsolete_update_purge"
    assert rows(
        read_published_table(spark, output_dir, "update_revisions"), "revision_id"
    ) == sorted((r["revision_id"],) for r in remaining_revisions)
    assert rows(read_published_table(spark, output_dir, "revision_edges")) == sorted(
        tuple(edge.values())
        for edge in edges
        if not deleted_revision_ids & {edge["revision_id"], edge["target_revision_id"]}
    )
    assert rows(read_published_table(spark, output_dir, "blocked_updates")) == sorted(
        (local_update_id,)
        for local_update_id in obsolete_update_ids
        & {row["local_update_id"] for row in remaining_revisions}
    )


def test_purge_iterations_read_only_pending_revisions(spark, monkeypatch):
    def store_and_tally_spy(state_df, **conditions):
        stored_df, counts = store_and_tally(state_df, **conditions)
        pending_counts.append(
            stored_df.filter("round_no IS NULL")
            .select("revision_id")
            .distinct()
            .count()
        )
        physical_plans.append(get_physical_plan(state_df))
        return stored_df, counts

    pending_counts, physical_plans = [], []
    monkeypatch.setattr(update_deletion, "store_and_tally", store_and_tally_spy)
    monkeypatch.setattr(update_deletion, "LINKS_PER_ROW", 1)
    blocking_edges = " ".join(
        f"999~{revision_id} 999>{revision_id + 200}" for revision_id in range(100, 200)
    )
    catalog = sketch(
        spark,
        f"1~2 2~3 1>7 1>8 1>9 3>9 {blocking_edges}",
        (1, 2, 3, *range(100, 200)),
        deployable=[999],
    )
    result = purge_updates(catalog, find_obsolete_updates(catalog.revisions))
    assert rows(result.deleted, "revision_id", "round_no") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (7, 1),
        (8, 1),
        (9, 3),
    ]
    assert pending_counts == [6, 3, 2, 0] and result.blocked.count() == 100
    assert not any(
        "LocalTableScan" in plan or "target_revision_id" in plan
        for plan in physical_plans
    )
