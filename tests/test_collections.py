import csv
import io
import random
from datetime import date

import pytest

from fleetlens.operators.device_collections import (
    EXCLUDE,
    INCLUDE,
    LIMIT,
    get_collection_catalog,
    compute_dependency_closure,
)
from fleetlens.operators.membership import ROOT_COLLECTION, compute_effective_members
from fleetlens.plans.device_collections import jobs
from tests import models
from tests.support import (
    at,
    read_files_text,
    read_published_table,
    rows,
    read_stored_rows,
    table,
    write_fleet,
)


def make_collection(
    collection_id: str, *dependencies: tuple[int | None, str], rules=None, **overrides
) -> dict:
    return {
        "collection_id": collection_id,
        "name": f"{collection_id} devices",
        "direct_rules": rules,
        "dependencies": [
            {"relationship_type": rel_type, "source_id": source_id}
            for rel_type, source_id in dependencies
        ],
        **overrides,
    }


def expected_membership(collections, devices):
    members = models.collection_members(collections, devices, ROOT_COLLECTION)
    member_rows = sorted(
        (collection_id, machine_id)
        for collection_id, machine_ids in members.items()
        for machine_id in machine_ids or ()
    )
    return member_rows, sorted(
        (collection_id,)
        for collection_id, machine_ids in members.items()
        if machine_ids is None
    )


def test_membership_applies_direct_include_limit_and_exclude_rules(spark):
    devices = [
        {"machine_id": n, "name": name}
        for n, name in enumerate(["a", "A ", "b", "c", None, ""], start=1)
    ]
    collections = [
        make_collection(
            ROOT_COLLECTION, (EXCLUDE, "ab"), (INCLUDE, "loop"), rules=["a"]
        ),
        make_collection(
            "ab",
            (LIMIT, ROOT_COLLECTION),
            (LIMIT, "unknown"),
            (4, "loop"),
            rules=[" a", "B", "b", "", None],
        ),
        make_collection("not ab", (INCLUDE, ROOT_COLLECTION), (EXCLUDE, "ab")),
        make_collection("b", (LIMIT, "ab"), rules=["b", "c", "vanished"]),
        make_collection("nobody", (INCLUDE, "ab"), (EXCLUDE, ROOT_COLLECTION)),
        make_collection("loop", (INCLUDE, "loop"), rules=["a"]),
        make_collection("after loop", (EXCLUDE, "loop"), rules=["a"]),
    ]
    membership = compute_effective_members(
        table(spark, "device_collections", collections),
        table(spark, "devices", devices),
    )
    expected = {
        ROOT_COLLECTION: [1, 2, 3, 4, 5, 6],
        "ab": [1, 2, 3],
        "b": [3],
        "not ab": [4, 5, 6],
    }
    assert rows(membership.members) == [
        (collection_id, machine_id)
        for collection_id, machine_ids in expected.items()
        for machine_id in machine_ids
    ]
    assert rows(membership.unresolved) == [("after loop",), ("loop",)]


@pytest.mark.parametrize("seed", range(3))
def test_membership_matches_reference_on_random_collections(spark, seed):
    rng = random.Random(seed)
    devices = [
        {"machine_id": n, "name": rng.choice([*"abcdefgh", None])} for n in range(12)
    ]
    collection_ids = [ROOT_COLLECTION, *[f"c{n}" for n in range(60)]]
    collections = [make_collection(ROOT_COLLECTION)] if seed else []
    for index, collection_id in enumerate(collection_ids[1:], start=1):
        candidate_ids = (
            collection_ids if rng.random() < 0.08 else collection_ids[:index]
        )
        rel_types = rng.choices(
            [INCLUDE, INCLUDE, INCLUDE, LIMIT, EXCLUDE, None], k=rng.randrange(4)
        )
        rules = rng.choices("abcdefghZ", k=rng.randrange(7))
        collections.append(
            make_collection(
                collection_id,
                *[(rel_type, rng.choice(candidate_ids)) for rel_type in rel_types],
                rules=rules,
            )
        )
    membership = compute_effective_members(
        table(spark, "device_collections", collections),
        table(spark, "devices", devices),
    )
    assert (
        rows(membership.members),
        rows(membership.unresolved),
    ) == expected_membership(collections, devices)


@pytest.mark.parametrize("fleet", ["small_fleet", "damaged_fleet", "empty_fleet"])
def test_membership_job_matches_reference_on_fleet_datasets(
    spark, request, tmp_path, fleet
):
    data_dir = request.getfixturevalue(fleet)
    members_df = jobs.collection_effective_members(spark, data_dir, str(tmp_path))
    unresolved_df = read_published_table(
        spark, tmp_path / "collection_membership", "unresolved"
    )
    expected = expected_membership(
        read_stored_rows(data_dir, "device_collections"),
        read_stored_rows(data_dir, "devices"),
    )
    assert (rows(members_df), rows(unresolved_df)) == expected


def test_closure_includes_self_pairs_only_for_cycles(spark):
    collections = [
        make_collection(
            "a", (LIMIT, "b"), (INCLUDE, "b"), (9, "c"), (LIMIT, "unknown")
        ),
        make_collection("b", (EXCLUDE, "c")),
        make_collection("c", (INCLUDE, "b")),
    ]
    assert rows(
        compute_dependency_closure(table(spark, "device_collections", collections))
    ) == [
        ("a", "b", 1),
        ("a", "c", 2),
        ("b", "b", 2),
        ("b", "c", 1),
        ("c", "b", 1),
        ("c", "c", 2),
    ]


def test_dependency_report_labels_relationships_for_selected_collections(
    spark, tmp_path
):
    collections = [
        make_collection("a", (LIMIT, "b"), (LIMIT, "b"), (7, "b"), (EXCLUDE, "x")),
        make_collection("b", (INCLUDE, "a")),
    ]
    data_dir = write_fleet(tmp_path, device_collections=collections)
    report_df = jobs.collection_dependencies(spark, data_dir, collection_ids=["a"])
    assert rows(report_df, "collection_id", "relationship") == [
        ("a", None),
        ("a", "Limited To b devices (b)"),
    ]


def test_catalog_filters_by_site_prefix_and_name(spark):
    collections_df = table(
        spark,
        "device_collections",
        [make_collection("FLT1"), make_collection("flt2"), make_collection("XFLT")],
    )
    assert rows(
        get_collection_catalog(collections_df, id_prefix="Flt"), "collection_id"
    ) == [("FLT1",), ("flt2",)]
    assert rows(
        get_collection_catalog(collections_df, names=["xflt DEVICES "]), "collection_id"
    ) == [("XFLT",)]


def test_export_is_dated_sorted_and_overwritten_on_rerun(spark, tmp_path):
    changed_at = at("2025-02-03 04:05:06.789012")
    initial_collections = [
        make_collection("FLT1", name="b", last_change=changed_at),
        make_collection("FLT2", name="a", comment=""),
    ]
    data_dir = write_fleet(tmp_path / "in", device_collections=initial_collections)
    output_dir = tmp_path / "out"
    jobs.collection_catalog_export(
        spark, data_dir, str(output_dir), run_date=date(2025, 12, 3)
    )
    write_fleet(
        tmp_path / "in",
        device_collections=[make_collection("FLT3", name="c"), make_collection("ABC1")],
    )
    report_df = jobs.collection_catalog_export(
        spark, data_dir, str(output_dir), run_date=date(2025, 12, 3)
    )

    assert rows(report_df, "name", "last_change", "comment") == [
        ("a", None, None),
        ("b", changed_at, None),
        ("c", None, None),
    ]
    assert (
        spark.read.csv(str(output_dir / "Collections_12-3-2025"), header=True).count()
        == 3
    )
    csv_text = read_files_text(output_dir / "Collections_12-3-2025")
    assert [row["name"] for row in csv.DictReader(io.StringIO(csv_text))] == [
        "a",
        "b",
        "c",
    ]
