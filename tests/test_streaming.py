import random
from collections import defaultdict

import pytest
from fleetlens.sources.parameters import literal_table
from fleetlens.streaming.keyed_table import KeyedTable, _count_layers_to_merge
from fleetlens.streaming.seen_ids import SeenIds
from tests.support import at, rows, read_stored_rows


def make_micro_batches(data_dir: str, table_name: str) -> list[list[dict]]:
    """Split rows into three random micro-batches, replaying part of the first batch in the last.

    Rows from the same log file are never split across batches.
    """
    rng = random.Random(1)
    row_groups = defaultdict(list)
    for index, row in enumerate(read_stored_rows(data_dir, table_name)):
        row_groups[row.get("path", index)].append(row)
    shuffled = rng.sample(list(row_groups.values()), len(row_groups))
    batches = [shuffled[0::3], shuffled[1::3], shuffled[2::3] + shuffled[0::6]]
    return [[row for group in batch for row in group] for batch in batches]


def test_seen_ids_deduplicates_exactly_and_stores_one_row_per_range(spark, tmp_path):
    def register_new_ids(batch_id: int, ids_df) -> list[int]:
        with seen_ids.admitting(ids_df, batch_id) as unseen_df:
            return [record_id for (record_id,) in rows(unseen_df)]

    seen_ids = SeenIds(str(tmp_path), "id")
    edge_case_ids = [-(2**63), -65, -1, 2**63 - 1]
    edge_case_df = literal_table(
        spark, [(record_id,) for record_id in edge_case_ids * 2], "id BIGINT"
    )
    assert register_new_ids(
        0, spark.range(0, 200_000, 2).union(edge_case_df)
    ) == sorted([*edge_case_ids, *range(0, 200_000, 2)])
    assert register_new_ids(1, spark.range(0)) == []
    assert register_new_ids(2, spark.range(-2, 131).union(edge_case_df)) == [
        -2,
        *range(1, 131, 2),
    ]
    assert seen_ids.table.read(spark).count() == 4 + 3


def test_keyed_table_upserts_deletes_skips_replays_and_compacts(spark, tmp_path):
    def make_batch(*records):
        return literal_table(spark, records, "key INT, value INT, _deleted BOOLEAN")

    def open_table() -> KeyedTable:
        return KeyedTable(
            str(tmp_path),
            make_batch().drop("_deleted").schema,
            keys=["key"],
            compact_after=2,
        )

    assert rows(open_table().read(spark)) == []
    open_table().upsert(make_batch((1, 1, None), (2, 2, None)), 0)
    table = open_table()
    changes = [[(1, 3, None)], [], [(2, None, True), (3, 4, False)], [(4, 5, None)]]
    for batch_id, records in enumerate(changes, start=1):
        table.upsert(make_batch(*records), batch_id)
    table.upsert(make_batch((4, 99, None)), len(changes))

    assert rows(table.read(spark)) == [(1, 3), (3, 4), (4, 5)]
    assert rows(
        table.read(spark, narrow=lambda layer_df: layer_df.filter("key = 1"))
    ) == [(1, 3)]
    # Versions older than the first compaction are deleted, except the one written by another run.
    assert sorted(int(version_dir.name[1:]) for version_dir in tmp_path.iterdir()) == [
        1,
        4,
        5,
        6,
        7,
    ]
    assert rows(spark.read.parquet(table.compact(spark))) == rows(table.read(spark))


def test_full_compaction_is_deferred_until_changes_approach_base_table_size(
    spark, tmp_path
):
    def make_large_batch(seed: int):
        return spark.range(20_000).selectExpr(
            "id AS key", f"xxhash64(id, {seed}) AS value"
        )

    def make_batch(*records):
        return literal_table(
            spark, records, "key BIGINT, value BIGINT, _deleted BOOLEAN"
        )

    def open_table() -> KeyedTable:
        return KeyedTable(
            str(tmp_path), make_large_batch(0).schema, keys=["key"], compact_after=2
        )

    def list_snapshot_versions() -> list[str]:
        return sorted(path.parent.name for path in tmp_path.glob("*/table.parquet"))

    table = open_table()
    changes = [
        make_batch((0, None, True), (1, None, True)),
        make_batch((1, 10, None), (2, 20, None)),
        make_batch((2, 21, None)),
    ]
    for batch_id, batch_df in enumerate([make_large_batch(0), *changes]):
        table.upsert(batch_df, batch_id)
    reopened_table = open_table()
    reopened_table.upsert(make_batch((2, 99, None)), len(changes))
    assert list_snapshot_versions() == ["v00000001"]
    assert (
        rows(reopened_table.read(spark).filter("key < 3")) == [(1, 10), (2, 21)]
        and reopened_table.read(spark).count() == 19_999
    )

    reopened_table.upsert(make_large_batch(1).filter("key >= 3"), len(changes) + 1)
    assert len(list_snapshot_versions()) == 2
    assert set(rows(reopened_table.read(spark))) == {
        (1, 10),
        (2, 21),
        *rows(make_large_batch(1).filter("key >= 3")),
    }


def test_replayed_batch_is_skipped_after_repeated_compaction(spark, tmp_path):
    initial_df, replayed_df = (
        literal_table(spark, [(1, value)], "key INT, value INT") for value in (1, 2)
    )
    table = KeyedTable(str(tmp_path), initial_df.schema, keys=["key"])
    table.upsert(initial_df, 0)
    table.compact(spark)
    table.compact(spark)
    table.upsert(replayed_df, 0)
    assert rows(table.read(spark)) == [(1, 1)]


def test_write_amplification_is_bounded_for_long_running_streams():
    num_batches = 100_000
    layer_sizes = []
    rows_rewritten = 0
    for _ in range(num_batches):
        layer_sizes.insert(0, 1)
        if len(layer_sizes) > KeyedTable.compact_after:
            merge_count = _count_layers_to_merge(layer_sizes)
            layer_sizes[:merge_count] = [sum(layer_sizes[:merge_count])]
            rows_rewritten += layer_sizes[0]
    assert rows_rewritten < 15 * num_batches
