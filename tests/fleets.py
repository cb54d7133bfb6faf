"""Empty and corrupted variants of a fleet's tables. The corruption is synthetic and leaves only the keys intact."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, whether duplicate rows are allowed).
TABLE_CONSTRAINTS = {
    "devices": (["machine_id"], False),
    "hardware_inventory": (["machine_id", "kind", "instance_key"], False),
    "device_snapshots": (
        ["snapshot_id", "machine_id", "machine_name", "collected_at"],
        True,
    ),
    "device_collections": (["collection_id", "name"], False),
    "deployment_results": (
        ["machine_id", "assignment_id", "ci_id", "received_at"],
        True,
    ),
    "import_rows": (["row_no"], False),
    "update_revisions": (["revision_id", "local_update_id", "update_id"], False),
    "revision_edges": (["revision_id", "target_revision_id", "edge_type"], True),
    "site_messages": (["record_id", "kind", "received_at"], True),
    "server_polls": (["poll_id", "server_id", "polled_at", "received_at"], True),
    "site_servers": (["server_id", "server_name"], False),
    "log_lines": (["path", "line_no", "host", "log_type", "shipped_at", "line"], True),
    "registry_exports": (["export_id", "snapshot_id", "file_name"], True),
}
FILES_PER_TABLE = 3


def empty(source: str, target: Path) -> str:
    """Write empty tables with the source schemas to ``target`` and return its path."""
    for table in TABLE_CONSTRAINTS:
        pq.write_table(
            pq.read_table(f"{source}/{table}.parquet").slice(0, 0),
            target / f"{table}.parquet",
        )
    return str(target)


def write_corrupted_fleet(source: str, target: Path, seed: int) -> str:
    """Write shuffled, multi-file tables with missing and duplicate rows, nulls at any depth and malformed text."""
    rng = random.Random(seed)
    for table, (required, allows_duplicates) in TABLE_CONSTRAINTS.items():
        original = pq.read_table(f"{source}/{table}.parquet")
        # Duplicates must remain identical, so deduplicate before corrupting and add new duplicates afterwards.
        distinct_rows = {repr(row): row for row in original.to_pylist()}.values()
        rows = [
            row
            for index, row in enumerate(distinct_rows)
            if index == 0 or rng.random() > 0.04
        ]
        for row in rows:
            row.update(
                {
                    name: _corrupt_value(value, rng)
                    for name, value in row.items()
                    if name not in required
                }
            )
            if table == "log_lines" and rng.random() < 0.05:
                row["line"] = _corrupt_text(row["line"], rng).replace("\n", "")
        if allows_duplicates:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        table_dir = target / f"{table}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                pa.Table.from_pylist(rows[part::FILES_PER_TABLE], original.schema),
                table_dir / f"{part}.parquet",
            )
    return str(target)


def _corrupt_value(value, rng: random.Random):
    if rng.random() < 0.04:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        items = value + rng.sample(
            value, k=min(len(value), rng.choice([0, 0, 0, 1, 2]))
        )
        return (
            [] if rng.random() < 0.03 else [_corrupt_value(item, rng) for item in items]
        )
    if isinstance(value, str) and rng.random() < 0.1:
        return _corrupt_text(value, rng)
    if isinstance(value, bytes) and rng.random() < 0.2:
        offset = rng.randint(0, len(value))
        return value[:offset] + rng.choice(
            [b"", rng.randbytes(1) + value[offset + 1 :]]
        )
    if type(value) is int and rng.random() < 0.03:
        return rng.choice([0, -1, value + 1, -value])
    if isinstance(value, float) and rng.random() < 0.05:
        return rng.choice([float("nan"), 5.0, 30.0])
    return value


def _corrupt_text(text: str, rng: random.Random) -> str:
    offset = rng.randint(0, len(text))
    noise = rng.choice(' ,.:;/\\"=-#9é')
    padded = [f" {text}", f"{text}  ", f"{text}\n"]
    return rng.choice(
        [
            "",
            text.upper(),
            text.lower(),
            *padded,
            text[:offset],
            text[:offset] + noise + text[offset:],
        ]
    )
