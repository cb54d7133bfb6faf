import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.operators import imports
from fleetlens.operators.fragments import find_matching_prefixes, find_substring_matches
from fleetlens.operators.trace_logs import parse_trace_lines
from fleetlens.sources.parameters import values_table
from fleetlens.sources.tables import read_table
from tests.support import rows, table, write_fleet


def mac(last_octet: int) -> str:
    return f"02:00:00:00:00:{last_octet:02X}"


def make_import_rows(*entries: tuple) -> list[dict]:
    columns = ("row_no", "name", "mac", "collection_name")
    return [
        dict(zip(columns, (row_no, *entry), strict=True))
        for row_no, entry in enumerate(entries, start=1)
    ]


DEVICES = [
    {
        "machine_id": 7,
        "name": "alpha ",
        "mac_addresses": [mac(10).lower()],
        "distinguished_name": "CN=alpha",
    },
    {
        "machine_id": 8,
        "name": "bravo",
        "mac_addresses": [mac(11)],
        "full_domain": "corp.example.test",
    },
    {"machine_id": 9, "name": "charlie", "mac_addresses": [" ", None]},
    {"machine_id": 2000001, "name": "delta"},
    {"machine_id": 2000002, "name": "DELTA"},
]
COLLECTIONS = [
    {
        "collection_id": "C1",
        "name": "Pilot",
        "direct_rules": ["Alpha", None, "gone", " ALPHA", "bravo"],
        "comment": "c",
    },
    {"collection_id": "C2", "name": "PILOT "},
    {"collection_id": "C3", "name": "Other", "direct_rules": ["alpha"]},
]
ROWS = make_import_rows(
    ("alpha", mac(10), "pilot"),
    ("bravo", mac(1), "Pilot"),
    ("Bravo", mac(12), "Nowhere"),
    ("bravo", "too short", "Pilot"),
    ("charlie", mac(11), "Pilot"),
    ("delta", mac(13), "Pilot"),
    (" echo ", f" {mac(14).lower()}", "Pilot"),
)


@pytest.fixture
def site_folder(spark, tmp_path) -> str:
    return write_fleet(
        tmp_path / "in",
        devices=DEVICES,
        device_collections=COLLECTIONS,
        import_rows=ROWS,
    )


def test_import_validation_verdicts(spark):
    cases = {
        (" ", mac(1), "c"): ("INVALID_NAME", False, False),
        ("ALPHA", None, " "): ("KNOWN", True, True),
        ("charlie", "02", "c"): ("INVALID_MAC", False, False),
        ("al", "", None): ("MAC_REQUIRED", True, True),
        ("al%", mac(10), "c"): ("MAC_IN_USE", False, False),
        ("charlie", mac(10), "c"): ("VALID", False, False),
        ("a", mac(1), "c"): ("UNVERIFIED", False, False),
        ("alphas", mac(1) + "0", "c"): ("UNVERIFIED", False, False),
    }
    verdicts_df = imports.validate_import(
        table(spark, "import_rows", make_import_rows(*cases)),
        table(spark, "devices", DEVICES),
    )
    assert [row[1:] for row in rows(verdicts_df)] == list(cases.values())


@settings(database=None)
@given(st.integers(-5, 30_000), st.integers(1, 3000))
def test_allocated_ids_are_unused_and_skip_discovered_device_prefix(max_id, id_count):
    first_id = imports.next_free_id(max_id, id_count)
    assert first_id > max_id
    assert not any(
        str(machine_id).startswith("20")
        for machine_id in range(first_id, first_id + id_count)
    )


def test_prefix_and_substring_joins_match_brute_force(spark):
    words = ["", "a", "ab", "aba", "abab", "b", "ba%", "開a", "a開b", "zzzzzz"]
    texts = words[:-2] + ["x開ay"]
    fragments = words[1:]
    input_dfs = values_table(spark, [*texts, None], "text"), values_table(
        spark, [*fragments, "a", None], "fragment"
    )
    assert rows(find_matching_prefixes(*input_dfs)) == sorted(
        {(f,) for f in fragments for t in texts if t.startswith(f)}
    )
    assert rows(find_substring_matches(*input_dfs), "text", "fragment") == sorted(
        (t, f) for f in fragments for t in texts if f in t
    )
