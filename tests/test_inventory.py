import csv
import io

import pytest

from fleetlens.operators import hardware, inventory
from fleetlens.operators.duplicates import find_duplicate_groups
from fleetlens.plans.inventory import jobs
from fleetlens.sources.versions import current_version
from tests.support import at, collect_column, read_files_text, rows, table, write_fleet


def parts(*reports: tuple[int, str, dict]) -> list[dict]:
    return [
        {"machine_id": machine_id, "kind": kind, "instance_key": instance_key, **values}
        for instance_key, (machine_id, kind, values) in enumerate(reports)
    ]


def make_inventory_df(spark, *reports):
    return table(spark, "hardware_inventory", parts(*reports))


def workstation(machine_id: int, **overrides) -> dict:
    return {
        "machine_id": machine_id,
        "system_role": "workstation ",
        "active": True,
        "obsolete": False,
        **overrides,
    }


def test_device_classification(spark):
    inventory_df = make_inventory_df(
        spark,
        (1, "computer", {"name": "x-brx-ald", "manufacturer": "DELL Inc."}),
        (1, "enclosure", {"chassis_type": "9"}),
        (2, "computer", {"manufacturer": "HP Compaq"}),
        (2, "enclosure", {"chassis_type": "30"}),
        (3, "computer", {"manufacturer": "Acme"}),
        (3, "enclosure", {"chassis_type": "99"}),
        (3, "bios", {"serial_number": "VMware-42"}),
        (4, "computer", {"model": "vmware virtual platform"}),
        (5, "computer", {}),
        (5, "bios", {"serial_number": "VMWARE*"}),
    )
    classified_df = hardware.classify_devices(
        inventory_df, [("ALD", "First"), ("BRX", "Second")]
    )
    assert rows(classified_df.drop("computer_key", "enclosure_key")) == [
        (1, "First", "Notebook", "Laptop (9)", "Dell"),
        (2, "Global", "Desktop", "Tablet (30)", "Compaq"),
        (3, "Global", "Desktop", " (99)", "Acme"),
        (4, "Global", "Virtual Machine", None, None),
        (5, "Global", "Virtual Machine", None, None),
    ]


def test_parses_operating_system_names(spark):
    cases = {
        "Microsoft Windows 10 Enterprise": ("Windows 10", "Enterprise"),
        "Microsoft Windows Server 2019 Datacenter": (
            "Windows Server 2019 Datacenter",
            "Datacenter",
        ),
        "Microsoft(R) Windows® 7 ENTERPRISE Standard Edition, N": (
            "Windows 7    N",
            "Standard",
        ),
        None: ("", ""),
    }
    inventory_df = make_inventory_df(
        spark, *[(1, "os", {"caption": caption}) for caption in cases]
    )
    assert [
        row[2:] for row in rows(hardware.parse_operating_system_names(inventory_df))
    ] == list(cases.values())


def test_hardware_totals_distinguish_missing_from_empty_components(spark):
    inventory_df = make_inventory_df(
        spark,
        (1, "disk", {"size_mb": 100, "free_mb": 25}),
        (1, "disk", {"size_mb": 300, "free_mb": 75}),
        (1, "memory", {"size_mb": 512}),
        (2, "disk", {"size_mb": 0, "free_mb": 0}),
        (2, "processor", {"cores": 0}),
        (2, "memory", {}),
    )
    columns = [
        "cpu_count",
        "cpu_cores",
        "cpu_architecture",
        "memory_text",
        "memory_slot_count",
    ]
    assert rows(
        hardware.compute_hardware_totals(inventory_df),
        "machine_id",
        *columns,
        "percent_free_storage_space",
    ) == [
        (1, None, 1, None, "512 MB", 1, 25.0),
        (2, 1, 1, "x86", None, 1, None),
    ]


def test_selects_bios_by_instance_key_and_encryption_by_timestamp(spark):
    old_ts = at("2024-01-01")
    new_ts = at("2025-01-01")
    inventory_df = make_inventory_df(
        spark,
        (1, "computer", {}),
        (1, "bios", {"time_key": new_ts, "version": "newer", "serial_number": "s"}),
        (1, "bios", {"time_key": old_ts, "version": " higher "}),
        (1, "encryption", {"time_key": new_ts, "drive": "c:", "method": "newer"}),
        (1, "encryption", {"time_key": None, "drive": "C:", "method": "higher"}),
        (1, "encryption", {"time_key": new_ts, "drive": "D:", "method": "other drive"}),
    )
    assert rows(
        hardware.get_current_bios(inventory_df), "bios_version", "serial_number"
    ) == [("higher", None)]
    assert rows(hardware.get_latest_encryption(inventory_df), "method", "version") == [
        ("newer", "N/A")
    ]
    assert rows(hardware.get_latest_encryption(inventory_df, drive="d:"), "method") == [
        ("other drive",)
    ]


def test_only_usable_ipv4_addresses_are_listed(spark):
    addresses = [
        "192.0.2.2",
        "169.1.1.1",
        "0.0.0.0",
        "fe80::1",
        None,
        "192.0.2.1",
        "192.0.2.1",
    ]
    devices_df = table(
        spark,
        "devices",
        [{"machine_id": 1, "ip_addresses": addresses, "ip_subnets": ["0.0.0.0"]}],
    )
    assert rows(inventory.get_address_lists(devices_df)) == [
        (1, None, "192.0.2.1;192.0.2.1;192.0.2.2", None)
    ]


def test_org_units_respect_escaped_commas(spark):
    cases = {
        r"CN=a\,b,OU=Sales\, East=1,DC=x": r"Sales\, East=1",
        "CN=a, plain ": " plain ",
        "CN=a,": "",
        "CN=a": None,
    }
    devices_df = table(
        spark,
        "devices",
        [
            {"machine_id": n, "distinguished_name": dn}
            for n, dn in enumerate([*cases, None])
        ],
    )
    assert collect_column(inventory.extract_org_units(devices_df), "org_unit") == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("arguments", "machines"),
    [
        ({}, [1, 1, 2]),
        ({"serial": "ab "}, [1, 2]),
        ({"name": "PC2"}, [2]),
        ({"serial": "cd", "name": "pc2"}, [2]),
    ],
)
def test_serial_lookup(spark, tmp_path, arguments, machines):
    bios_rows = parts(
        *[
            (machine_id, "bios", {"serial_number": serial})
            for machine_id, serial in [(1, "AB"), (1, "CD"), (2, "ab ")]
        ]
    )
    devices = [{"machine_id": 1, "name": "pc1"}, {"machine_id": 2, "name": "pc2 "}]
    data_dir = write_fleet(tmp_path, hardware_inventory=bios_rows, devices=devices)
    assert (
        collect_column(
            jobs.serial_number_report(spark, data_dir, **arguments), "machine_id"
        )
        == machines
    )


def test_export_is_deduplicated_sorted_and_replaced_on_rerun(spark, tmp_path):
    devices = [
        workstation(3, smbios_guid="g"),
        workstation(2),
        workstation(1, obsolete=None),
        workstation(4),
    ]
    inventory_rows = parts(
        (3, "computer", {"name": "HQ-3", "manufacturer": "Dell Inc."}),
        (3, "computer", {"name": "HQ-3", "manufacturer": "DELL"}),
        (2, "computer", {"name": "PC2"}),
        *[(2, "enclosure", {"chassis_type": code}) for code in ("9", "9", "12")],
        (1, "computer", {"name": "PC1"}),
    )
    data_dir = write_fleet(
        tmp_path / "in", devices=devices, hardware_inventory=inventory_rows
    )
    output_dir = str(tmp_path / "out")
    jobs.inventory_export(spark, data_dir, output_dir)
    assets_df = jobs.inventory_export(
        spark,
        data_dir,
        output_dir,
        site_rules=[("hq", "Head office")],
        default_domain="x.test",
    )

    assert rows(
        assets_df,
        "machine_id",
        "chassis_type",
        "site",
        "domain",
        "bios_guid",
        "operating_system",
    ) == [
        (2, "Docking Station (12)", "Global", "x.test", None, ""),
        (2, "Laptop (9)", "Global", "x.test", None, ""),
        (3, None, "Head office", "x.test", None, ""),
    ]
    header, *csv_rows = csv.reader(
        io.StringIO(
            read_files_text(current_version(spark, f"{output_dir}/inventory_export"))
        )
    )
    assert header == list(inventory.EXPORT_COLUMNS)
    assert [row[:2] for row in csv_rows] == [
        ["2", "Global"],
        ["2", "Global"],
        ["3", "Head office"],
    ]


def test_duplicate_groups_are_transitive_across_identifiers_and_ignore_placeholders(
    spark,
):
    devices = [
        {"machine_id": 5, "name": "pc ", "mac_addresses": ["00"]},
        {
            "machine_id": 2,
            "name": "PC",
            "smbios_guid": "g",
            "mac_addresses": ["00", None],
        },
        {"machine_id": 9, "smbios_guid": "G", "mac_addresses": ["aa", "AA", "aa"]},
        {"machine_id": 7, "name": "", "mac_addresses": ["aa"]},
        {"machine_id": 1, "name": "g", "smbios_guid": "pc", "mac_addresses": ["00"]},
        {"machine_id": 3, "name": " "},
    ]
    groups_df = find_duplicate_groups(
        table(spark, "devices", devices), placeholder_above=2
    )
    assert rows(groups_df) == [(2, 2, 4), (5, 2, 4), (7, 2, 4), (9, 2, 4)]
