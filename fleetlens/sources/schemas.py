"""Declared schemas for all input tables. Timestamps are instants; "packed" timestamps are stored as strings."""

DEVICES = """
    machine_id BIGINT, name STRING, resource_type INT, unique_id STRING, domain_or_workgroup STRING,
    full_domain STRING, smbios_guid STRING, distinguished_name STRING, system_role STRING,
    is_client BOOLEAN, is_valid BOOLEAN, active BOOLEAN, obsolete BOOLEAN,
    mac_addresses ARRAY<STRING>, ip_addresses ARRAY<STRING>, ip_subnets ARRAY<STRING>,
    last_logon TIMESTAMP, last_server_name STRING, server_id BIGINT, online INT,
    metered_usage ARRAY<STRUCT<file_name: STRING, rule_name: STRING, last_usage: TIMESTAMP>>
"""

HARDWARE_INVENTORY = """
    machine_id BIGINT, kind STRING, instance_key BIGINT, time_key TIMESTAMP,
    name STRING, manufacturer STRING, model STRING, user_name STRING, chassis_type STRING,
    caption STRING, version STRING, serial_number STRING, release_date TIMESTAMP,
    cores INT, max_clock_mhz INT, is_64bit INT, size_mb BIGINT, free_mb BIGINT,
    drive STRING, conversion_status STRING, method STRING, protection_status STRING
"""

DEVICE_SNAPSHOTS = """
    snapshot_id BIGINT, machine_id BIGINT, machine_name STRING, collected_at TIMESTAMP,
    facts STRUCT<
        domain: STRING, manufacturer: STRING, model: STRING, memory_mb: BIGINT, os_caption: STRING,
        os_version: STRING, os_major: INT, install_date: STRING, last_boot: STRING, site_code: STRING,
        agent_version: STRING, gateways: STRING>,
    readiness STRUCT<
        collected: BOOLEAN, failed_probes: ARRAY<STRING>, memory_bytes: ARRAY<BIGINT>, os_disk_bytes: BIGINT,
        tpm_present: BOOLEAN, tpm_version: STRING, address_width: INT, clock_mhz: INT, logical_cores: INT,
        cpu_vendor: STRING, cpu_name: STRING, cpu_caption: STRING, architecture: INT, cpu_family: INT,
        cpu_revision: INT, platform_id: INT, arm_atomics: BOOLEAN, cp4030: BIGINT, secure_boot: STRING,
        model: STRING>,
    reboot STRUCT<
        build: INT, servicing_keys: ARRAY<STRING>, update_keys: ARRAY<STRING>, netlogon_keys: ARRAY<STRING>,
        pending_renames: ARRAY<STRING>, active_name: STRING, configured_name: STRING,
        agent: STRUCT<hard: BOOLEAN, soft: BOOLEAN>, error: STRING>,
    reachable BOOLEAN, resolved_ips ARRAY<STRING>,
    adapters ARRAY<STRUCT<
        alias: STRING, mac: STRING, ips: ARRAY<STRING>, ipv4: STRING, ipv6: STRING,
        gateway_v4: STRING, gateway_v6: STRING>>,
    server_candidates ARRAY<STRUCT<url: STRING, type: STRING>>,
    pnp_devices ARRAY<STRUCT<name: STRING, device_id: STRING, error_code: INT, status: STRING>>,
    drivers ARRAY<STRUCT<name: STRING, manufacturer: STRING, version: STRING>>,
    security_products ARRAY<STRUCT<name: STRING, category: STRING>>,
    programs ARRAY<STRUCT<name: STRING, location: STRING>>,
    processes ARRAY<STRUCT<name: STRING, pid: BIGINT, command_line: STRING>>,
    services ARRAY<STRUCT<name: STRING, status: STRING>>,
    cache_size BIGINT,
    cache_items ARRAY<STRUCT<
        content_id: STRING, content_version: STRING, content_size: BIGINT, complete: BOOLEAN,
        last_referenced: STRING>>,
    certificates ARRAY<STRUCT<
        scope: STRING, store: STRING, serial: STRING, thumbprint: STRING, subject: STRING, issuer: STRING,
        not_after: TIMESTAMP, has_private_key: BOOLEAN, archived: BOOLEAN>>,
    cipher_suites ARRAY<STRING>,
    registry ARRAY<STRUCT<path: STRING, name: STRING, value: STRING>>,
    firewall_output STRING, join_output STRING,
    service_windows ARRAY<STRUCT<window_id: STRING, window_type: INT, token: STRING>>,
    working_hours STRUCT<start_hour: INT, end_hour: INT, day_mask: INT>,
    policy_assignments ARRAY<STRUCT<
        kind: STRING, assignment_id: STRING, name: STRING, start_time: STRING, deadline: STRING>>,
    advertisements ARRAY<STRUCT<
        class_name: STRING, advertisement_id: STRING, package_id: STRING, name: STRING, active_time: STRING>>,
    client_updates ARRAY<STRUCT<update_id: STRING, title: STRING, status: STRING>>,
    installed_updates ARRAY<STRUCT<title: STRING, is_installed: BOOLEAN>>,
    hotfixes ARRAY<STRUCT<hotfix_id: STRING, description: STRING, installed_on: DATE>>
"""

DEVICE_COLLECTIONS = """
    collection_id STRING, name STRING, folder_name STRING, object_path STRING, member_count BIGINT,
    limit_to_name STRING, is_reference BOOLEAN, last_change TIMESTAMP, comment STRING,
    dependencies ARRAY<STRUCT<source_id: STRING, relationship_type: INT>>,
    direct_rules ARRAY<STRING>,
    assignments ARRAY<STRUCT<assignment_id: STRING, application_name: STRING>>
"""

DEPLOYMENT_RESULTS = """
    machine_id BIGINT, assignment_id STRING, ci_id BIGINT, deployment_type STRING, state INT,
    last_message_time TIMESTAMP, received_at TIMESTAMP
"""

IMPORT_ROWS = "row_no BIGINT, name STRING, mac STRING, collection_name STRING"

UPDATE_REVISIONS = """
    revision_id BIGINT, local_update_id BIGINT, update_id STRING, title STRING, created TIMESTAMP,
    is_latest_revision BOOLEAN, declined BOOLEAN, is_superseded BOOLEAN, is_locally_published BOOLEAN,
    is_obsolete BOOLEAN, explicitly_deployable BOOLEAN, update_type STRING
"""

REVISION_EDGES = "revision_id BIGINT, target_revision_id BIGINT, edge_type STRING"

SITE_MESSAGES = """
    record_id BIGINT, kind STRING, ts TIMESTAMP, received_at TIMESTAMP,
    machine_id BIGINT, component STRING, message_id INT, raw_id BIGINT, os_error BIGINT,
    topic_type INT, topic_id STRING, state_id INT, sent BOOLEAN,
    namespace_id INT, event_id INT, server_id BIGINT, dp_path STRING, detail STRING
"""

CATALOG_EVENTS = "record_id BIGINT, ts TIMESTAMP, namespace_id INT, event_id INT"

SERVER_POLLS = """
    poll_id BIGINT, server_id BIGINT, polled_at TIMESTAMP, received_at TIMESTAMP,
    internet BIGINT, intranet BIGINT, gateway BIGINT, threads INT, connection_count INT,
    files ARRAY<STRUCT<directory: STRING, name: STRING, is_dir: BOOLEAN>>,
    connections ARRAY<STRUCT<local_address: STRING, remote_address: STRING, state: STRING>>,
    index_stats ARRAY<STRUCT<db: STRING, table_name: STRING, index_name: STRING, fragmentation: DOUBLE>>
"""

SITE_SERVERS = """
    server_id BIGINT, server_name STRING, site_code STRING, report_time TIMESTAMP,
    roles ARRAY<STRUCT<
        role_name: STRING, endpoint: STRING, internet_enabled: BOOLEAN, shared: BOOLEAN, ssl_state: INT>>,
    dp_summary STRUCT<errors: INT, in_progress: INT, installed: INT, total: INT>,
    cloud_apps ARRAY<STRUCT<
        app_id: STRING, client_id: STRING, name: STRING, is_client_app: BOOLEAN, identifier_uri: STRING,
        source: INT>>,
    app_relations ARRAY<STRUCT<app_id: STRING, service_id: STRING, is_tombstoned: BOOLEAN>>,
    cloud_services ARRAY<STRUCT<service_id: STRING, name: STRING, state: INT>>
"""

LOG_LINES = "path STRING, line_no BIGINT, host STRING, log_type STRING, shipped_at TIMESTAMP, line STRING"

REGISTRY_EXPORTS = (
    "export_id BIGINT, snapshot_id BIGINT, file_name STRING, content BINARY"
)

TABLES = {
    "devices": DEVICES,
    "hardware_inventory": HARDWARE_INVENTORY,
    "device_snapshots": DEVICE_SNAPSHOTS,
    "device_collections": DEVICE_COLLECTIONS,
    "deployment_results": DEPLOYMENT_RESULTS,
    "import_rows": IMPORT_ROWS,
    "update_revisions": UPDATE_REVISIONS,
    "revision_edges": REVISION_EDGES,
    "site_messages": SITE_MESSAGES,
    "catalog_events": CATALOG_EVENTS,
    "server_polls": SERVER_POLLS,
    "site_servers": SITE_SERVERS,
    "log_lines": LOG_LINES,
    "registry_exports": REGISTRY_EXPORTS,
}
