-- uses: current_snapshots, update_sources, pending_reboot_report, successful_scans, errors_after_scan
-- uses: current_update_states
SELECT
    machine_id,
    upper(machine_name) AS machine,
    u.host AS update_host,
    u.port AS update_port,
    reboot_pending,
    (SELECT max(local_ts) FROM successful_scans x WHERE x.machine = upper(s.machine_name)) AS last_success,
    (SELECT count(*) FROM errors_after_scan x WHERE x.machine = upper(s.machine_name)) AS scan_errors,
    (SELECT count(*) FROM current_update_states x WHERE x.machine_id = s.machine_id AND state_id = 2) AS missing_updates
FROM current_snapshots s
JOIN pending_reboot_report USING (machine_id)
LEFT JOIN update_sources u USING (machine_id)
