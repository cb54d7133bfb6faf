-- uses: current_snapshots
SELECT machine_id, 'update' AS source, u.update_id AS patch_id, u.title, u.status, NULL::DATE AS installed_on
FROM current_snapshots, unnest(client_updates) t(u)
UNION ALL
SELECT machine_id, 'other', NULL, u.title, 'Installed', NULL
FROM current_snapshots, unnest(installed_updates) t(u)
WHERE u.is_installed
UNION ALL
SELECT machine_id, 'hotfix', h.hotfix_id, h.description, 'Installed', h.installed_on
FROM current_snapshots, unnest(hotfixes) t(h)
