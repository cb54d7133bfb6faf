-- uses: current_snapshots
WITH answered AS (
    SELECT
        machine_id,
        CASE WHEN reboot.build >= 6001
            THEN list_contains([lower(k) FOR k IN reboot.servicing_keys], 'rebootpending') IS TRUE END AS servicing,
        list_contains([lower(k) FOR k IN reboot.update_keys], 'rebootrequired') IS TRUE AS update_required,
        lower(reboot.active_name) IS DISTINCT FROM lower(reboot.configured_name)
            OR list_has_any([lower(k) FOR k IN reboot.netlogon_keys], ['joindomain', 'avoidspnset']) IS TRUE
            AS computer_rename,
        (len(reboot.pending_renames) > 0) IS TRUE AS file_rename,
        list_aggregate(reboot.pending_renames, 'string_agg', ';') AS renames,
        CASE WHEN reboot.agent IS NOT NULL
            THEN reboot.agent.hard IS TRUE OR reboot.agent.soft IS TRUE END AS agent_pending,
        (servicing OR update_required OR computer_rename OR file_rename OR agent_pending) IS TRUE AS reboot_pending
    FROM current_snapshots
    WHERE reboot IS NOT NULL AND reboot.error IS NULL
)
SELECT machine_id, machine_name AS computer, answered.* EXCLUDE (machine_id),
       if(reboot IS NULL, 'not collected', reboot.error) AS error
FROM current_snapshots
LEFT JOIN answered USING (machine_id)
