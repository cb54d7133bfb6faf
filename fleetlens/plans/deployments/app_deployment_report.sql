-- uses: assigned_results
WITH labels AS (
    SELECT first_state + place - 1 AS state, label
    FROM (VALUES
        (1000, ['Success', 'Already Compliant', 'Simulate Success']),
        (2000, ['In Progress', 'Waiting for Content', 'Installing', 'Restart to Continue',
                'Waiting for maintenance window', 'Waiting for schedule', 'Downloading dependent content',
                'Installing dependent content', 'Restart to complete', 'Content downloaded', 'Waiting for update',
                'Waiting for user session reconnect', 'Waiting for user logoff', 'Waiting for user logon',
                'Waiting to install', 'Waiting retry', 'Waiting for presentation mode', 'Waiting for Orchestration',
                'Waiting for network', 'Pending App-V Virtual Environment', 'Updating App-V Virtual Environment']),
        (3000, ['Requirements not met', 'Host platform not applicable']),
        (4000, ['Unknown']),
        (5000, ['Deployment failed', 'Evaluation failed', 'Deployment failed', 'Failed to locate content',
                'Dependency installation failed', 'Failed to download dependent content',
                'Conflicts with another application deployment', 'Waiting retry',
                'Failed to uninstall superseded deployment type', 'Failed to download superseded deployment type',
                'Failed to updating App-V Virtual Environment'])
    ) families(first_state, names), unnest(names) WITH ORDINALITY t(label, place)
)
SELECT DISTINCT
    application_name, assignment_id, collection_name AS target_collection, deployment_type, computer_name,
    last_message_time, r.state, labels.label AS state_message
FROM assigned_results r
LEFT JOIN labels ON labels.state = r.state
WHERE application = 'harbor vpn 4.2'
