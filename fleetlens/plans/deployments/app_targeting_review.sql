-- uses: assigned_results, collection_dependencies
SELECT collection_id, collection_name, reporting_devices, source_id, source_name, relationship
FROM collection_dependencies
JOIN (
    SELECT collection_id, count(DISTINCT machine_id) AS reporting_devices
    FROM assigned_results
    WHERE application = 'harbor vpn 4.2'
    GROUP BY collection_id
) USING (collection_id)
