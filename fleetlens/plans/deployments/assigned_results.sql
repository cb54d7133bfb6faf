-- Each result of a valid device, paired with every deployment that has its assignment id.
SELECT r.*, d.name AS computer_name, a.* EXCLUDE (assignment_id), lower(rtrim(a.application_name, ' ')) AS application
FROM deployment_results r
JOIN devices d USING (machine_id)
JOIN (
    SELECT collection_id, name AS collection_name, e.assignment_id, e.application_name
    FROM device_collections, unnest(assignments) t(e)
) a USING (assignment_id)
WHERE r.state IS NOT NULL AND d.is_valid AND a.application_name IS NOT NULL
