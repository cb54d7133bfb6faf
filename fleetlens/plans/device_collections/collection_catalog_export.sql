SELECT
    nullif(name, '') AS name, collection_id, nullif(object_path, '') AS object_path, member_count,
    nullif(limit_to_name, '') AS limit_to_name, is_reference, last_change, nullif(comment, '') AS comment
FROM device_collections
WHERE collection_id ILIKE 'FLT%'
