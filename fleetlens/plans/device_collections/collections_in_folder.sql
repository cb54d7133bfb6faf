SELECT collection_id, name
FROM device_collections
WHERE lower(folder_name) = 'os deployment'
