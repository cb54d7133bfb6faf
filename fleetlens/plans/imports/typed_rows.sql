-- The import rows in the form in which they are compared.
SELECT
    row_no,
    trim(coalesce(name, ''), ' ') AS name,
    trim(coalesce(mac, ''), ' ') AS mac,
    trim(coalesce(collection_name, ''), ' ') AS collection_name
FROM import_rows
