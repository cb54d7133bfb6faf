WITH commas AS (
    SELECT machine_id, name, distinguished_name AS dn,
           [i FOR i IN range(1, length(dn) + 1) IF dn[i] = ',' AND (i = 1 OR dn[i - 1] <> '\')] AS places
    FROM devices
    WHERE distinguished_name IS NOT NULL
), pieces AS (
    SELECT machine_id, name, substr(dn, places[1] + 1, coalesce(places[2], length(dn) + 1) - places[1] - 1) AS piece
    FROM commas
)
SELECT machine_id, name, substr(piece, strpos(piece, '=') + 1) AS org_unit
FROM pieces
