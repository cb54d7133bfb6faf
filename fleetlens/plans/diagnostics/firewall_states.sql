-- uses: current_snapshots
WITH lines AS (
    SELECT machine_id, place, line, lead(line, 2) OVER (PARTITION BY machine_id ORDER BY place) AS two_below
    FROM current_snapshots,
         unnest(string_split(replace(firewall_output, chr(13), ''), chr(10))) WITH ORDINALITY t(line, place)
), words AS (
    SELECT machine_id, place, line, [w FOR w IN string_split(two_below, ' ') IF w <> ''][-1] AS word FROM lines
)
SELECT
    machine_id,
    first(word ORDER BY place) FILTER (line ILIKE '%domain profile%') AS domain_state,
    first(word ORDER BY place) FILTER (line ILIKE '%private profile%') AS private_state,
    first(word ORDER BY place) FILTER (line ILIKE '%public profile%') AS public_state
FROM current_snapshots
LEFT JOIN words USING (machine_id)
GROUP BY machine_id
