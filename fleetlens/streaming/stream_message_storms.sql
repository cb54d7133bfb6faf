-- uses: status_messages
WITH pauses AS (
    SELECT machine_id, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY machine_id ORDER BY ts) AS pause
    FROM status_messages
    WHERE machine_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800 * 1e6) OVER (PARTITION BY machine_id ORDER BY ts) AS burst FROM pauses
)
SELECT machine_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages
FROM numbered
GROUP BY machine_id, burst
HAVING count(*) >= 3
