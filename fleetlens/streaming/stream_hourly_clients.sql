-- uses: polls
SELECT date_trunc('hour', polled_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS polls,
       sum(internet)::BIGINT AS internet, sum(intranet)::BIGINT AS intranet, sum(gateway)::BIGINT AS gateway
FROM polls
GROUP BY hour
