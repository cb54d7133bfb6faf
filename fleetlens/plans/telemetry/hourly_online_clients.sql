-- uses: stream_hourly_clients
SELECT hour, internet, intranet, gateway
FROM stream_hourly_clients
WHERE hour > TIMESTAMPTZ '2025-01-30 00:30:00+00'
