WITH arrivals AS (
    SELECT DISTINCT source, allowed, date_trunc('second', make_timestamp(epoch_us(received_at))) AS started_at
    FROM (          SELECT 'station_status' AS source, 7200 AS allowed, received_at FROM status_archive
          UNION ALL SELECT 'station_information', 259200, received_at FROM info_archive
          UNION ALL SELECT 'weather_data', 7200, received_at FROM weather_archive)
)
SELECT source, started_at, lead(started_at) OVER (PARTITION BY source ORDER BY started_at) AS ended_at,
       date_diff('second', started_at, coalesce(ended_at, max(started_at) OVER ())) AS silent_seconds
FROM arrivals
QUALIFY silent_seconds > allowed
