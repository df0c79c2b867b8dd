WITH timed AS (
    SELECT station_id, epoch_us(arrived_at) // 1000000 AS seen, max(seen) OVER () AS now,
           CASE WHEN last_reported <= now THEN last_reported END AS reported
    FROM archived_status
),
steps AS (
    SELECT *, reported - nullif(lag(reported) OVER (PARTITION BY station_id ORDER BY reported), 0) AS step
    FROM timed WHERE station_id IS NOT NULL
)
SELECT station_id, max(seen) AS last_seen, max(reported) AS last_reported,
       now - last_reported AS silent_seconds, max(nullif(step, 0)) AS longest_gap_seconds,
       CASE WHEN now - last_seen > 86400 THEN 'gone'
            WHEN silent_seconds IS NULL OR silent_seconds > 86400 THEN 'stale' ELSE 'live' END AS health
FROM steps GROUP BY station_id, now
