WITH offers AS (
    SELECT *, last_reported - last_reported % 3600 + 3600 * unnest(range(4)) AS full_hour FROM reports
)
SELECT station_id, make_timestamp(full_hour * 1000000) AS hour_start, num_bikes_available,
       num_docks_available, (full_hour - last_reported)::INTEGER AS age_seconds
FROM offers WHERE age_seconds BETWEEN 0 AND 10799
QUALIFY row_number() OVER (PARTITION BY station_id, full_hour ORDER BY last_reported DESC) = 1
